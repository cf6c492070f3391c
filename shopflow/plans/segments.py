"""What groups of users do, from an action log that is stored by user.

Reports by user usually shuffle the log each time. Here it is written once into buckets, and later totals by user read
each bucket in a task of its own, without a shuffle. Only one row for each user meets the user table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import CLICK, ORDER, PAY, action_kind
from shopflow.sinks.tables import replace_table
from shopflow.sources.tables import ACTION_COLUMNS

HEAVY_USER = 1_000_000  # actions; those of busier users are spread over all buckets
PLACE = "place"
MEASURES = {"click_count": CLICK, "order_count": ORDER, "pay_count": PAY}


def store_actions_by_user(actions: DataFrame, table: str, buckets: int | None = None, heavy: int = HEAVY_USER) -> None:
    """Make the managed ``table`` hold exactly ``actions``, in ``buckets`` by ``place`` (by default the session's shuffle partitions).

    ``place`` is the user, or for a user with more than ``heavy`` actions, and for actions without a user, a hash of user,
    time and session. There is at most one heavy user for every ``heavy`` actions, so their ids are broadcast.
    """
    buckets = buckets or int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = actions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > heavy)
    busy = F.broadcast(sizes.select("user_id", F.lit(True).alias("busy")))
    spread = F.col("busy").isNotNull() | F.col("user_id").isNull()
    place = F.when(spread, F.xxhash64("user_id", "action_time", "session_id")).otherwise(F.col("user_id"))
    placed = actions.join(busy, "user_id", "left").select(*ACTION_COLUMNS, place.alias(PLACE))
    replace_table(placed.repartition(buckets, PLACE), table, bucket_by=(buckets, PLACE))


def user_totals(stored: DataFrame) -> DataFrame:
    """``user_id, action_count, click_count, order_count, pay_count`` from a log stored by user; a heavy user has several rows."""
    kinds = stored.select(PLACE, "user_id", action_kind().alias("kind"))
    counts = [F.count_if(F.col("kind") == kind).alias(name) for name, kind in MEASURES.items()]
    return kinds.groupBy(PLACE, "user_id").agg(F.count(F.lit(1)).alias("action_count"), *counts).drop(PLACE)


def segment_activity(stored: DataFrame, users: DataFrame) -> DataFrame:
    """``professional, gender, user_count, action_count, click_count, order_count, pay_count`` of users with any action.

    ``stored`` is a log stored by user. Actions of unknown users are left out; a user listed twice brings their actions into
    both rows, but counts once in a segment.
    """
    sums = ["action_count", *MEASURES]
    known = user_totals(stored).join(users.select("user_id", "professional", "gender"), "user_id")
    per_user = known.groupBy("professional", "gender", "user_id").agg(*[F.sum(c).alias(c) for c in sums])
    return per_user.groupBy("professional", "gender").agg(F.count(F.lit(1)).alias("user_count"), *[F.sum(c).alias(c) for c in sums])
