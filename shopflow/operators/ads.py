"""Batch ad-click analyses over parsed clicks (``ts, area, city, user_id, ad_id, kafka_partition, kafka_offset``).

Days and minutes are UTC labels of ``ts`` (event time), so a line that lands
late still counts for the day it happened. Ids and names are compared as exact
text. Every count is a partial-then-final aggregation; lists are only ever
collected for groups whose size is bounded by the answer itself (three ads,
sixty minutes, one area's ads).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.jsoncols import pairs_json
from shopflow.functions.timecols import day_label, minute_label, minute_start, second_label
from shopflow.operators.ranking import top_k_per_group

DEFAULT_THRESHOLD = 100
DAILY_KEY = ["day", "area", "city", "ad_id"]
CLICK_ORDER = ["ts", "kafka_partition", "kafka_offset"]
USER_PARTS = 16  # parts of one user's clicks when they meet a list of users


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_label("ts"))


def user_ad_day_counts(clicks: DataFrame, *more: Column, dated: bool = False) -> DataFrame:
    """``day, user_id, ad_id, clicks`` and the aggregates in ``more``.

    Clicks that are ``dated`` have their ``day``; if they lie together by these keys already, they are not shuffled again.
    """
    by_day = clicks if dated else _day(clicks)
    return by_day.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"), *more)


def ad_blacklist(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``user_id`` of every user with more than ``threshold`` clicks on one ad within one UTC day."""
    over = user_ad_day_counts(clicks).where(F.col("clicks") > F.lit(threshold))
    return over.select("user_id").distinct()


def blacklist_union(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``user_id, ban_day``: each banned user once, with the first day they went over the threshold."""
    over = user_ad_day_counts(clicks).where(F.col("clicks") > F.lit(threshold))
    return over.groupBy("user_id").agg(F.min("day").alias("ban_day"))


def banning_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``user_id, ban_pos``: the position ``(ts, kafka_partition, kafka_offset)`` of each user's banning click.

    Of each (day, user, ad) group only the first ``threshold + 1`` clicks are kept, in each task before the shuffle and
    again after it, so a bot's clicks never meet in one task. The last of them takes the count over the threshold, and
    the earliest of those per user is the banning click. Clicks without a day or an ad ban nobody.
    """
    w = Window.partitionBy("day", "user_id", "ad_id").orderBy(*CLICK_ORDER)
    first = _day(clicks).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(threshold + 1))
    pos = F.struct(*[F.col(c) for c in CLICK_ORDER])
    last = F.max(F.when(F.col("day").isNotNull() & F.col("ad_id").isNotNull(), pos)).alias("_last")
    over = user_ad_day_counts(first, last, dated=True).where(F.col("clicks") > F.lit(threshold))
    return over.groupBy("user_id").agg(F.min("_last").alias("ban_pos"))


def join_users(clicks: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Join clicks to a list with one row per ``user_id``, each user's clicks in several parts.

    Joined by user alone, a bot's clicks would all meet the list in one task. Users are compared null-safely, since plain
    equality would filter nulls from the list's input only, and a list made from the same clicks could not share their
    shuffle. Clicks without a user are in parts below zero, where they meet nobody.
    """
    part = F.pmod(F.coalesce("kafka_offset", F.lit(0)), F.lit(USER_PARTS)).cast("int")
    part = F.when(F.col("user_id").isNotNull(), part).otherwise(-1 - part)
    listed = users.withColumnRenamed("user_id", "_user").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(USER_PARTS - 1))))
    return clicks.join(listed, F.col("user_id").eqNullSafe(F.col("_user")) & (part == F.col("_part")), how).drop("_user", "_part")


def ad_clicks_admitted(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """All clicks except a banned user's clicks after their banning click (on any ad and day)."""
    bans = banning_clicks(clicks, threshold)
    pos = F.struct(*[F.col(c) for c in CLICK_ORDER])
    joined = join_users(clicks, bans, "left")
    return joined.where(F.col("ban_pos").isNull() | (pos <= F.col("ban_pos"))).select(*clicks.columns)


def anti_join_blacklist(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the list (a listed user's earlier clicks go too)."""
    return join_users(clicks, blacklist.select("user_id").distinct(), "left_anti").select(*clicks.columns)


def ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """``day, area, city, ad_id, click_count``."""
    return _day(clicks).groupBy(*DAILY_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def ad_area_totals(daily: DataFrame) -> DataFrame:
    """``day, area, ad_id, total_count``: daily counts summed over an area's cities."""
    return daily.groupBy("day", "area", "ad_id").agg(F.sum("click_count").cast("long").alias("total_count"))


def area_ad_top(totals: DataFrame, k: int = 3) -> DataFrame:
    """``day, area, top_ads_json``: the k ads with largest totals (ad id breaks ties), as JSON."""
    order = [F.col("total_count").desc(), F.col("ad_id").asc()]
    top = top_k_per_group(totals, ["day", "area"], order, k, rank_col="_rank")
    grouped = top.groupBy("day", "area").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "ad_id", "total_count"))).alias("_top")
    )
    return grouped.select("day", "area", pairs_json(F.col("_top"), "ad_id", "total_count").alias("top_ads_json"))


def collect_by_key(totals: DataFrame) -> DataFrame:
    """``day, area, ads``: every ad of the day and area with its total, largest first, then ad id."""
    entry = F.struct((-F.col("total_count")).alias("_neg"), F.col("ad_id"), F.col("total_count"))
    grouped = totals.groupBy("day", "area").agg(F.array_sort(F.collect_list(entry)).alias("_ads"))
    return grouped.select(
        "day",
        "area",
        F.transform("_ads", lambda e: F.struct(e["ad_id"].alias("ad_id"), e["total_count"].alias("total"))).alias("ads"),
    )


def ad_minute_counts(clicks: DataFrame) -> DataFrame:
    """``ad_id, minute, click_count`` per UTC minute of ``ts``."""
    return clicks.groupBy("ad_id", minute_start("ts").alias("minute")).agg(F.count(F.lit(1)).alias("click_count"))


def ad_last_hour(clicks: DataFrame, as_of: int | Column | None = None) -> DataFrame:
    """``ad_id, minutes_json``: clicks per minute in the 60 UTC minutes ending with ``as_of``'s minute.

    ``as_of`` defaults to the latest ``ts``, computed as a one-value scalar
    subquery. Minutes are ordered by time, so 23:59 precedes the next day's 00:00.
    """
    latest = clicks.select(F.max("ts")).scalar() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    end_minute = F.floor(latest / F.lit(60_000)) * F.lit(60_000)
    lo = end_minute - F.lit(59 * 60_000)
    hi = end_minute + F.lit(60_000)
    recent = clicks.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    per_minute = recent.groupBy("ad_id", (F.floor(F.col("ts") / F.lit(60_000)) * F.lit(60_000)).alias("_m")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    grouped = per_minute.groupBy("ad_id").agg(F.array_sort(F.collect_list(F.struct("_m", "_n"))).alias("_mins"))
    labelled = F.transform("_mins", lambda e: F.struct(minute_label(e["_m"]).alias("k"), e["_n"].alias("v")))
    return grouped.select("ad_id", pairs_json(labelled, "k", "v").alias("minutes_json"))


def daily_first_seen(clicks: DataFrame) -> DataFrame:
    """``day, user_id, first_seen``: a user's earliest click of the day by event time."""
    firsts = _day(clicks).groupBy("day", "user_id").agg(F.min("ts").alias("_ts"))
    return firsts.select("day", "user_id", second_label("_ts").alias("first_seen"))


def daily_active_users(first_seen: DataFrame) -> DataFrame:
    """``day, active_users`` from one-row-per-user-and-day first-seen rows."""
    return first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))


def approx_daily_active_users(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, active_users_est``: HyperLogLog++ estimate of distinct users per day (mergeable, partial per task)."""
    return _day(clicks).groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_est")
    )


def approx_ad_daily_unique_users(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, ad_id, users_est``: estimated distinct clicking users per day and ad."""
    return _day(clicks).groupBy("day", "ad_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")
    )


def ad_batch_counts(clicks_with_ingest: DataFrame) -> DataFrame:
    """``batch_start, day, area, city, ad_id, click_count`` per UTC landing hour (``ingest_ts``)."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ingest_ts")) / F.lit(3600)) * F.lit(3600))
    dated = _day(clicks_with_ingest).withColumn("batch_start", hour)
    return dated.groupBy("batch_start", *DAILY_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def time_labels(clicks: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, day, minute_label, second_label`` in UTC."""
    return clicks.select(
        "kafka_partition",
        "kafka_offset",
        day_label("ts").alias("day"),
        minute_label("ts").alias("minute_label"),
        second_label("ts").alias("second_label"),
    )


def capped_counts(clicks: DataFrame, limit: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``day, user_id, ad_id, field, capped_count, over_limit`` with the count stopped at ``limit``."""
    counts = user_ad_day_counts(clicks)
    return counts.select(
        "day",
        "user_id",
        "ad_id",
        F.concat_ws(":", "day", "user_id", "ad_id").alias("field"),
        F.least(F.col("clicks"), F.lit(limit).cast("long")).alias("capped_count"),
        (F.col("clicks") > F.lit(limit)).alias("over_limit"),
    )


SLIDE_SECONDS = 5
WINDOW_SECONDS = 3600


def sliding_window_counts(bucket_counts: DataFrame, window_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """``ad_id, window_start, window_end, click_count`` from per-slide bucket counts.

    Input is ``ad_id, bucket, n`` where ``bucket`` is ``floor(ts / slide)``.
    Each bucket is spread over the ``window / slide`` windows that hold it and
    summed, so the fan-out is per (ad, bucket) instead of per click.
    """
    per_window = window_s // slide_s
    starts = F.sequence(F.col("bucket") - F.lit(per_window - 1), F.col("bucket"))
    spread = bucket_counts.select("ad_id", "n", F.explode(starts).alias("_start"))
    summed = spread.groupBy("ad_id", "_start").agg(F.sum("n").cast("long").alias("click_count"))
    return summed.select(
        "ad_id",
        F.timestamp_seconds(F.col("_start") * F.lit(slide_s)).alias("window_start"),
        F.timestamp_seconds(F.col("_start") * F.lit(slide_s) + F.lit(window_s)).alias("window_end"),
        "click_count",
    )


def sliding_window_spans(bucket_counts: DataFrame, window_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """``ad_id, first_start, last_start, click_count``: successive windows of an ad with equally many clicks, as one row.

    A sweep over window starts: a bucket's clicks enter at the first window that holds them and leave after the last one.
    Only starts at which the number changes are rows, at most two for a bucket, however long the windows are. An ad's changes
    are summed in order by one task; their number grows with the time the ad has run, not with its clicks.
    """
    enter, leave = F.col("bucket") - F.lit(window_s // slide_s - 1), F.col("bucket") + 1
    moves = F.array(F.struct(enter.alias("start"), F.col("n").alias("by")), F.struct(leave.alias("start"), (-F.col("n")).alias("by")))
    changes = (
        bucket_counts.select("ad_id", F.explode(moves).alias("move"))
        .groupBy("ad_id", F.col("move.start").alias("start")).agg(F.sum("move.by").alias("by"))
        .where(F.col("by") != 0)
    )
    in_order = Window.partitionBy("ad_id").orderBy("start")
    spans = changes.select(
        "ad_id", "start", (F.lead("start").over(in_order) - 1).alias("last"), F.sum("by").over(in_order).cast("long").alias("click_count")
    )
    at = lambda start: F.timestamp_seconds(F.col(start) * F.lit(slide_s))
    return spans.where(F.col("click_count") > 0).select("ad_id", at("start").alias("first_start"), at("last").alias("last_start"), "click_count")


def slide_buckets(clicks: DataFrame, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """``ad_id, bucket, n``: clicks per ad and slide-sized bucket of event time."""
    bucket = F.floor(F.col("ts") / F.lit(slide_s * 1000)).cast("long")
    return clicks.groupBy("ad_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def busiest_window(bucket_counts: DataFrame, window_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """``ad_id, window_start, window_end, click_count``: each ad's window with most clicks, the earliest of equals.

    Sliding a window forward adds clicks only when a bucket enters at its end, so the earliest fullest window ends
    with an occupied bucket and only those windows are summed. Buckets are grouped by day, with the buckets that
    reach into the next day placed there too, so one ad's history is spread over many tasks.
    """
    reach = window_s // slide_s - 1
    per_day = 86_400 // slide_s
    bucket = F.col("bucket")
    day = F.floor(bucket / F.lit(per_day))
    placed = bucket_counts.withColumn("_day", F.explode(F.array_distinct(F.array(day, F.floor((bucket + reach) / F.lit(per_day))))))
    ending = Window.partitionBy("ad_id", "_day").orderBy("bucket").rangeBetween(-reach, Window.currentRow)
    sums = placed.withColumn("_clicks", F.sum("n").over(ending)).where(F.col("_day") == day)
    best = sums.groupBy("ad_id").agg(F.min(F.struct((-F.col("_clicks")).alias("neg"), "bucket")).alias("_best"))
    start = (F.col("_best.bucket") - F.lit(reach)) * F.lit(slide_s)
    return best.select(
        "ad_id",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + F.lit(window_s)).alias("window_end"),
        (-F.col("_best.neg")).alias("click_count"),
    )


def ad_lateness(clicks: DataFrame) -> DataFrame:
    """``day, late_hours, click_count``: how far clicks land behind the newest one seen, in whole hours.

    Needs ``ts, ingest_ts`` and the record key, by which records are put in landing order. The newest time before a minute of landing
    comes from one row a minute, so each minute is put in order on its own.
    """
    minute = F.coalesce(F.floor(F.unix_micros("ingest_ts") / 60_000_000), F.lit((1 << 62) - 1)).cast("long")
    dated = _day(clicks).withColumn("_minute", minute)
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    newest = dated.groupBy("_minute").agg(F.max("ts").alias("_ts")).select("_minute", F.max("_ts").over(earlier).alias("_before"))
    landing = Window.partitionBy("_minute").orderBy("ingest_ts", "kafka_partition", "kafka_offset")
    so_far = F.greatest(F.max("ts").over(landing.rowsBetween(Window.unboundedPreceding, 0)), F.col("_before"))  # passes over a null
    late = dated.join(newest, "_minute").select("day", F.floor((so_far - F.col("ts")) / 3_600_000).cast("long").alias("late_hours"))
    return late.groupBy("day", "late_hours").agg(F.count(F.lit(1)).alias("click_count"))
