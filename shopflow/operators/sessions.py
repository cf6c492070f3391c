"""Per-session page order over the whole action log: next pages, paths, pairs, hop and visit counts.

Rows of a session are ordered by ``action_time``, then ``page_id``. Ordering
is done with window functions (sort-based, spill-capable) partitioned by
session, never by collecting a session into memory unsorted. For next pages,
a very long session (a crawler, or visitors without an id) is also cut by
minute, so that many tasks order it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import percent_text

LONG_SESSION = 1_000_000  # actions; one task orders a session up to this length


def _session_order():
    return Window.partitionBy("session_id").orderBy(F.col("action_time"), F.col("page_id"))


def session_next_page(actions: DataFrame, longest: int = LONG_SESSION) -> DataFrame:
    """``session_id, action_time, page_id, next_page``; ``next_page`` is null on a session's last row.

    Sessions of more than ``longest`` actions are ordered minute by minute. Each minute also gets a copy of the first row
    after it, which tells the minute's last row its next page and is then dropped. There is at most one such session for
    every ``longest`` actions, so their ids are broadcast.
    """
    rows = actions.select("session_id", "action_time", "page_id")
    sizes = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > longest)
    long = F.broadcast(sizes.select(F.col("session_id").alias("long_id"), F.lit(True).alias("is_long")))
    same = F.col("session_id").eqNullSafe(F.col("long_id"))
    minute = F.coalesce(F.left("action_time", F.lit(len("yyyy-MM-dd HH:mm"))), F.lit(""))

    firsts = rows.join(long, same).groupBy("session_id", minute.alias("minute")).agg(F.min(F.struct("action_time", "page_id")).alias("row"))
    before = F.lag("minute").over(Window.partitionBy("session_id").orderBy("minute"))
    copies = firsts.withColumn("minute", before).where(F.col("minute").isNotNull())
    parts = (
        rows.join(long, same, "left")
        .select("session_id", "action_time", "page_id", F.when(F.col("is_long"), minute).alias("minute"), F.lit(False).alias("copy"))
        .unionByName(copies.select("session_id", "row.*", "minute", F.lit(True).alias("copy")))
    )
    order = Window.partitionBy("session_id", "minute").orderBy("action_time", "page_id")
    return parts.withColumn("next_page", F.lead("page_id").over(order)).where(~F.col("copy")).drop("minute", "copy")


def page_hop_counts(actions: DataFrame) -> DataFrame:
    """``from_page, to_page, hop_count``: how often a page directly follows another in a session."""
    hops = session_next_page(actions).where(F.col("next_page").isNotNull())
    return hops.groupBy(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("hop_count")
    )


def page_visit_counts(actions: DataFrame) -> DataFrame:
    """``page_id, visit_count``: rows per page, of any kind."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visit_count"))


def page_visit_shares(actions: DataFrame) -> DataFrame:
    """``page_id, visit_count, share``: each page's share of all actions as percent text.

    The grand total is a one-row aggregate used as a scalar subquery, so
    no row of the log reaches the driver.
    """
    visits = page_visit_counts(actions)
    total = actions.select(F.count(F.lit(1))).scalar()
    return visits.select("page_id", "visit_count", percent_text(F.col("visit_count"), total).alias("share"))


def session_page_path(actions: DataFrame) -> DataFrame:
    """``session_id, pages, n_actions``: a session's pages in time order.

    Each row carries its position from ``row_number`` over the session order;
    the collected (position, page) pairs are then sorted by position, so the
    path does not depend on the order rows reach the aggregation.
    """
    numbered = actions.select(
        "session_id", "page_id", F.row_number().over(_session_order()).alias("pos")
    )
    grouped = numbered.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "page_id"))).alias("steps")
    )
    return grouped.select(
        "session_id",
        F.transform("steps", lambda s: s["page_id"]).alias("pages"),
        F.size("steps").cast("long").alias("n_actions"),
    )


def adjacent_pairs(paths: DataFrame) -> DataFrame:
    """``session_id, hops``: ``[a, b, c]`` -> ``[(a, b), (b, c)]``; one page gives an empty list."""
    pages = F.col("pages")
    hops = F.transform(
        F.slice(pages, 1, F.greatest(F.size(pages) - 1, F.lit(0))),
        lambda p, i: F.struct(p.alias("from_page"), F.element_at(pages, i + 2).alias("to_page")),
    )
    return paths.select("session_id", hops.alias("hops"))
