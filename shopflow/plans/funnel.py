"""Page funnel: single-hop conversion rates along a condition's page flow.

Actions outside the flow's pages are removed first, then each session's
remaining actions are ordered by ``action_time`` and ``page_id`` and every
action is paired with the next one. ``hop_count`` counts pairs equal to a step
of the flow; ``visit_count`` counts every remaining action on the step's source
page, a session's last action included.

Visits and hops come out of one aggregation over ``(page, next_page)`` pairs,
whose result is at most pages x pages rows, so both counts share a single
pass over the ordered actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import percent_text
from shopflow.plans.conditions import any_of, users_by_age
from shopflow.sources.conditions import Condition

FUNNEL_COLUMNS = ["from_page", "to_page", "hop_count", "visit_count", "conversion_rate"]


def _flow_predicate(c: Condition) -> Column:
    return c.date_predicate("date") & F.col("page_id").isin(c.flow_pages)


def _step_predicate(c: Condition) -> Column:
    pred = F.lit(False)
    for a, b in c.flow_steps:
        pred = pred | ((F.col("from_page") == F.lit(a)) & (F.col("to_page") == F.lit(b)))
    return pred


def _by_condition(conds: Sequence[Condition], build) -> Column:
    out = None
    for c in conds:
        branch = F.col("cond_name") == F.lit(c.name)
        out = F.when(branch, build(c)) if out is None else out.when(branch, build(c))
    return F.coalesce(out, F.lit(False))


def flow_actions(actions: DataFrame, users: DataFrame, conds: Sequence[Condition]) -> DataFrame:
    """``cond_name, session_id, page_id, action_time``: each condition's actions on its flow pages.

    Actions meeting any condition's dates and flow pages are joined to their
    user rows (one copy per user row, as the inner user join gives), then
    shuffled once by session. Only after that shuffle is each action tagged
    with the conditions it meets, so the shuffle moves every action once
    however many conditions overlap, and the per-condition session windows
    reuse the session partitioning without another exchange.
    """
    for c in conds:
        c.warn_unused()
    candidates = actions.where(any_of([_flow_predicate(c) for c in conds])).select(
        "user_id", "session_id", "page_id", "action_time", "date"
    )
    joined = candidates.join(users_by_age(users), "user_id", "inner").repartition("session_id")
    names = F.array(*[F.when(_flow_predicate(c) & c.age_predicate("age"), F.lit(c.name)) for c in conds])
    tagged = joined.select(
        "session_id",
        "page_id",
        "action_time",
        "user_rows",
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("cond_name"),
    )
    copies = F.explode(F.array_repeat(F.lit(1), F.col("user_rows").cast("int")))
    return tagged.select("cond_name", "session_id", "page_id", "action_time", copies.alias("_copy")).drop("_copy")


def with_next_page(rows: DataFrame, partition: Sequence[str] = ("cond_name", "session_id")) -> DataFrame:
    """Add ``next_page``: the page of the following row of the session by time, then page."""
    w = Window.partitionBy(*partition).orderBy(F.col("action_time"), F.col("page_id"))
    return rows.withColumn("next_page", F.lead("page_id").over(w))


def page_pair_counts(rows: DataFrame) -> DataFrame:
    """``cond_name, from_page, to_page, n``; ``to_page`` is null for each session's last action."""
    return (
        with_next_page(rows)
        .groupBy("cond_name", F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hop_visit_counts(actions: DataFrame, users: DataFrame, conds: Sequence[Condition]) -> DataFrame:
    """``cond_name, from_page, to_page, hop_count, visit_count`` for every step taken at least once.

    ``visit_count`` is a window sum over the (already tiny) pair counts of the
    source page, so the ordered actions are scanned and sorted once.
    """
    pairs = page_pair_counts(flow_actions(actions, users, conds))
    per_page = Window.partitionBy("cond_name", "from_page")
    with_visits = pairs.withColumn("visit_count", F.sum("n").over(per_page).cast("long"))
    hops = with_visits.where(F.col("to_page").isNotNull() & _by_condition(conds, _step_predicate))
    return hops.select("cond_name", "from_page", "to_page", F.col("n").cast("long").alias("hop_count"), "visit_count")


def page_conversion_by_condition(actions: DataFrame, users: DataFrame, conds: Sequence[Condition]) -> DataFrame:
    """``cond_name`` plus the conversion columns, for every condition at once."""
    counts = hop_visit_counts(actions, users, conds)
    return counts.withColumn("conversion_rate", percent_text("hop_count", "visit_count")).select(
        "cond_name", *FUNNEL_COLUMNS
    )


def page_conversion(actions: DataFrame, users: DataFrame, cond: Condition) -> DataFrame:
    """``from_page, to_page, hop_count, visit_count, conversion_rate`` of one condition's flow."""
    return page_conversion_by_condition(actions, users, [cond]).select(*FUNNEL_COLUMNS)


def join_hop_visits(actions: DataFrame, users: DataFrame, cond: Condition) -> DataFrame:
    """Per flow step taken: its hop count next to the actions on its source page."""
    return hop_visit_counts(actions, users, [cond]).select("from_page", "to_page", "hop_count", "visit_count")


def filter_flow_hops(actions: DataFrame, users: DataFrame, cond: Condition) -> DataFrame:
    """Every session hop that is a step of the flow: ``session_id, from_page, to_page, from_time``."""
    rows = with_next_page(flow_actions(actions, users, [cond]))
    hops = rows.select(
        "session_id",
        F.col("page_id").alias("from_page"),
        F.col("next_page").alias("to_page"),
        F.col("action_time").alias("from_time"),
    )
    return hops.where(F.col("to_page").isNotNull() & _step_predicate(cond))
