"""Category report: the top categories of a condition's actions and their most active sessions.

Actions meet the user table first, weighted by how many user rows pass the age
bounds, and are counted only then. Each task keeps its part of the user table in
memory while actions stream past it, so a long log needs more tasks, not larger
ones; adaptive execution splits the actions of a user who owns a large share of
the log. Sessions are counted by a number of tasks that follows the log's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.categories import (
    category_action_counts,
    category_mentions,
    category_session_counts,
    explode_categories,
    kind_counts,
    rank_categories,
    semi_join_top_categories,
)
from shopflow.operators.ranking import top_k_per_group
from shopflow.plans.conditions import by_condition, users_by_age
from shopflow.sources.conditions import Condition, condition_table

KIND_COUNTS = ["click_count", "order_count", "pay_count"]
CATEGORY_COUNT_COLUMNS = ["category_id", *KIND_COUNTS]
ACTIONS_PER_TASK = 500_000  # where sessions are counted, which keeps a row in memory for each session and category


def session_order() -> list:
    """Most actions first, then session id as text."""
    return [F.col("action_count").desc(), F.col("session_id").asc()]


def _with_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` once per age of their user, with ``user_rows``, the number of user rows of that age."""
    return rows.join(users_by_age(users).hint("shuffle_hash"), "user_id", "inner")


def _top_sessions(touches: DataFrame, group: Sequence[str], actions: DataFrame, k: int) -> DataFrame:
    """Each group's k sessions with most of the weighted ``touches``: ``group..., session_id, action_count``."""
    keys = [*group, "session_id"]
    tasks = actions.count() // ACTIONS_PER_TASK + 1
    totals = touches.select(*keys, "user_rows").repartition(tasks, *keys).groupBy(*keys).agg(F.sum("user_rows").alias("action_count"))
    return top_k_per_group(totals, group, session_order(), k, keep_rank=False).select(*keys, "action_count")


def condition_category_counts(actions: DataFrame, users: DataFrame, cond: Condition) -> DataFrame:
    """Click, order and pay counts per category over the condition's actions (through the user join)."""
    cond.warn_unused()
    dated = actions.where(cond.date_predicate("date"))
    mentions = _with_users(category_mentions(dated, keep=["user_id"]), users.where(cond.age_predicate("age")))
    return mentions.groupBy("category_id").agg(*kind_counts(F.col("user_rows")))


def category_top10(actions: DataFrame, users: DataFrame, cond: Condition, k: int = 10) -> DataFrame:
    """Top k categories of the condition's actions by clicks, then orders, then payments, then id."""
    return rank_categories(condition_category_counts(actions, users, cond), k)


def category_top_sessions(
    actions: DataFrame,
    users: DataFrame,
    cond: Condition,
    k: int = 10,
    top_categories: DataFrame | None = None,
) -> DataFrame:
    """For each top category, its k sessions with most actions touching it (session id breaks ties)."""
    top = top_categories if top_categories is not None else category_top10(actions, users, cond, k)
    dated = actions.where(cond.date_predicate("date"))
    touches = semi_join_top_categories(explode_categories(dated, keep=["user_id", "session_id"]), top)
    weighted = _with_users(touches, users.where(cond.age_predicate("age")))
    return _top_sessions(weighted, ["category_id"], dated, k)


def category_top10_by_condition(actions: DataFrame, users: DataFrame, conditions: DataFrame, k: int = 10) -> DataFrame:
    """The category ranking of every job condition, in one scan: ``cond_name, rank, category_id, counts``.

    Mentions are counted per date, age and category first; conditions only meet those few rows.
    """
    mentions = _with_users(category_mentions(actions, keep=["date", "user_id"]), users)
    counts = mentions.groupBy("date", "age", "category_id").agg(*kind_counts(F.col("user_rows")))
    totals = (
        by_condition(counts, actions, users, condition_table(conditions))
        .groupBy("cond_name", "category_id")
        .agg(*[F.sum(c).alias(c) for c in KIND_COUNTS])
    )
    order = [*[F.col(c).desc() for c in KIND_COUNTS], F.col("category_id").asc()]
    ranked = top_k_per_group(totals, ["cond_name"], order, k, rank_col="rank")
    return ranked.select("cond_name", "rank", *CATEGORY_COUNT_COLUMNS)


def category_top_sessions_by_condition(
    actions: DataFrame, users: DataFrame, conditions: DataFrame, k: int = 10
) -> DataFrame:
    """For every job condition, its top k categories' k most active sessions: ``cond_name, category_id, session_id, action_count``.

    Only touches of a top category meet the conditions, and only those that a condition ranks are counted for it.
    """
    top = category_top10_by_condition(actions, users, conditions, k).select("cond_name", "category_id")
    touches = semi_join_top_categories(explode_categories(actions, keep=["date", "user_id", "session_id"]), top)
    admitted = by_condition(_with_users(touches, users), actions, users, condition_table(conditions))
    ranked = admitted.join(top, ["cond_name", "category_id"], "left_semi")
    return _top_sessions(ranked, ["cond_name", "category_id"], actions, k).select("cond_name", "category_id", "session_id", "action_count")


def top_k_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Over the whole log: ``rank, category_id, counts`` of the first k categories."""
    ranked = rank_categories(category_action_counts(actions), k, rank_col="rank")
    return ranked.select("rank", *CATEGORY_COUNT_COLUMNS)


def top_k_sessions_per_category(actions: DataFrame, k: int = 10) -> DataFrame:
    """Over the whole log: for every category its k sessions with most touching actions, ranked."""
    ranked = top_k_per_group(category_session_counts(actions), ["category_id"], session_order(), k)
    return ranked.select("category_id", "session_id", "action_count", "rank")
