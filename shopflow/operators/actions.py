"""Filters and joins over the action log: dates, ages, the user join, kinds, clicks, flows, id lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import action_kind, id_list
from shopflow.sources.conditions import Condition, age_range_predicate, date_range_predicate
from shopflow.sources.tables import ACTION_COLUMNS, LIST_COLUMNS

DEFAULT_START_DATE = "2024-05-03"
DEFAULT_END_DATE = "2024-05-25"
DEFAULT_START_AGE = 20
DEFAULT_END_AGE = 50
DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def filter_date_range(actions: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Actions whose landing ``date`` lies in ``[start, end]`` as text; a missing bound is skipped."""
    return actions.where(date_range_predicate(start, end, "date"))


def filter_age_range(users: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Users whose age lies in ``[start, end]``; a bound of 0 or less is skipped."""
    return users.where(age_range_predicate(start, end, "age"))


def join_action_user(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join on ``user_id`` keeping the action's columns.

    Actions of unknown users vanish and a user listed twice doubles their
    actions, as an inner join does. Only ``user_id`` of the user side takes
    part, so the scan of the user table reads one column. The planner picks
    the strategy: adaptive execution broadcasts the user side when it measures
    small and splits a hot user's partition when one user dominates.
    """
    keys = users.select("user_id")
    return actions.join(keys, "user_id", "inner").select(*[c for c in actions.columns])


def filter_condition(actions: DataFrame, users: DataFrame, cond: Condition) -> DataFrame:
    """Date bounds on actions and age bounds on their users, through the inner user join."""
    cond.warn_unused()
    dated = actions.where(cond.date_predicate("date"))
    aged = users.where(cond.age_predicate("age"))
    return join_action_user(dated, aged).select(*ACTION_COLUMNS)


def classify_action(actions: DataFrame) -> DataFrame:
    """``date, session_id, action_time, page_id, kind`` with kind click, order, pay or other."""
    return actions.select("date", "session_id", "action_time", "page_id", action_kind().alias("kind"))


def filter_clicks(actions: DataFrame) -> DataFrame:
    """Click rows: ``click_category_id`` is not -1."""
    return actions.where(F.col("click_category_id") != F.lit(-1))


def filter_flow_pages(actions: DataFrame, flow: Iterable[int] = DEFAULT_FLOW) -> DataFrame:
    """Actions on any page of the flow."""
    pages = sorted(set(int(p) for p in flow))
    return actions.where(F.col("page_id").isin(pages))


def split_ids(actions: DataFrame) -> DataFrame:
    """One row per valid token of the four id lists: ``session_id, action_time, list_name, pos, id``.

    ``pos`` is 1-based among the kept tokens of that list.
    """
    lists = F.array(
        *[F.struct(F.lit(name).alias("list_name"), id_list(name).alias("ids")) for name in LIST_COLUMNS]
    )
    per_list = actions.select("session_id", "action_time", F.explode(lists).alias("l"))
    return per_list.select(
        "session_id",
        "action_time",
        F.col("l.list_name").alias("list_name"),
        F.posexplode(F.col("l.ids")).alias("pos0", "id"),
    ).select("session_id", "action_time", "list_name", (F.col("pos0") + 1).cast("int").alias("pos"), "id")


def table_scan(actions: DataFrame) -> DataFrame:
    """The action log with its four id lists typed as ``array<bigint>``."""
    return actions.select(*[id_list(c).alias(c) if c in LIST_COLUMNS else F.col(c) for c in ACTION_COLUMNS])
