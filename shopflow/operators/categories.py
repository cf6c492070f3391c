"""Category touches and counts over the action log.

Every action has one kind (click, else order, else pay, else other). For
counting, an order or pay row mentions each token of its list, repeats
included; for touching, a list naming an id twice touches it once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import CLICK, INTEGER_TOKEN, ORDER, PAY, action_kind, touched_categories
from shopflow.operators.ranking import top_k_global

_KIND_INPUTS = ["click_category_id", "order_category_ids", "pay_category_ids"]


def category_mentions(actions: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per category mention: ``keep..., kind, category_id`` (``7,7`` gives two rows).

    The list text of the row's kind is exploded into tokens first and the
    tokens are then trimmed, checked and cast as plain column expressions, so
    the work stays inside generated code instead of per-element lambdas.
    """
    keep = list(keep)
    kinded = actions.select(*keep, *_KIND_INPUTS, action_kind().alias("kind"))
    listed = (
        F.when(F.col("kind") == CLICK, F.col("click_category_id").cast("string"))
        .when(F.col("kind") == ORDER, F.col("order_category_ids"))
        .when(F.col("kind") == PAY, F.col("pay_category_ids"))
    )
    raw = kinded.select(*keep, "kind", F.explode(F.split(listed, ",")).alias("_raw"))
    tokens = raw.select(*keep, "kind", F.trim(F.col("_raw")).alias("_tok"))
    valid = tokens.where(F.col("_tok").rlike(INTEGER_TOKEN))
    ids = valid.select(*keep, "kind", F.col("_tok").try_cast("long").alias("category_id"))
    return ids.where(F.col("category_id").isNotNull())


def explode_categories(actions: DataFrame, keep: Iterable[str] = ("session_id", "action_time")) -> DataFrame:
    """One row per (action, touched category): ``keep..., kind, category_id``; repeats in a list count once."""
    keep = list(keep)
    kinded = actions.select(*keep, *_KIND_INPUTS, action_kind().alias("kind"))
    return kinded.select(*keep, "kind", F.explode(touched_categories("kind")).alias("category_id"))


def kind_counts(weight: Column | None = None) -> list[Column]:
    """Aggregates ``click_count, order_count, pay_count`` over mention rows, optionally weighted."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    out = []
    for kind, name in ((CLICK, "click_count"), (ORDER, "order_count"), (PAY, "pay_count")):
        out.append(F.sum(F.when(F.col("kind") == kind, w).otherwise(F.lit(0).cast("long"))).cast("long").alias(name))
    return out


def category_action_counts(actions: DataFrame) -> DataFrame:
    """``category_id, click_count, order_count, pay_count`` in one pass over the actions.

    The aggregation is partial per task before the shuffle, so only one row
    per category and task crosses the network however skewed the log is.
    """
    return category_mentions(actions).groupBy("category_id").agg(*kind_counts())


def category_session_counts(actions: DataFrame) -> DataFrame:
    """``category_id, session_id, action_count``: a session's actions touching each category."""
    touches = explode_categories(actions, keep=["session_id"])
    return touches.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("action_count"))


def rank_categories(counts: DataFrame, k: int = 10, rank_col: str | None = None) -> DataFrame:
    """The first k categories by clicks, then orders, then payments (descending), then id."""
    order = [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]
    return top_k_global(counts, order, k, rank_col)


def category_intersect(actions: DataFrame, categories: Iterable[int]) -> DataFrame:
    """Per click, order or pay action: the distinct touched categories that are in the list, sorted."""
    listed = _category_array(categories)
    kinded = actions.select("session_id", "action_time", *_KIND_INPUTS, action_kind().alias("kind"))
    acting = kinded.where(F.col("kind").isin(CLICK, ORDER, PAY))
    return acting.select(
        "session_id",
        "action_time",
        "kind",
        F.array_sort(F.array_intersect(touched_categories("kind"), listed)).alias("categories"),
    )


def filter_category_overlap(actions: DataFrame, categories: Iterable[int]) -> DataFrame:
    """Actions touching at least one listed category, by their one kind; all columns unchanged."""
    arr = _category_array(categories)
    cols = actions.columns
    kinded = actions.withColumn("kind", action_kind())
    return kinded.where(F.arrays_overlap(touched_categories("kind"), arr).eqNullSafe(True)).select(*cols)


def semi_join_top_categories(touches: DataFrame, top: DataFrame) -> DataFrame:
    """Keep touches whose category is in ``top``; the top list is at most k rows, so it is broadcast."""
    kept = touches.join(F.broadcast(top.select("category_id").distinct()), "category_id", "left_semi")
    return kept.select(*touches.columns)


def _category_array(categories: Iterable[int]) -> Column:
    ids = sorted(set(int(c) for c in categories))
    if not ids:
        return F.array().cast("array<bigint>")
    return F.array(*[F.lit(i).cast("long") for i in ids])
