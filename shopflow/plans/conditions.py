"""Evaluate many job conditions in one pass over the action log.

Actions are counted per landing date and user before any condition is looked
at. Conditions then meet those counts through the dates and ages that each of
them admits, so the log is read once however many conditions there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def any_of(preds: Sequence[Column]) -> Column:
    """OR of the predicates; as a plain filter it reaches the Parquet scan and skips row groups."""
    out = F.lit(False)
    for p in preds:
        out = out | p
    return out


def _admitting(values: DataFrame, conditions: DataFrame, low: str, high: str) -> DataFrame:
    """``value, cond_name`` for each distinct value of a one-column table and each condition whose bounds hold it.

    Bounds are sorted among the values, which gives each condition the numbers of the values that it admits. It is then
    expanded into those alone. A null value is admitted by conditions without bounds.
    """
    name = values.columns[0]
    kind = values.schema[name].dataType
    value = values.distinct()
    bound = lambda c, side: conditions.select(F.col(c).cast(kind).alias("at"), F.lit(side).alias("side"), "cond_name").where(F.col(c).isNotNull())
    among = bound(low, 0).unionByName(bound(high, 2)).unionByName(
        value.where(F.col(name).isNotNull()).select(F.col(name).alias("at"), F.lit(1).alias("side"), F.lit(None).cast("string").alias("cond_name"))
    )
    # a low bound stands before a value equal to it, a high bound after it
    before = F.count_if(F.col("side") == 1).over(Window.orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0))
    placed = among.withColumn("number", before)
    reach = placed.where(F.col("side") != 1).groupBy("cond_name").agg(
        F.max(F.when(F.col("side") == 0, F.col("number"))).alias("skipped"), F.max(F.when(F.col("side") == 2, F.col("number"))).alias("last")
    )
    known = placed.where(F.col("side") == 1).select(F.col("at").alias(name), "number")
    numbered = known.unionByName(value.where(F.col(name).isNull()).select(name, F.lit(0).cast("long").alias("number")))
    first = F.when(F.col(low).isNull() & F.col(high).isNull(), 0).otherwise(F.coalesce("skipped", F.lit(0)) + 1)
    last = F.coalesce("last", known.select(F.count(F.lit(1))).scalar())
    ranges = conditions.join(reach, "cond_name", "left").select("cond_name", first.alias("first"), last.alias("last"))
    admitted = ranges.where(F.col("last") >= F.col("first")).select("cond_name", F.explode(F.sequence("first", "last")).alias("number"))
    return admitted.join(numbered, "number").select(name, "cond_name")


def admitted_dates(actions: DataFrame, conditions: DataFrame) -> DataFrame:
    """``date, cond_name``: the landing dates of the log that each condition admits."""
    return _admitting(actions.select("date"), conditions, "start_date", "end_date")


def by_condition(counts: DataFrame, actions: DataFrame, users: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each row of ``counts`` (with ``date`` and ``age``) once per condition that admits both, named in ``cond_name``."""
    ages = _admitting(users.select("age"), conditions, "start_age", "end_age")
    admitted = admitted_dates(actions, conditions).join(ages, "cond_name")
    admitted = admitted.select("cond_name", F.col("date").alias("_date"), F.col("age").alias("_age"))
    same = F.col("date").eqNullSafe(F.col("_date")) & F.col("age").eqNullSafe(F.col("_age"))
    return counts.join(admitted, same).drop("_date", "_age")


def users_by_age(users: DataFrame) -> DataFrame:
    """``(user_id, age, user_rows)``: user rows collapsed per id and age, so the join stays one row per pair."""
    return users.groupBy("user_id", "age").agg(F.count(F.lit(1)).alias("user_rows"))
