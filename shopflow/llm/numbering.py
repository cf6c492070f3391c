"""Gapless row numbers within keys, without bringing a key's rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], by: list[str], name: str, order: list[Column], parts: int = 256) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each combination of ``keys``.

    A key's rows are dealt into ``parts`` by a hash of the columns ``by`` and numbered there in the given
    order; each part starts where the parts before it end. The table of starts has at most ``parts`` rows a key.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*by, F.lit(11)), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    inside = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)).cast("long") - 1
    return (
        dealt.withColumn("_at", inside)
        .join(starts, [*keys, "_part"])
        .withColumn(name, F.col("_start") + F.col("_at"))
        .drop("_part", "_start", "_at")
    )
