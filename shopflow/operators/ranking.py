"""Top-k operators.

``row_number() <= k`` over a window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most k rows
per group and a large group never travels whole to one task. A global top-k
with ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``, which also
keeps only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``; with ``rank_col``, numbered 1..k in that order."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # k rows at most: numbering them in one partition is bounded by k.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    keep_rank: bool = True,
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k by ``order``; ties are cut by the order."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    return ranked if keep_rank else ranked.drop(rank_col)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of each group 1, 2, 3... by ``order``, without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
