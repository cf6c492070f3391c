"""Work on the rows of one bucket together, with a bound on how many rows a task holds at once.

Candidates of a similarity join meet in buckets. A bucket that holds more than ``limit``
rows is cut into chunks, and every pair of chunks becomes a bucket of its own (a tile), so
each pair of rows still meets and the tiles of a hot bucket run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored


def tiles(rows: DataFrame, member: str, limit: int) -> DataFrame:
    """``rows`` with ``bucket`` replaced by the tile, and ``left`` and ``right``: on which sides the row stands.

    In an uncut bucket a row stands on both sides. In a tile of chunks i <= j, rows of chunk i stand left
    and rows of chunk j right, so each pair of a bucket's rows meets in exactly one tile across the sides.
    """
    hot = stored(
        rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > limit)
        .select("bucket", F.ceil(F.col("n") / limit).cast("int").alias("chunks")),
        "hot-buckets",
    )
    chunk = F.pmod(F.xxhash64(member, F.lit(7)), F.col("chunks"))
    cut = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("chunks").cast("long") - 1),
        lambda other: F.struct(F.least("chunk", other).alias("i"), F.greatest("chunk", other).alias("j")),
    )
    whole = F.array(F.struct(F.lit(None).cast("long").alias("i"), F.lit(None).cast("long").alias("j")))
    spread = (
        rows.join(hot, "bucket", "left")
        .withColumn("chunk", chunk)
        .withColumn("tile", F.explode(F.when(F.col("chunks").isNull(), whole).otherwise(cut)))
    )
    uncut = F.col("chunks").isNull()
    return (
        spread.withColumn("left", uncut | (F.col("tile.i") == F.col("chunk")))
        .withColumn("right", uncut | (F.col("tile.j") == F.col("chunk")))
        .withColumn("bucket", F.when(uncut, F.col("bucket")).otherwise(F.xxhash64("bucket", "tile.i", "tile.j")))
        .drop("chunks", "chunk", "tile")
    )


def merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each row's group, named by a member) after joining the groups of linked rows a[i] and b[i]."""
    while True:
        one, other = group[a], group[b]
        apart = one != other
        if not apart.any():
            return group
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
        while (group[group] != group).any():
            group = group[group]


def each_bucket(rows: DataFrame, work: Callable[[dict], Iterator[dict]], schema: pa.Schema) -> DataFrame:
    """Run ``work`` on the rows of each ``bucket`` that has at least two rows.

    ``work`` gets a NumPy array for each column and yields arrays for the columns of ``schema``.
    """
    kinds = {"int64": "long", "int32": "int", "double": "double"}
    ddl = ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in schema)

    def finished(parts: list[dict]) -> Iterator[pa.RecordBatch]:
        if sum(len(p["bucket"]) for p in parts) > 1:
            whole = parts[0] if len(parts) == 1 else {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
            for out in work(whole):
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            keys = cols["bucket"]
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if held and held[0]["bucket"][0] != keys[start]:
                    yield from finished(held)
                    held = []
                if held or end == len(keys):
                    held.append({n: c[start:end] for n, c in cols.items()})
                elif end - start > 1:
                    yield from finished([{n: c[start:end] for n, c in cols.items()}])
        yield from finished(held)

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, ddl)
