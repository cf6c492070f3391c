"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprint bits are grouped into partitions. If two fingerprints differ in at most T bits and
partition i gets a threshold t_i with the t_i + 1 adding up to T + 1, the pair is within t_i in some
partition (the general pigeonhole principle). Bits that vary together share a partition, which leaves the
partitions more independent of each other, and dynamic programming gives the thresholds that promise the fewest candidates.
Candidates meet in a bucket for each partition value within the threshold and are confirmed there by
their whole distance; only links that join groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb, lgamma, exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.buckets import each_bucket, merged, tiles
from shopflow.llm.components import connected_components
from shopflow.llm.storage import stored

BITS = 64
BUCKET_ROWS = 8192
PAIR_COST = 0.02  # comparing a candidate pair, against 1 for writing a fingerprint to one more bucket


def fingerprint(text: bytes | None, words: int = 4, seed: int = 42) -> int:
    """The SimHash of a text over its shingles of ``words`` words, repeats included.

    A-Z are lower-cased, words end at ASCII white space, and a bit is 1 if more than half the shingles' XXH64
    have it. A text with fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[words - 1 :].tolist() or [len(joined)]
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, last)], np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fp``: each row's fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), words) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _agreement(fps: DataFrame) -> np.ndarray:
    """For each two bits, the mean product of their signs (1 or -1) over all fingerprints; last, each bit's mean sign.

    The driver gets 65 x 65 sums, whatever the number of fingerprints.
    """
    side = BITS + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for b in batches:
            sign = np.ones((b.num_rows, side))
            sign[:, :BITS] = _bits(b.column(0).to_numpy()) * 2.0 - 1
            total += sign.T @ sign
        yield pa.RecordBatch.from_arrays([pa.array(range(side * side), pa.int32()), pa.array(total.ravel())], ["at", "x"])

    out = np.zeros(side * side)
    for r in fps.select("fp").mapInArrow(moments, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).collect():
        out[r["at"]] = r["x"]
    return out.reshape(side, side) / max(out[0], 1)


def _group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Partitions of near-equal size: each starts at a free bit and takes the free bits that vary most with it."""
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [free.pop(0)]
        while len(group) < size:
            best = max(free, key=lambda bit: np.abs(agreement[bit, group]).sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def _chance_within(agreement: np.ndarray, group: list[int], most: int) -> list[float]:
    """The chance that two fingerprints differ in at most 0, 1, ... ``most`` bits of a partition.

    The signs of bits i and j agree between two fingerprints as the square of their mean product says, which gives mean
    and variance of the distance over all pairs; a beta-binomial law with these two moments gives the chances.
    """
    n, square, lone = len(group), agreement[np.ix_(group, group)] ** 2, agreement[group, BITS] ** 2
    share = min(max((1 - lone).mean() / 2, 1e-6), 1 - 1e-6)  # of bits that differ
    variance = (square - np.outer(lone, lone)).sum() / 4
    rho = min(max((variance / (n * share * (1 - share)) - 1) / max(n - 1, 1), 1e-9), 0.99)
    a, b = share * (1 / rho - 1), (1 - share) * (1 / rho - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    chance = [comb(n, k) * exp(beta(k + a, n - k + b) - beta(a, b)) for k in range(most + 1)]
    return np.minimum(np.cumsum(chance), 1).tolist()


def plan(agreement: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds; together they reach every pair within ``distance`` bits.

    For each number of partitions, dynamic programming shares distance + 1 units among them (a threshold t costs
    t + 1 units, none leaves the partition out); the cheapest plan by estimated work is taken.
    """
    plans = []
    for parts in range(min(2, distance + 1), distance + 2):
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in _group_bits(agreement, parts):
            chance = _chance_within(agreement, group, distance)
            after: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in best.items():
                for units in range(distance + 2 - used):
                    t = units - 1
                    buckets = sum(comb(len(group), k) for k in range(t + 1))
                    more = cost + rows * buckets + (PAIR_COST * rows * rows * chance[t] / 2 if units else 0)
                    if used + units not in after or more < after[used + units][0]:
                        after[used + units] = (more, [*chosen, (group, t)] if units else chosen)
            best = after
        plans.append(best[distance + 1])
    return min(plans, key=lambda p: p[0])[1]


def _near(distance: int, rows: dict) -> Iterator[dict]:
    """Links that join the bucket's fingerprints within ``distance`` bits into groups."""
    fp = rows["fp"].view(np.uint64)
    group = np.arange(len(fp))
    for at in range(0, len(fp), 1024):
        i, j = np.nonzero(np.bitwise_count(fp[at : at + 1024, None] ^ fp[None, at:]) <= distance)
        later = i < j
        group = merged(group, i[later] + at, j[later] + at)
    member = np.flatnonzero(group != np.arange(len(fp)))
    if len(member):
        yield {"a": rows["fp"][member], "b": rows["fp"][group[member]]}


def _values(k: int, group: list[int], threshold: int) -> F.Column:
    """Bucket keys of partition ``k`` of ``fp``: its bits as they are, and with up to ``threshold`` of them flipped."""
    signed = lambda bits: F.lit(int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))).cast("long")
    own = F.col("fp").bitwiseAND(signed(group))
    flips = F.array(*[signed(c) for n in range(threshold + 1) for c in combinations(group, n)])
    return F.transform(flips, lambda f: F.xxhash64(F.lit(k), own.bitwiseXOR(f)))


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``fp`` within ``distance`` bits of each other, directly or in steps."""
    partitions = plan(_agreement(distinct), max(distinct.count(), 1), distance)  # without rows, any plan would cost nothing
    keys = [_values(k, group, t) for k, (group, t) in enumerate(partitions)]
    rows = distinct.select("fp", F.explode(F.concat(*keys)).alias("bucket"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return each_bucket(tiles(rows, "fp", BUCKET_ROWS).select("bucket", "fp"), partial(_near, distance), schema)


def near_duplicate_documents(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents(doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the smallest
    doc_id reachable by links, ``fingerprint`` is written as 16 hex digits. Null texts count as texts without
    words: fingerprint 0, linked like any other. Repeated rows are returned as often as they come; a null doc_id
    takes its group's smallest id, or null. Other columns are ignored.
    """
    fps = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(fps.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = fingerprint_links(distinct, distance)
    grouped = stored(
        distinct.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left")
        .select("fp", "first", F.coalesce("component", "fp").alias("component")),
        "fingerprint-groups",
    )
    smallest = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "group-ids")
    classes = stored(grouped.join(smallest, "component").select("fp", "component_id"), "fingerprint-classes")
    return fps.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that with the smallest doc_id, or any if none has an id.

    Rows are told apart by a 64-bit hash of doc_id and text, so different texts that share a doc_id, or have none, stand
    for themselves; of rows equal in both, one is kept.
    """
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("document"))
    groups = near_duplicate_documents(rows.select(F.col("row").alias("doc_id"), "document.text"), words, distance)
    members = stored(
        rows.groupBy("row").agg(F.min(F.col("document.doc_id").cast("long")).alias("id"), F.count("*").alias("n"))
        .join(groups.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row"),
        "group-members",
    )
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")).select("first.row")
    kept = rows.join(stored(members.join(first, "row", "left_anti").select("row"), "duplicates"), "row", "left_anti")
    repeated = stored(members.where("n > 1").select("row"), "repeated-rows")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "row", "left_anti").unionByName(kept.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return kept.select("document.*")
