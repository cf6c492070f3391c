"""Near-duplicate embeddings: pairs of equal label and a cosine at or above a threshold.

Unit vectors with cosine c are sqrt(2 - 2c) apart. Rotated onto the principal axes of all
vectors and cut into blocks, a pair within distance d is within its share of d squared in at
least one block, when the shares add up to one (pigeonhole). Candidates are the pairs within
the share of some block; they are confirmed by their exact cosine in the same task, so
candidate pairs are never written out.

The vectors of a label with up to ``together`` of them meet in one bucket, which searches all blocks.
In a larger label each block runs a range join of its own: a vector lives with the nearest of the block's
pivots and visits those whose vectors its range may reach. Pivots only steer the work; no link depends on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.buckets import each_bucket, merged, tiles
from shopflow.llm.components import connected_components
from shopflow.llm.storage import stored

BLOCKS = 8
TOGETHER = 131_072  # up to here, copies for the pairs of chunks cost less than copies for the ranges of all blocks
PIVOTS = 512  # at most, for each block
BUCKET_ROWS = 8192
SLACK = 1e-6  # widens block ranges against rounding; the cosine test decides


def _usable() -> F.Column:
    """Whether a vector can link: label and vector there, all components finite, not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones padded with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _axes(vectors: DataFrame, width: int, blocks: int) -> tuple[list[np.ndarray], np.ndarray]:
    """A rotation for each block, and each block's share of the variance.

    The second moments of all unit vectors are summed in the tasks; the driver gets width x width numbers.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            x = _unit(_matrix(b.column(0).to_numpy(zero_copy_only=False), width))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())], ["at", "x"])

    rows = vectors.select("embedding").mapInArrow(moments, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
    total = np.zeros(width * width)
    for r in rows:
        total[r["at"]] = r["x"]
    variance, turn = np.linalg.eigh(total.reshape(width, width))
    order = np.argsort(-variance)
    variance = np.maximum(variance[order], 0) + 1e-12 * max(variance.max(), 1e-12)
    dealt = [order[b::blocks] for b in range(min(blocks, width))]
    share = np.array([variance[b::blocks].sum() for b in range(len(dealt))])
    return [turn[:, d] for d in dealt], share / share.sum()


def block_pivots(x: np.ndarray, reach: float) -> np.ndarray:
    """Rows of ``x`` more than twice ``reach`` apart, so that a dense spot gets one pivot and not many."""
    chosen = x[:1]
    for row in x[1:]:
        if ((chosen - row) ** 2).sum(axis=1).min() > 4 * reach**2:
            chosen = np.vstack([chosen, row])
    return chosen


def pivot_visits(x: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``x``, a pivot that each is sent to, and whether it lives there.

    A row lives with its nearest pivot. It visits a later pivot if the plane halfway between the two is within ``reach``,
    as every row beyond that plane is further away. So two rows within reach meet once, where at least one of them lives.
    """
    square = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    own = square.argmin(axis=1)
    between = np.sqrt(((pivots[:, None] - pivots) ** 2).sum(axis=2))
    near = square - square.min(axis=1)[:, None] <= 2 * reach * between[own] + SLACK
    who, where = np.nonzero(near & (np.arange(len(pivots)) >= own[:, None]))
    return who, where, where == own[who]


def _meetings(left: np.ndarray, right: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Row numbers to compare, some with others, so that each pair of a bucket meets once if one of its rows lives there.

    With the flag set, the others begin with the same rows, and only later ones count.
    """
    if left.all() and right.all():
        rows, living = np.argsort(~home, kind="stable"), int(home.sum())
        for at in range(0, living, 512):
            yield rows[at : min(at + 512, living)], rows[at:], True
        return
    for some, others in ((left & home, right), (left & ~home, right & home)):
        some, others = np.flatnonzero(some), np.flatnonzero(others)
        for at in range(0, len(some), 512):
            yield some[at : at + 512], others, False


def near_duplicate_embeddings(embeddings: DataFrame, threshold: float = 0.98, blocks: int = BLOCKS, together: int = TOGETHER) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings(vec_id, embedding, label)``.

    Two vectors link if their labels are equal and their cosine is at least ``threshold`` (above 0).
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id reachable
    by links, and ``kept`` marks the row that stands for its component. Labels with more than ``together`` different
    vectors are searched by ranges around pivots.

    Rows without id, label or vector, and vectors that are empty, zero or hold null or non-finite components
    link with nothing: no links, their own id as component, kept. Repeated rows count as vectors of their own;
    different vectors under one vec_id share their links. Shorter vectors are padded with zeros. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "embedding", "label").withColumn("usable", _usable())
    alone = rows.where(~F.col("usable")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    rows = rows.where("usable").drop("usable")
    vectors = stored(rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return alone

    axes, share = _axes(vectors, width, blocks)
    budget = (2 - 2 * threshold) * share + SLACK
    reach = np.sqrt(budget)
    stored_as = np.float32 if dict(embeddings.dtypes)["embedding"] == "array<float>" else np.float64
    sizes = vectors.groupBy("label").agg(F.count("*").alias("n"))
    large = stored(sizes.where(F.col("n") > together).select("label", F.lit(True).alias("large")), "large-labels")
    drawn = vectors.join(large, "label", "left_semi").orderBy(F.xxhash64("embedding"), "label").select("embedding").limit(PIVOTS).collect()
    sample = _unit(_matrix([r["embedding"] for r in drawn], width)) if drawn else np.zeros((0, width))
    pivots = [block_pivots(sample @ turn, r) for turn, r in zip(axes, reach)]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where each vector goes: to its label's only bucket (block -1), or in each block to the pivots in reach."""
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = _matrix(batch.column("embedding").to_numpy(zero_copy_only=False), width)
            packed = pa.array([r.tobytes() for r in raw.astype(stored_as)], pa.binary())
            is_large = batch.column("large").to_numpy(zero_copy_only=False)
            small, rest = np.flatnonzero(~is_large), np.flatnonzero(is_large)
            sent = [(-1, small, np.zeros(len(small), np.int64), np.ones(len(small), bool))]
            if len(rest):
                x = _unit(raw[rest])
                for b, turn in enumerate(axes):
                    who, where, home = pivot_visits(x @ turn, pivots[b], reach[b])
                    sent.append((b, rest[who], where, home))
            for b, who, where, home in sent:
                who = pa.array(who)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").take(who), pa.array(np.full(len(who), b, np.int32)), pa.array(where), pa.array(home),
                        batch.column("node").take(who), batch.column("copies").take(who), packed.take(who),
                    ],
                    ["label", "block", "cell", "home", "node", "copies", "vector"],
                )

    def links(rows: dict) -> Iterator[dict]:
        """Count both ends of each link once: in the label's only bucket, or in the first block within its share."""
        block = int(rows["block"][0])
        searched = range(len(axes)) if block < 0 else [block]
        raw = np.frombuffer(b"".join(rows["vector"]), stored_as).reshape(-1, width).astype(np.float64)
        x, node, copies = _unit(raw), rows["node"], rows["copies"]
        parts = [x @ turn for turn in axes]
        # products of these rows are minus half the squared distance in a block
        half = [(p**2).sum(axis=1, keepdims=True) / 2 for p in parts]
        one = np.ones((len(x), 1))
        mine = {b: np.hstack([parts[b], -half[b], -one]) for b in searched}
        theirs = {b: np.hstack([parts[b], one, half[b]]).T for b in searched}
        total, group = np.zeros(len(node)), np.arange(len(node))
        for some, others, triangle in _meetings(rows["left"], rows["right"], rows["home"]):
            near = np.zeros((len(some), len(others)), bool)
            for b in searched:
                near |= mine[b][some] @ theirs[b][:, others] >= -budget[b] / 2
            i, j = np.nonzero(np.triu(near, 1) if triangle else near)
            for k in range(0, len(i), 1 << 16):
                a, b = some[i[k : k + (1 << 16)]], others[j[k : k + (1 << 16)]]
                linked = (np.einsum("ij,ij->i", x[a], x[b]) >= threshold) & (node[a] != node[b])
                a, b = a[linked], b[linked]
                group = merged(group, a, b)
                first = np.ones(len(a), bool)
                for earlier in range(block):
                    first &= ((parts[earlier][a] - parts[earlier][b]) ** 2).sum(axis=1) > budget[earlier]
                a, b = a[first], b[first]
                total += np.bincount(a, copies[b], minlength=len(node)) + np.bincount(b, copies[a], minlength=len(node))
        told = (total > 0) | (group != np.arange(len(node)))
        if told.any():
            yield {"node": node[told], "links": total[told].astype(np.int64), "peer": node[group][told]}

    visited = (
        vectors.join(large, "label", "left")
        .select("label", "embedding", "node", "copies", F.coalesce("large", F.lit(False)).alias("large"))
        .mapInArrow(visits, "label int, block int, cell long, home boolean, node long, copies long, vector binary")
        .withColumn("bucket", F.xxhash64("label", "block", "cell"))
    )
    schema = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("peer", pa.int64())])
    found = stored(each_bucket(tiles(visited, "node", BUCKET_ROWS), links, schema), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = stored(
        vectors.join(linked, "node", "left").join(components, "node", "left").select(
            "label", "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-classes",
    )
    return (
        rows.join(classes, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
        .unionByName(alone)
    )
