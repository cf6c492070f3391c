"""Assign rows to shards by a weighted hash tree: region, then rack, then shard.

At each level every child draws a hash of the key and the child, stretched by its weight, and the smallest
draw wins. A child's share is its weight's, and a change of weights moves rows only into a child that grew or out of one
that shrank; nothing moves inside subtrees whose weights stay. A new region of one shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.numbering import numbered

RACK_SHARDS, REGION_RACKS = 4, 2

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int) -> Tree:
    """Shards 0, 1, ... of weight 1, four to a rack and two racks to a region; what is left over opens new ones."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // RACK_SHARDS
        region = rack // REGION_RACKS
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    return tree


def _draw(key: Column, weights: dict) -> Column:
    """The child with the smallest draw; a draw is exponential with the child's weight as its rate."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = []
    for child, weight in weights.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(child))), 11).cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.ln(uniform) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def with_shard(df: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """``df`` with the shard of each row's key; rows of one key, null included, share a shard.

    Children of weight 0 take nothing. The key and the tree alone decide.
    """
    racks = {r: {k: sum(s.values()) for k, s in v.items() if sum(s.values()) > 0} for r, v in tree.items()}
    regions = {r: sum(k.values()) for r, k in racks.items() if k}
    shards = {k: {s: w for s, w in v.items() if w > 0} for r in racks for k, v in tree[r].items()}
    at = F.coalesce(F.col(key).cast("string"), F.lit(""))

    def below(parent: str, children: dict[str, dict]) -> Column:
        return F.coalesce(*[F.when(F.col(parent) == p, _draw(at, c)) for p, c in children.items() if c])

    return (
        df.withColumn("_region", _draw(at, regions))
        .withColumn("_rack", below("_region", racks))
        .withColumn(name, below("_rack", shards))
        .drop("_region", "_rack")
    )


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row of ``documents(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` the row's gapless place in its shard, and ``grown_shard`` its
    shard once a region with one more shard is added. A null text has no bytes. Rows that repeat a doc_id share its shard. Other columns are ignored.
    """
    grown = even_tree(shards) | {"new region": {"new rack": {shards: 1.0}}}
    rows = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = with_shard(with_shard(rows, "doc_id", even_tree(shards)), "doc_id", grown, "grown_shard")
    return numbered(placed, ["shard"], ["doc_id"], "slot", [F.col("doc_id"), F.col("text_crc32")])
