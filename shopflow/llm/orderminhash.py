"""Document fingerprints that feel edits: order MinHash, in column expressions alone.

MinHash compares sets, so it takes a text for equal to its own sentences in another order. Here every run of words carries
the number of times it has occurred before, and a sample of several runs is hashed in the order they have in the text. Two
fingerprints agree in a sample only if the texts share its runs, as often and in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 3  # in a run
SAMPLE_BITS = 6  # 64 samples
RUNS = 2  # in a sample
HASH_BITS = 16  # of a sample
UNIT = r"[\p{L}\p{M}\p{N}]{1,12}|[^\s\p{L}\p{M}\p{N}]"  # part of a word, or a sign

_AT = 31  # bits of a position in a text; a hash of 32 bits stands above them


def _above(number: Column, at: Column) -> Column:
    """32 bits of the hash ``number`` above a position, as a number that isn't negative."""
    return F.shiftleft(F.shiftrightunsigned(number, 32), _AT).bitwiseOR(at.cast("long"))


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, _AT)


def _sample(packed: Column) -> Column:
    return F.shiftright(packed, _AT + 32 - SAMPLE_BITS)


def _starts(column: str, key) -> Column:
    """Indexes at which ``key`` of a sorted array's elements changes; none for an empty array."""
    c = F.col(column)
    return F.filter(
        F.when(F.size(c) > 0, F.sequence(F.lit(0), F.size(c) - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: (i == 0) | (key(F.get(c, i)) != key(F.get(c, i - 1))),
    )


def _length(column: str, starts: str, start: Column, k: Column) -> Column:
    """How many elements of ``column`` stand from the ``k``-th of ``starts`` to the next."""
    return F.coalesce(F.get(F.col(starts), k + 1), F.size(column)) - start


def with_fingerprints(rows: DataFrame, text: str, name: str = "fingerprint") -> DataFrame:
    """``rows`` with ``name``: the fingerprint of the column ``text`` as an array of numbers, each a sample with its hash.

    Words are cut into parts of at most 12 letters, so text without spaces has words too. The last words of a text begin
    shorter runs, so a text of one word has a run. A text that is null, or has nothing but white space, has an empty
    fingerprint. All other columns are kept; one called ``name`` is replaced.
    """
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c != name]
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), lambda w: F.xxhash64(w))
    run = lambda w, i: _above(F.xxhash64(w, *[F.get(F.col("words"), i + k) for k in range(1, WORDS)]), i)
    again = F.flatten(F.transform("starts", lambda s, k: F.sequence(F.lit(0), _length("runs", "starts", s, k) - 1)))
    at = lambda packed: packed.bitwiseAND(F.lit((1 << _AT) - 1))
    numbered = lambda r, before: _above(F.xxhash64(_hash(r), before.cast("long")), at(r))
    least = lambda r, i: (i < RUNS) | (_sample(F.get(F.col("numbered"), i - RUNS)) != _sample(r))

    def sampled(s: Column, k: Column) -> Column:
        runs = F.slice("least", s + 1, _length("least", "starts", s, k))
        in_order = F.sort_array(F.transform(runs, lambda r: F.shiftleft(at(r), 32).bitwiseOR(_hash(r))))
        digest = F.xxhash64(F.transform(in_order, lambda r: r.bitwiseAND(F.lit((1 << 32) - 1))))
        return F.shiftleft(_sample(F.get(F.col("least"), s)), HASH_BITS).bitwiseOR(F.shiftrightunsigned(digest, 64 - HASH_BITS)).cast("int")

    return (
        rows.select(F.struct(*rows.columns).alias("row"), words.alias("words"))
        .select("row", F.sort_array(F.transform("words", run)).alias("runs"))
        .select("row", "runs", _starts("runs", _hash).alias("starts"))
        .select("row", F.sort_array(F.zip_with("runs", again, numbered)).alias("numbered"))
        .select("row", F.filter("numbered", least).alias("least"))
        .select("row", "least", _starts("least", _sample).alias("starts"))
        .select(*kept, F.transform("starts", sampled).alias(name))
    )


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: six hexadecimal digits for each sample."""
    digits = (SAMPLE_BITS + HASH_BITS + 3) // 4
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.lower(F.hex(s)), digits, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints agree, of those that either has; 1 for two empty ones."""
    samples = lambda f: F.transform(f, lambda s: F.shiftright(s, HASH_BITS))
    either = F.size(F.array_union(samples(a), samples(b)))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)
