"""Find test items of a benchmark inside documents, allowing for a few edits.

An item that occurs with at most k edits leaves at least one of k + 1 pieces untouched (pigeonhole). All pieces are
searched at once with an Aho-Corasick automaton; around each hit, Myers' bit-parallel distance settles the match.
Case and white space don't count, nor does punctuation beside an item. Items are cut into blocks of bounded size. Each block is searched by
tasks of its own, in which no other block takes up memory; a benchmark of one block needs one pass over the documents, which never move.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

EDIT_SHARE = 0.05  # edits allowed, as a share of an item's characters
BLOCK_CHARACTERS = 4_000_000  # of items that are searched at a time; one longer item is a block of its own


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _in_word(c: str) -> bool:
    return c.isalnum() or c == "_"


def best_distance(item: str, text: str, whole_words: bool = False) -> int:
    """The fewest edits that turn ``item`` into some part of ``text`` (Myers' bit-parallel algorithm).

    With ``whole_words``, a word at either end of the item must also end there in the text, before any character that
    belongs to no word; one edit makes up for each end that doesn't. The text's own ends then need such a character, too.
    """
    if not item:
        return 0
    before, after = whole_words and _in_word(item[0]), whole_words and _in_word(item[-1])
    size = before + len(item) + after
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item, int(before)):
        where[c] |= 1 << i
    if edges := int(before) | int(after) << (size - 1):
        for c in set(text):
            if not _in_word(c):
                where[c] |= edges
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, now = every, 0, size
    best = now
    for c in text:
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (every & ~(across | up)), up & across
        now += bool(more & last) - bool(less & last)
        best = min(best, now)
        more, less = more << 1 & every, less << 1 & every
        up, down = less | (every & ~(same | down | more)), more & (same | down)
    return best


class ItemSearch:
    """Finds items, given as (id, text), in texts."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.items = [(i, t, int(len(t) * share)) for i, t in ((i, plain(t)) for i, t in items) if t]
        pieces: dict[str, list] = defaultdict(list)
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, of in pieces.items():
            self.automaton.add_word(piece, of)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int]]:
        """(item id, edits) for each item that occurs in the text, with the fewest edits."""
        text = plain(text)
        if not text or not self.items:
            return []
        found: dict[int, int] = {}
        tried = set()
        for end, of in self.automaton.iter(text):
            for n, upto in of:
                start = end + 1 - upto
                if found.get(n) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                _, item, edits = self.items[n]
                # whole words only: an item mustn't end inside a longer word
                distance = best_distance(item, f" {text} "[max(0, start - edits) : start + len(item) + edits + 2], whole_words=True)
                if distance <= edits:
                    found[n] = min(distance, found.get(n, distance))
        return [(self.items[n][0], d) for n, d in sorted(found.items())]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for r in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if block and size + len(r["text"]) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((r["item_id"], r["text"]))
        size += len(r["text"])
    if block:
        yield block


def _search(shared, share: float):
    held: list[ItemSearch] = []

    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def search(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(ItemSearch(shared.value, share))
        return pd.Series([[{"item_id": i, "edits": d} for i, d in held[0].find(t)] for t in texts], dtype=object)

    return search


def _searches(benchmark: DataFrame, share: float) -> list[Callable[[str], Column]]:
    """For each block of items, a function that finds them in a text column."""
    context = benchmark.sparkSession.sparkContext
    return [_search(context.broadcast(block), share) for block in _blocks(benchmark)]


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id, item_id, edits`` for every item of ``benchmark(item_id, text)`` found in every row of ``documents(doc_id, text)``.

    An item may differ by ``share`` of its characters, rounded down, so short items must occur as they are. Null or blank
    items occur nowhere, null texts contain nothing, and a repeated item is found as often as it comes. An item without an id is found like any other.
    """
    none = documents.where(F.lit(False)).select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("int").alias("edits"))
    passes = [
        documents.select("doc_id", F.explode(search("text")).alias("found")).select("doc_id", "found.item_id", "found.edits")
        for search in _searches(benchmark, share)
    ]
    return reduce(DataFrame.union, passes) if passes else none


def without_benchmark(documents: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """``documents`` without those that contain an item; see ``contaminated_documents`` for what counts.

    With several blocks of items, the hashes of the texts found are gathered first, one pass for each block.
    """
    searches = _searches(benchmark, share)
    if not searches:
        return documents
    if len(searches) == 1:
        return documents.where(F.size(searches[0]("text")) == 0)
    found = [documents.where(F.size(search("text")) > 0).select(F.sha2("text", 256).alias("hash")) for search in searches]
    leaked = stored(reduce(DataFrame.union, found).distinct(), "leaked-texts")
    return documents.join(leaked, F.sha2(documents["text"], 256) == leaked["hash"], "left_anti")
