"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are cut into pieces of at most a sequence. Packing looks only at how many pieces there are of each length:
lengths are placed longest first, each into the pattern with the most room left, and a pattern stands for as many equal
sequences as its count says. Where that leaves room, the emptiest sequences are cut up to fill the others. Patterns are then joined back to the pieces by each piece's rank among those of its length.
What the driver holds depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.bytelevel import LETTERS
from shopflow.llm.numbering import numbered
from shopflow.llm.storage import stored

SEQUENCE = 4096
CACHED_WORDS = 1_000_000
PART = 1_000_000  # pieces of one length that a task numbers, about
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # but no apostrophe, which may belong to the word before it
GRAIN = 64  # pieces are cut for filling at multiples of so many ids


def _plain(word: str) -> str | None:
    """A word of letters alone as the tokenizer's model sees it: composed, in lower case, a letter for each byte; else None."""
    if not word.isalpha():
        return None
    if word.isascii():
        return word.lower()
    composed = unicodedata.normalize("NFC", word)
    # letter by letter, as a sigma at a word's end would change otherwise; a letter's lower case may hold a mark, which is no letter
    lower = "".join(map(str.lower, composed)) if "Σ" in composed else composed.lower()
    return lower.encode().decode("latin-1").translate(LETTERS) if lower.isalpha() else None


class _Words(dict):
    """Ids of words as little-endian 32-bit bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.whole, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(SIGNS)
        if bare != word and bare.isalpha():  # signs after a letter are tokens of their own
            return self[bare] + self[word[len(bare) :]]
        if len(self) >= CACHED_WORDS:
            self.clear()
        if (plain := _plain(word)) is not None:
            ids = [t.id for t in self.model.tokenize(plain)]
        else:
            ids = self.whole.encode(word, add_special_tokens=False).ids
        self[word] = packed = b"".join([i.to_bytes(4, "little") for i in ids])
        return packed


class TextEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, with repeated words encoded once.

    For tokenizers that lower-case, drop white space, and treat words and the punctuation after them on their own;
    others are refused. Any other text and white space goes through the tokenizer itself.
    """

    def __init__(self, path: str, end: int):
        tokenizer = Tokenizer.from_file(path)
        self.end = int(end).to_bytes(4, "little")
        self.words = _Words(tokenizer)
        probe = "Some words, \n of Text."
        if self.encode(probe)[:-4] != np.array(tokenizer.encode(probe, add_special_tokens=False).ids, "<u4").tobytes():
            raise ValueError(f"{path} doesn't encode words on their own")

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))) + self.end


def cut_documents(documents: DataFrame, tokenizer: str, end: int, sequence: int = SEQUENCE) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, grains``: each document's ids and end id, in pieces of at most ``sequence``.

    ``grains`` holds the CRC-32 of each GRAIN ids of a piece, so that a piece can be cut later without its ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer, end)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encoder.encode(text.as_py() or ""))
                total = len(ids) // 4
                for at in range(0, total, sequence):
                    piece = ids[4 * at : 4 * (at + sequence)]
                    grains = [zlib.crc32(piece[k : k + 4 * GRAIN]) for k in range(0, len(piece), 4 * GRAIN)]
                    rows.append((doc, at, len(piece) // 4, zlib.crc32(piece), total, grains))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "grains"]
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, grains array<long>"
    )


def packing_patterns(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """How often each pattern of lengths is used, for ``histogram``: the number of pieces of each length.

    Longest lengths first; each goes to the pattern with the most room. Where that has none, new sequences begin.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, p in by_room.items() if p), default=0)
            if room < length:
                by_room[sequence - length][(length,)] += left
                break
            pattern, count = next(iter(by_room[room].items()))
            used = min(left, count)
            by_room[room][pattern] -= used
            if not by_room[room][pattern]:
                del by_room[room][pattern]
            by_room[room - length][(*pattern, length)] += used
            left -= used
    return [(n, p) for patterns in by_room.values() for p, n in patterns.items()]


@dataclass(frozen=True)
class Place:
    """Where ``count`` pieces of one length go, from a rank on: ``part`` of their ids from ``start`` on, to successive sequences."""

    rank: int
    count: int
    start: int
    part: int
    sequence: int
    offset: int


def _dissolved(patterns: list[tuple[int, tuple[int, ...]]], sequence: int) -> list[int]:
    """How many sequences of each pattern, emptiest first, can be cut up to fill the room in the others."""
    usable = lambda p: (sequence - sum(p)) // GRAIN * GRAIN
    room = sum(n * usable(p) for n, p in patterns)
    out = [0] * len(patterns)
    for k in sorted(range(len(patterns)), key=lambda k: sum(patterns[k][1])):
        count, pattern = patterns[k]
        if usable(pattern):
            out[k] = min(count, room // (sum(pattern) + usable(pattern)))
            room -= out[k] * (sum(pattern) + usable(pattern))
    return out


def places(histogram: dict[int, int], sequence: int = SEQUENCE) -> dict[int, list[Place]]:
    """For each length, where its pieces go. The emptiest sequences are cut up, at multiples of GRAIN, to fill the others."""
    patterns = packing_patterns(histogram, sequence)
    ranks: dict[int, int] = defaultdict(int)
    out: dict[int, list[Place]] = defaultdict(list)
    loose, gaps, at = [], [], 0
    for (count, pattern), gone in zip(patterns, _dissolved(patterns, sequence)):
        offset, stay = 0, count - gone
        for length in pattern:
            if stay:
                out[length].append(Place(ranks[length], stay, 0, length, at, offset))
            if gone:
                loose.append((length, ranks[length] + stay, gone, 0))
            ranks[length] += count
            offset += length
        if stay and sequence - offset >= GRAIN:
            gaps.append((sequence - offset, stay, at, offset))
        at += stay
    gaps.sort()  # the widest is last
    while loose:
        length, rank, count, start = loose.pop()
        if not gaps:
            gaps.append((sequence, count, at, 0))
            at += count
        room, free, first, offset = gaps.pop()
        n = min(count, free)
        part = length - start if length - start <= room else room // GRAIN * GRAIN
        out[length].append(Place(rank, n, start, part, first, offset))
        if n < free:
            gaps.append((room, free - n, first + n, offset))
        if room - part >= GRAIN:
            gaps.append((room - part, n, first, offset + part))
        if n < count:
            loose.append((length, rank + n, count - n, start))
        if start + part < length:
            loose.append((length, rank, n, start + part))
    return dict(out)


def _joined_crc(crcs: list[int], sizes: list[int]) -> int:
    """The CRC-32 of parts in a row, from the CRC-32 and the number of bytes of each part."""
    whole = 0
    for crc, size in zip(crcs, sizes):
        zeros = bytes(size)
        whole = crc ^ zlib.crc32(zeros, whole) ^ zlib.crc32(zeros)
    return whole


def pack_documents(documents: DataFrame, tokenizer: str, end: int, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces ``doc_id, start, length, ids_crc32, doc_tokens`` with ``sequence_id`` and ``offset`` (from 0, gapless) in that sequence.

    ``documents(doc_id, text)``; a null text counts as empty, and an empty text is its end id alone. Rows that
    repeat a doc_id are documents of their own. Other columns are ignored. ``tokenizer`` is a file every executor can open.
    """
    pieces = stored(cut_documents(documents, tokenizer, end, sequence), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``sequence`` rows
    shared = documents.sparkSession.sparkContext.broadcast({k: [astuple(p) for p in v] for k, v in places(histogram, sequence).items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names if n != "doc_id"}
            order = np.lexsort((cols["rank"], cols["length"]))
            lengths, first = np.unique(cols["length"][order], return_index=True)
            rows = []
            for length, some in zip(lengths.tolist(), np.split(order, first[1:])):
                rank = cols["rank"][some]
                for p in starmap(Place, shared.value[length]):
                    a, b = np.searchsorted(rank, (p.rank, p.rank + p.count))
                    for row, r in zip(some[a:b].tolist(), rank[a:b].tolist()):
                        crc = int(cols["ids_crc32"][row])
                        if p.part < length:
                            grains = slice(p.start // GRAIN, -(-(p.start + p.part) // GRAIN))
                            sizes = [4 * min(GRAIN, p.start + p.part - t) for t in range(p.start, p.start + p.part, GRAIN)]
                            crc = _joined_crc(cols["grains"][row][grains].tolist(), sizes)
                        start = int(cols["start"][row]) + p.start
                        rows.append((row, start, p.part, crc, cols["doc_tokens"][row], p.sequence + r - p.rank, p.offset))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            at, *others = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 7)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), *others], names)

    by = ["doc_id", "start", "ids_crc32"]
    parts = 256 + max(histogram.values(), default=0) // PART
    ranked = numbered(pieces, ["length"], by, "rank", [F.col(c) for c in by], parts)
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "grains", "rank").mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
