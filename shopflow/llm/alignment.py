"""Align the tokens of two tokenizers in every document, and count how often each two ids meet in the whole corpus.

Tokens of both sides that share bytes are linked. Counting works outside memory: each task turns the links of a block of
documents into sorted runs of (pair of ids, document), cut by the second side's id and compressed. Runs are merged, a bounded
number at a time, which adds up each pair's count. As pairs stand in the order of the second side, its most frequent partner is
known once its pairs have passed. The counts then travel back to the runs, and each document gets the sums over its links.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.bytelevel import BYTE_OF_LETTER
from shopflow.llm.storage import stored

RADIX = 128  # parts of the second side's ids
BLOCK = 4_000_000  # links whose records a task sorts at once
AT_BITS = 20  # documents in a block
FAN_IN = 64  # runs merged at once
FRAME = 1 << 16  # pairs decompressed at once for each run
CHUNK = 2_000_000  # characters aligned at once
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # of byte-level tokenizers
LONG_SPACE = re.compile(r"\s{100000}")  # overflows the stack of the faster encoder

DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
            ("groups_sha256", pa.string()), ("at", pa.int64())]
RUN = [("radix", pa.int64()), ("pairs", pa.list_(pa.binary())), ("records", pa.binary())]
ALIGNED = pa.schema([("block", pa.int64()), *DOCUMENT, *RUN])
ALIGNED_DDL = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, at long, "
    "radix long, pairs array<binary>, records binary"
)


class ByteTokenizer:
    """A byte-level tokenizer from its JSON file: ids of a text, in which control strings are plain text, and the bytes of each id."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["id"] for t in content["added_tokens"]}
        vocabulary = {i: t for t, i in content["model"]["vocab"].items() if i not in special}
        self.bytes = [bytes(BYTE_OF_LETTER[c] for c in vocabulary[i]) if i in vocabulary else b"" for i in range(max(vocabulary) + 1)]
        ranks = {b: i for i, b in enumerate(self.bytes) if b}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        probe = " Some words,\n\n  it's 12 of <|them|> überall."
        if self.encode(probe).tolist() != self._exact(probe).tolist():
            raise ValueError(f"{path} is not a byte-level tokenizer whose ids follow its merges")

    def _exact(self, text: str) -> np.ndarray:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return self._exact(text)
        return np.array(self._fast.encode_ordinary(text), np.int64)


class PieceTokenizer:
    """A tokenizer of pieces with bytes for unknown letters, and the bytes of each id."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self._model.vocab_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.int64)


def compressed(*columns: np.ndarray) -> bytes:
    """Integer columns of one length, byte by byte of all values, which compresses well for small ones."""
    planes = [np.ascontiguousarray(c, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def decompressed(data: bytes, columns: int) -> list[np.ndarray]:
    """What ``compressed`` got."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(p.T).view("<i8").ravel() for p in planes]


def frames(keys: np.ndarray, values: np.ndarray, size: int = FRAME) -> list[bytes]:
    """A run: pairs in ascending order with a value each, in frames that are decompressed one at a time."""
    return [compressed(np.diff(keys[k : k + size], prepend=0), values[k : k + size]) for k in range(0, len(keys), size)]


def unframed(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and values of a frame."""
    steps, values = decompressed(frame, 2)
    return steps.cumsum(), values


def merge_runs(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ascending pairs of all ``runs`` with their values added up. A frame of each run is in memory at a time.

    A heap tells which open frame ends first. Up to there no closed frame can hold a pair, so those pairs are complete.
    """
    waiting = [iter(r) for r in runs]
    opened = {i: unframed(f) for i, w in enumerate(waiting) if (f := next(w, None)) is not None}
    ends = [(int(keys[-1]), i) for i, (keys, _) in opened.items()]
    heapq.heapify(ends)
    while ends:
        end = ends[0][0]
        parts = []
        for i, (keys, values) in opened.items():
            cut = int(np.searchsorted(keys, end, "right"))
            parts.append((keys[:cut], values[:cut]))
            opened[i] = keys[cut:], values[cut:]
        keys, values = (np.concatenate(c) for c in zip(*parts))
        order = keys.argsort(kind="stable")
        keys, values = keys[order], values[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        yield keys[first], np.add.reduceat(values, first)
        while ends and ends[0][0] == end:
            i = heapq.heappop(ends)[1]
            if (frame := next(waiting[i], None)) is None:
                del opened[i]
            else:
                opened[i] = unframed(frame)
                heapq.heappush(ends, (int(opened[i][0][-1]), i))


class Aligner:
    """Aligns texts and collects the records of their links."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self._sizes = [np.array([len(t) for t in side.bytes]) for side in (a, b)]
        endings = [(a, ","), (a, "|"), (b, ","), (b, ";")]
        self._written = [f"{i}{mark}".encode() for side, mark in endings for i in range(len(side.bytes))]
        self.span = -(-len(b.bytes) // RADIX)  # ids of the second side in a part

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where a side's bytes are not a space and the text."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        whole, a, b = (" " + text).encode(), self.a.encode(" " + text), self.b.encode(text)
        same = all(b"".join(map(side.bytes.__getitem__, ids.tolist())) == whole for side, ids in ((self.a, a), (self.b, b)))
        return (a, b) if same else (none, none)

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """For each text: tokens of both sides, groups, links, digest of the groups. For each link: the pair and which text it is in."""
        sides = [self.tokens(t) for t in texts]
        a, b = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
        n_a, n_b = (np.array([len(s[k]) for s in sides]) for k in (0, 1))
        if not len(a):
            return [(0, 0, 0, 0, "")] * len(texts), a, b
        ends = [self._sizes[0][a].cumsum(), self._sizes[1][b].cumsum()]
        marks = np.zeros(ends[0][-1] + 1, np.uint8)
        marks[ends[0]] = 1
        marks[ends[1]] += 2
        at = np.flatnonzero(marks)  # a link ends where a token of either side ends
        in_a, in_b, cut = marks[at] != 2, marks[at] != 1, marks[at] == 3
        link_a, link_b, group = in_a.cumsum() - in_a, in_b.cumsum() - in_b, cut.cumsum() - cut
        of_text = np.repeat(np.arange(len(texts)), n_a)[link_a]
        groups = np.bincount(of_text[cut], minlength=len(texts))
        links = np.bincount(of_text, minlength=len(texts))
        digests = self._digests(a, b, group[in_a], group[in_b], cut[in_a], cut[in_b], n_a + n_b)
        pairs = ((b % RADIX) * self.span + b // RADIX)[link_b] * len(self.a.bytes) + a[link_a]
        return list(zip(n_a.tolist(), n_b.tolist(), groups.tolist(), links.tolist(), digests)), pairs, of_text

    def _digests(self, a, b, group_a, group_b, last_a, last_b, tokens) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + (in_b.cumsum() - in_b)[group_a]] = a + last_a * len(self.a.bytes)
        written[np.arange(len(b)) + in_a.cumsum()[group_b]] = b + last_b * len(self.b.bytes) + 2 * len(self.a.bytes)
        out, start = [], 0
        for n in tokens.tolist():
            text = b"".join(map(self._written.__getitem__, written[start : start + n].tolist()))
            out.append(hashlib.sha256(text[:-1]).hexdigest() if n else "")
            start += n
        return out

    def runs(self, records: np.ndarray) -> Iterator[tuple[int, list[bytes], bytes]]:
        """The part, the pairs with their numbers of links, and the records of each run, from links as pair and document in one number."""
        records = np.sort(records)
        first = np.flatnonzero(np.diff(records, prepend=-1))
        links = np.diff(first, append=len(records))
        pairs, at = records[first] >> AT_BITS, records[first] & ((1 << AT_BITS) - 1)
        width = self.span * len(self.a.bytes)
        cuts = np.searchsorted(pairs, np.arange(RADIX + 1) * width).tolist()
        for radix, (s, e) in enumerate(zip(cuts, cuts[1:])):
            if s < e:
                starts = np.flatnonzero(np.diff(pairs[s:e], prepend=-1))
                repeats = np.zeros(e - s, np.int64)
                repeats[starts] = 1
                yield radix, frames(pairs[s:e][starts], np.add.reduceat(links[s:e], starts)), compressed(repeats, at[s:e], links[s:e])


def _batch(**columns: list) -> pa.RecordBatch:
    """A batch of the aligned table; columns that aren't given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in ALIGNED], schema=ALIGNED)


def _align_blocks(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """A row for each document, numbered in its block, and a row for each run of a block."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(a_file), PieceTokenizer(b_file))
        block, at, held = TaskContext.get().partitionId() << 32, 0, []

        def spilled() -> Iterator[pa.RecordBatch]:
            for radix, pairs, records in aligner.runs(np.concatenate(held)):
                yield _batch(block=[block], radix=[radix], pairs=[pairs], records=[records])

        for ids, texts in _chunks(batches):
            found, pairs, of_text = aligner.align(texts)
            if held and (sum(map(len, held)) + len(pairs) > BLOCK or at + len(texts) > 1 << AT_BITS):
                yield from spilled()
                block, at, held = block + 1, 0, []
            n_a, n_b, n_groups, n_links, digests = zip(*found)
            yield _batch(block=[block] * len(ids), doc_id=ids, at=range(at, at + len(ids)), n_a=n_a, n_b=n_b,
                         n_groups=n_groups, n_links=n_links, groups_sha256=digests)
            held.append(pairs << AT_BITS | (of_text + at))
            at += len(texts)
        if held:
            yield from spilled()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_DDL)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of successive documents with at most about CHUNK characters together."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 100  # so that many empty texts fill a chunk too
            if size >= CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that only one row's binaries are copied at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k].as_py() for name in batch.schema.names}


def _merged(runs: DataFrame, blocks: int, partners: int) -> DataFrame:
    """One run ``radix, pairs`` for each part: the count of each pair, doubled, plus one if no pair of the same second id has more."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (radix, group), rows in groupby(_rows(batches), lambda r: (r["radix"], r["group"])):
            parts = list(merge_runs([r["pairs"] for r in rows]))
            keys, counts = (np.concatenate(c) for c in zip(*parts))
            if last:
                own = keys // partners
                first = np.flatnonzero(np.diff(own, prepend=-1))
                most = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(own)))
                counts = 2 * counts + (counts == most)
            yield pa.RecordBatch.from_arrays(
                [pa.array([radix]), pa.array([group]), pa.array([frames(keys, counts)], pa.list_(pa.binary()))], ["radix", "group", "pairs"]
            )

    runs = runs.select("radix", F.col("block").alias("group"), "pairs")
    last = False
    while not last:
        groups = -(-blocks // FAN_IN)
        last = groups == 1
        dealt = runs.withColumn("group", F.pmod(F.xxhash64("group", F.lit(groups)), F.lit(groups)))
        runs = stored(
            dealt.repartition("radix", "group").sortWithinPartitions("radix", "group").mapInArrow(merge, "radix long, group long, pairs array<binary>"),
            "merged-runs",
        )
        blocks = groups
    return runs.select("radix", "pairs")


def _returned(runs: DataFrame, counts: DataFrame, blocks: int) -> DataFrame:
    """``block, at, n_best, count_sum``: the counts of its links brought back to each document.

    Blocks are dealt into groups and every group gets all counts, so there are only so many groups that the copies
    weigh no more than a quarter of the records.
    """
    weight = runs.agg(F.sum(F.length("records"))).first()[0]
    copied = counts.agg(F.sum(F.aggregate("pairs", F.lit(0), lambda n, f: n + F.length(f)))).first()[0]
    groups = max(1, min(blocks, weight // (4 * copied)))

    def flushed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, (best, total) in sums.items():
            at = np.flatnonzero(total)
            columns = [np.full(len(at), block), at, best[at], total[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "at", "n_best", "count_sum"])

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda r: r["group"]):
            sums: dict[int, np.ndarray] = {}
            for row in rows:
                keys, values = (np.concatenate(c) for c in zip(*map(unframed, row["pairs"])))
                if row["block"] is None:
                    known, count = keys, values
                    continue
                news, at, links = decompressed(row["records"], 3)
                count_of = count[np.searchsorted(known, keys)][news.cumsum() - 1]
                held = sums.get(row["block"])
                size = int(at.max()) + 1
                if held is None or held.shape[1] < size:
                    grown = np.zeros((2, size), np.int64)
                    if held is not None:
                        grown[:, : held.shape[1]] = held
                    held = sums[row["block"]] = grown
                np.add.at(held[0], at, links * (count_of & 1))
                np.add.at(held[1], at, links * (count_of >> 1))
            yield from flushed(sums)

    mine = runs.select(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group"), "radix", "block", "pairs", "records")
    copies = counts.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), "radix",
        F.lit(None).cast("long").alias("block"), "pairs", F.lit(None).cast("binary").alias("records"),
    )
    both = copies.unionByName(mine).repartition("group").sortWithinPartitions("group", "radix", F.col("block").asc_nulls_first())
    return both.mapInArrow(give, "block long, at long, n_best long, count_sum long")


def align_tokenizers(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of ``documents(doc_id, text)``.

    The first side encodes a space and the text with the byte-level tokenizer ``a_file``, the second the text with the piece
    model ``b_file``, which adds the space; every executor can open both. Groups end where tokens of both sides end. ``n_best``
    counts links whose pair is the most frequent one of its second id, ties included; ``count_sum`` adds up the pairs' counts.

    A text that is null, empty or changed by a tokenizer has no tokens: zeros and an empty digest. Rows that repeat
    an id, or have none, are documents of their own. Other columns are ignored.
    """
    aligned = stored(_align_blocks(documents, a_file, b_file), "aligned")
    docs = aligned.where(F.col("radix").isNull())
    runs = aligned.where(F.col("radix").isNotNull())
    blocks = runs.agg(F.count_distinct("block")).first()[0]
    about = ["n_a", "n_b", "n_groups", "n_links"]
    if not blocks:
        nothing = F.lit(0).cast("long")
        return docs.select("doc_id", *about, nothing.alias("n_best"), nothing.alias("count_sum"), "groups_sha256")
    counts = _merged(runs, blocks, len(ByteTokenizer(a_file).bytes))
    sums = _returned(runs, counts, blocks)
    given = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return docs.join(sums, ["block", "at"], "left").select("doc_id", *about, *given, "groups_sha256")
