"""Aligned tokens and their counts against the plain tokenizers and a plain count."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopflow.llm import alignment
from shopflow.llm.alignment import ByteTokenizer, align_tokenizers, frames, merge_runs

DOCUMENTS = "doc_id long, text string, n_a string, block int"  # the last two clash with columns of the operator


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(files, rows):
    """The expected rows from the tokenizers' own offsets, with every overlapping pair of tokens listed."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    inverse = {i: t for t, i in a.get_vocab().items()}
    size_a = lambda i: len(inverse[i])  # a byte-level token has one letter for each byte
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, count = [], Counter()
    for doc, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        if b"".join(map(piece, ids_b)) != (" " + (text or "")).encode():
            ids_a, ids_b = [], []
        ends = [np.cumsum([size(i) for i in ids]).tolist() for size, ids in ((size_a, ids_a), (lambda i: len(piece(i)), ids_b))]
        starts = [[0, *e[:-1]] for e in ends]
        links = [(x, y) for i, x in enumerate(ids_a) for j, y in enumerate(ids_b) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, es) if last < e <= end) for ids, es in zip((ids_a, ids_b), ends)))
            last = end
        count.update(links)
        found.append((doc, len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return [(*f[:4], len(f[4]), sum(count[p] == most[p[1]] for p in f[4]), sum(count[p] for p in f[4]), f[5]) for f in found]


def _aligned(spark, files, rows):
    return align_tokenizers(spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCUMENTS), *files).collect()


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_alignment_equals_a_plain_count(spark, files, monkeypatch):
    rng = random.Random(5)
    words = "the cat überall Straße 東京 naïve 12,345 e.g. isn't foo_bar 😀 токен".split()
    texts = [rng.choice(["", " ", "\n\n"]).join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)]
    odd = [None, "", " ", "  two  spaces ", "<|endoftext|> </s> [INST]", "▁piece", "\x00\t\r\n", texts[0], texts[0]]
    rows = [*enumerate(texts + odd), (0, texts[0]), (None, "no id"), (1 << 60, "large id")]
    expected = _sorted(_plain(files, rows))
    assert _sorted(_aligned(spark, files, rows)) == expected
    monkeypatch.setattr(alignment, "FAN_IN", 2)  # several levels of merging
    assert _sorted(_aligned(spark, files, rows)) == expected


def test_tables_without_tokens(spark, files):
    assert _aligned(spark, files, []) == []
    assert _sorted(_aligned(spark, files, [(1, None), (2, "")])) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]


def test_runs_merge_frame_by_frame():
    rng = np.random.default_rng(6)
    runs, expected = [], Counter()
    for size in (0, 1, 50, 400, 400):
        keys = np.unique(rng.integers(0, 500, size))
        values = rng.integers(1, 9, len(keys))
        expected.update(dict(zip(keys.tolist(), values.tolist())))
        runs.append(frames(keys, values, size=16))
    merged = [(k, v) for keys, values in merge_runs(runs) for k, v in zip(keys.tolist(), values.tolist())]
    assert merged == sorted(expected.items())


def test_very_long_white_space(files):
    text = " " * 1_200_000 + "x"
    ids = ByteTokenizer(files[0]).encode(text)
    assert b"".join(ByteTokenizer(files[0]).bytes[i] for i in set(ids.tolist())).strip() == b"x"
