"""Order MinHash against a plain computation, and what its likeness says about edits."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from shopflow.llm.orderminhash import likeness, with_fingerprints, written


def _hash(*values) -> int:
    """Hash of numbers or a text, each with the hash before it as its seed."""
    h = 42
    for v in values:
        h = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<Q", v), seed=h)
    return h


def _plain(text: str | None) -> list[int]:
    """The expected fingerprint, by looking at all runs for each of the 64 samples."""
    units = [_hash(w) for w in re.findall(r"[^\W_]{1,12}|[^\w\s]|_", text or "")]
    seen, runs = Counter(), []
    for at in range(len(units)):
        run = _hash(*units[at : at + 3]) >> 32
        runs.append((_hash(run, seen[run]) >> 32, at))
        seen[run] += 1
    out = []
    for sample in range(64):
        least = sorted(r for r in runs if r[0] >> 26 == sample)[:2]
        if least:
            out.append(sample << 16 | _hash(*[h for h, _ in sorted(least, key=lambda r: r[1])]) >> 48)
    return out


def _prints(spark, texts):
    table = spark.createDataFrame([(i, t, "kept", "replaced") for i, t in enumerate(texts)], "id long, text string, row string, fingerprint string")
    rows = with_fingerprints(table, "text").collect()
    assert all(r.row == "kept" and r.text == texts[r.id] for r in rows)
    return [r.fingerprint for r in sorted(rows, key=lambda r: r.id)]


@pytest.fixture(scope="module")
def words():
    return [f"w{i}" for i in range(500)]


def test_fingerprints_equal_a_plain_computation(spark, words):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 4, 40, 900)]
    texts += ["again and again " * 50, "Überlängenbegrenzungsverordnung, naïve!", "東京都の天気は晴れです", "a_b\n\tc--d", "x" * 200_000, " \n ", "", None]
    assert _prints(spark, texts) == [_plain(t) for t in texts]


def _likeness(spark, pairs):
    rows = with_fingerprints(with_fingerprints(spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string"), "a", "of_a"), "b", "of_b")
    return [r.like for r in rows.select("id", likeness(F.col("of_a"), F.col("of_b")).alias("like")).orderBy("id").collect()]


def test_likeness_falls_with_edits_and_with_order(spark, words):
    rng = random.Random(8)
    text = rng.choices(words, k=600)
    edited = lambda n: [rng.choice(words) if i % (600 // n) == 0 else w for i, w in enumerate(text)]
    halves = text[300:] + text[:300]
    others = [text, edited(3), edited(30), halves, rng.choices(words, k=600)]
    same, few, many, moved, unlike = _likeness(spark, [(" ".join(text), " ".join(o)) for o in others])
    assert same == 1 and 0.85 < few < 1 and few > many > 0.4
    assert 0.3 < moved < 0.75  # the two texts have nearly the same set of runs
    assert unlike < 0.05


def test_empty_fingerprints(spark):
    assert _likeness(spark, [("", None), ("", "word"), (None, " ")]) == [1, 0, 1]
    assert _prints(spark, []) == []
    assert spark.range(1).select(written(F.array(F.lit(1 << 16 | 10), F.lit(63 << 16)))).first()[0] == "01000a3f0000"


def test_no_python_in_the_plan(spark):
    plan = with_fingerprints(spark.createDataFrame([("a",)], "text string"), "text")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
