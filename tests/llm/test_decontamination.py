"""Benchmark items in blocks: every block is searched, each in a process that holds no other."""

from __future__ import annotations

import random

import pytest

from shopflow.llm import decontamination
from shopflow.llm.decontamination import ItemSearch, best_distance, contaminated_documents, plain, without_benchmark

DOCUMENTS = "doc_id long, text string, hash string"  # ``hash`` clashes with a column used inside


def _edited(rng, text, edits):
    letters = list(text)
    for at in rng.sample(range(len(letters)), edits):
        letters[at] = rng.choice(["", "q", letters[at] + "z"])
    return "".join(letters)


def test_pieces_find_what_a_search_of_every_item_finds():
    rng = random.Random(8)
    words = ["river", "stone", "who", "wrote", "a", "the", "capital", "of", "seven", "lamp"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 14)))) for i in range(40)]
    search = ItemSearch(items, 0.05)
    found = 0
    for _ in range(150):
        item = rng.choice(items)[1]
        text = f"{' '.join(rng.choices(words, k=5))} {_edited(rng, item, min(len(item), rng.randint(0, 4)))} {' '.join(rng.choices(words, k=5))}"
        every = {(i, best_distance(plain(t), f" {plain(text)} ", whole_words=True), int(len(plain(t)) * 0.05)) for i, t in items}
        want = sorted((i, d) for i, d, most in every if d <= most)
        assert sorted(search.find(text)) == want
        found += len(want)
    assert found > 150


@pytest.mark.parametrize("characters", [4_000_000, 60, 1])
def test_every_block_is_searched(spark, monkeypatch, characters):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", characters)
    items = [(i, f"which of the {n} rivers is the longest one") for i, n in enumerate(["two", "three", "four", "five"])]
    benchmark = spark.createDataFrame([*items, (9, None), (10, " ")], "item_id long, text string")
    texts = [f"Before. {items[0][1]}? {items[3][1]}!", f"x {items[2][1]}", "clean", None, "", "clean", f"x {items[2][1]}"]
    documents = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], DOCUMENTS)
    got = sorted(tuple(r) for r in contaminated_documents(documents, benchmark).where("edits = 0").collect())
    assert got == [(0, 0, 0), (0, 3, 0), (1, 2, 0), (6, 2, 0)]
    kept = without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert contaminated_documents(documents, benchmark.limit(0)).count() == 0
    assert without_benchmark(documents, benchmark.limit(0)).count() == 7
