"""Word splitting, url verdicts and the shard tree against plain recomputations."""

from __future__ import annotations

import random
from itertools import combinations
from math import log

import pytest

from shopflow.llm.sharding import even_tree, with_shard
from shopflow.llm.urls import UrlRule, best_split, judge_urls, split_names


def _every_split(name):
    for k in range(len(name)):
        for cuts in combinations(range(1, len(name)), k):
            yield [name[a:b] for a, b in zip((0, *cuts), (*cuts, len(name)))]


def _likelihood(words, counts, total):
    """Summed from the left, as the search does; letters outside any word cost more than the rarest word."""
    chance = 0.0
    for w in words:
        known = log(counts[w] / total) if w in counts else float("-inf")
        chance += max(known, -log(total) - 10) if len(w) == 1 else known
    return chance


def test_names_split_as_well_as_any_split():
    rng = random.Random(6)
    for _ in range(150):
        counts = {"".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 50) for _ in range(12)}
        name, total = "".join(rng.choices("abcd", k=rng.randint(1, 9))), sum(counts.values())
        inside = [(at, w, n) for w, n in counts.items() for at in range(len(name)) if name.startswith(w, at)]
        got = best_split(name, inside, total)
        assert "".join(got) == name
        assert _likelihood(got, counts, total) == pytest.approx(max(_likelihood(s, counts, total) for s in _every_split(name)))


def test_names_meet_the_words_they_contain(spark):
    counts = spark.createDataFrame([("online", 9), ("shop", 20), ("on", 30), ("line", 8), ("shopping", 1)], "word string, n long")
    names = spark.createDataFrame([("onlineshop",), ("shoppingx",), ("42",)], "name string")
    got = {r["name"]: r["words"] for r in split_names(names, counts).collect()}
    assert got == {"onlineshop": ["online", "shop"], "shoppingx": ["shopping", "x"], "42": ["4", "2"]}


def test_words_of_judged_urls_decide_the_others(spark):
    # made-up shops and casinos; the rules know only some of them
    known = [("http://best{}.bad/{}", "casino", "slots"), ("http://my{}.good/{}", "garden", "plants")]
    urls = [form.format(host, path) for form, host, path in known for _ in range(5)]
    urls += ["http://casinogarden.org/slots", "http://gardencasino.org/plants/plants", "http://newcasino.net/", "http://newgarden.net/"]
    html = "<p>best casino my garden new bad good org net</p>"
    pages = spark.createDataFrame([(i, u, html, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, [UrlRule("bad/", "block"), UrlRule("good/", "allow")]).collect()}
    assert [got[i] for i in range(14)] == ["block"] * 5 + ["allow"] * 5 + ["block", "allow", "block", "allow"]


def test_a_changed_weight_moves_rows_only_where_it_changed(spark):
    before = even_tree(24)
    after = even_tree(24)
    after["region0"]["rack0"][1] = 3.0
    keys = spark.range(12_000).withColumnRenamed("id", "doc_id")
    rows = with_shard(with_shard(keys, "doc_id", before, "old"), "doc_id", after, "new").collect()
    moved = [(r.old, r.new) for r in rows if r.old != r.new]
    assert moved
    for old, new in moved:
        # a row moves into the heavier region, within it into the heavier rack, or there into the heavier shard
        if old // 8 != 0:
            assert new // 8 == 0
        elif old // 4 != 0:
            assert new // 4 == 0
        else:
            assert new == 1
    share = sum(r.new == 1 for r in rows) / len(rows)
    assert abs(share - 3 / 26) < 0.015
