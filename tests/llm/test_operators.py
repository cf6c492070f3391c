"""Every operator on small rows built here: brute-force comparisons, round trips, and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopflow.llm import embeddings
from shopflow.llm.chat import format_conversations, read_conversations
from shopflow.llm.decontamination import best_distance, contaminated_documents, without_benchmark
from shopflow.llm.embeddings import block_pivots, near_duplicate_embeddings, pivot_visits
from shopflow.llm.language import fit_languages, identify_languages
from shopflow.llm.packing import pack_documents
from shopflow.llm.quality import fit_quality, score_quality
from shopflow.llm.sampling import last_drawn
from shopflow.llm.sharding import shard_documents
from shopflow.llm.simhash import fingerprint, near_duplicate_documents, without_near_duplicates
from shopflow.llm.urls import UrlRule, judge_urls
from shopflow.llm.warc import read_captures, write_archives

DOCUMENTS = "doc_id long, text string, lang string, count long"  # ``count`` is an extra column with a clashing name


def _documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, 0) for i, t in enumerate(texts)], DOCUMENTS)


def _prose(rng, words, n):
    return " ".join(rng.choices(words, k=n))


@pytest.mark.parametrize("together, bucket_rows", [(1000, 8192), (1000, 7), (5, 8192), (5, 7)])
def test_embeddings_match_brute_force(spark, monkeypatch, together, bucket_rows):
    """In one bucket for each label or by ranges around pivots, with whole buckets or cut ones."""
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 16))
    vectors = [base[i % 6] + rng.normal(size=16) * 0.05 * (i % 5) for i in range(60)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [None] * 16, 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = near_duplicate_embeddings(table, together=together).collect()
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2)
    group = np.arange(60)
    for _ in range(60):
        group = np.array([group[near[i]].min() for i in range(60)])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    assert len(got) == 66
    assert all(found[i] == (near[i].sum() - 1, group[i], group[i] == i) for i in range(60))
    assert all(found[i] == (0, i, True) for i in range(100, 105))


def test_block_ranges_compare_fewer_pairs_than_there_are():
    """Vectors without any clusters, the hardest case: every pair in reach meets once, and most others never do."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 64))
    x[3000:] = x[:3000] + rng.normal(size=(3000, 64)) * 0.1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    reach, compared = np.sqrt(0.04 / 8), 0
    for block in np.split(x, 8, axis=1):
        pivots = block_pivots(block[rng.permutation(6000)[:512]], reach)
        who, where, home = pivot_visits(block, pivots, reach)
        living, all_there = np.bincount(where[home], minlength=len(pivots)), np.bincount(where, minlength=len(pivots))
        compared += (living * (living - 1) // 2 + living * (all_there - living)).sum()
        sent = np.zeros((6000, len(pivots)), np.int8)
        lives = sent.copy()
        sent[who, where], lives[who[home], where[home]] = 1, 1
        near = np.flatnonzero(((block[:3000] - block[3000:]) ** 2).sum(axis=1) <= reach**2)
        one, other = near, near + 3000
        assert len(near) > 100
        assert ((sent[one] & sent[other] & (lives[one] | lives[other])).sum(axis=1) == 1).all()
    assert compared < 0.5 * 6000 * 5999 / 2


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [_prose(rng, words, 200) for _ in range(40)]
    texts += [t + " tail" for t in texts[:20]] + [None, "", "One two", "one  TWO", texts[0]]
    got = {r.doc_id: r for r in near_duplicate_documents(_documents(spark, texts)).collect()}
    fps = [fingerprint(t.encode() if t else None) for t in texts]
    group = list(range(len(fps)))
    for _ in fps:
        group = [min(group[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= 4) for a in fps]
    assert [got[i].component_id for i in range(len(fps))] == group
    assert got[60].fingerprint == "0" * 16 and got[62].fingerprint == got[63].fingerprint
    kept = without_near_duplicates(_documents(spark, texts).union(_documents(spark, texts[:1]))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_texts_that_share_an_id_or_have_none(spark):
    rng = random.Random(12)
    a, b, c, d = (_prose(rng, [f"w{i}" for i in range(500)], 60) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, a), (3, c), (3, c), (None, b), (None, d), (None, d)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, b), (3, c), (0, d)])


def test_language_and_quality_learn(spark):
    rng = random.Random(3)
    tongues = {"aa": ["banana", "mamba", "nabana"], "oo": ["kolomo", "tokoro", "molok"]}
    rows = [(i, _prose(rng, tongues[k], 30), k, 0) for i, k in enumerate(["aa", "oo"] * 40)]
    odd = [(900, None, "aa", 0), (901, "12 !", None, 0), (902, "", "oo", 0)]
    documents = spark.createDataFrame(rows + odd, DOCUMENTS)
    got = {r.doc_id: r for r in identify_languages(documents, fit_languages(documents.where("doc_id % 3 != 0"))).collect()}
    assert all(got[i].lang_pred == k and 0 < got[i].score <= 1 for i, _, k, _ in rows)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (900, 901, 902))
    # made-up junk: every other text shouts
    texts = [t.upper() + "!!" if i % 4 < 2 else t for i, t, _, _ in rows]
    labelled = spark.createDataFrame([(i, t, int(i % 4 >= 2)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    scored = score_quality(labelled.union(spark.createDataFrame([(900, None, 1)], labelled.schema)), fit_quality(labelled)).collect()
    assert all((r.score >= 0.7) == bool(r.quality) for r in scored if r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in scored)
    empty = documents.limit(0)
    assert identify_languages(documents, fit_languages(empty)).where("lang_pred != 'und'").isEmpty()


def test_every_language_is_learned(spark):
    rng = random.Random(8)
    tongues = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(3)] for _ in range(130)]
    rows = [(i, _prose(rng, tongues[i % 130], 30), f"l{i % 130}", 0) for i in range(260)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    got = identify_languages(documents, fit_languages(documents)).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in got)


def test_a_language_with_one_text_is_learned(spark):
    rng = random.Random(9)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
    lone = " ".join("".join(rng.choices("ijklmnopqrstuvwxyz", k=6)) for _ in range(70))
    rows = [(i, _prose(rng, common, 40), "often", 0) for i in range(50)] + [(50, lone, "once", 0)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    got = identify_languages(documents, fit_languages(documents)).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in got)


def test_samples_of_any_number_of_rows():
    lowest = -(1 << 63)
    for rows in (4001, 10**6, 10**10, 10**15):
        drawn = (last_drawn(4000, rows) - lowest + 1) / 2**64
        assert drawn * rows == pytest.approx(4000, rel=1e-3)
    assert last_drawn(4000, 0) == last_drawn(4000, 4000) == (1 << 63) - 1


def test_chat_round_trip(spark):
    # made up: control strings of this and other templates inside texts
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|> <\\|end|> <<|x <\\"), (1, 2, "assistant", "|b<"),
        (1, 3, None, None), (2, 0, "<|text|>", ""), (None, 0, "assistant", "x"), (3, None, "user", "é\n"), (3, None, "user", "é\n"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_conversations(format_conversations(rows)).collect()}
    for conv in (1, 2, 3, None):
        want = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].loss_texts == [t for r, t in want if r == "assistant"]
    assert got[1].formatted.count("<|turn|>") == 3


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    rows = _documents(spark, ["a", None, "é" * 9] * 300)
    got = shard_documents(rows, 24).collect()
    assert len(got) == 900 and {r.grown_shard for r in got if r.shard != r.grown_shard} == {24}
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {(r["size"], r.text_crc32) for r in got} == {(9, zlib.crc32(b"a")), (8, 0), (26, zlib.crc32("é".encode() * 9))}


def test_packing_keeps_every_id(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = [_prose(rng, ["The", "it's", "<|endoftext|>", "été.", "12,5", "ok...", "\n"], rng.randrange(90)) for _ in range(80)] + [None, ""]
    texts += ["same words here"] * 60 + ["long " * 700]
    pieces = pack_documents(_documents(spark, texts), path, end=2, sequence=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and zlib.crc32(ids[at : at + p.length].tobytes()) == p.ids_crc32
            at += p.length
        assert at == len(ids)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= 256


def test_edit_distance_and_leaks(spark):
    def slow(a, b):
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row)

    rng = random.Random(5)
    for _ in range(200):
        a, b = "".join(rng.choices("abc", k=rng.randint(1, 12))), "".join(rng.choices("abc", k=rng.randint(0, 20)))
        assert best_distance(a, b) == slow(a, b)
    item = "what is the name of the river that flows through the old town"
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    texts = ["x " + item.upper() + " y", item.replace("river", "rivr"), item[:40], None, "", "nothing here"]
    got = contaminated_documents(_documents(spark, texts), items).collect()
    assert {tuple(r) for r in got} == {(0, 7, 0), (1, 7, 1)}
    assert [r.doc_id for r in without_benchmark(_documents(spark, texts), items).collect()] == [2, 3, 4, 5]


def test_punctuation_beside_a_leak_is_free(spark):
    short, longer = "who wrote hamlet", "who wrote hamlet and when"
    items = spark.createDataFrame([(1, short), (2, longer), (3, "is it so?")], "item_id long, text string")
    texts = [
        "who wrote hamlet?", "(Who wrote Hamlet)", f'"{longer}"', f'"{longer.replace("wrote", "wrot")}"', "who wrote hamlets", "is it so?yes",
        "xwho wrote hamlet and whenx",
    ]
    got = contaminated_documents(_documents(spark, texts), items).collect()
    assert {tuple(r) for r in got} == {(0, 1, 0), (1, 1, 0), (2, 1, 0), (2, 2, 0), (3, 2, 1), (5, 3, 0)}


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "é" * 60 + "\r\n\r\nWARC/1.1\r\n</p>"
    html = {3: page, 1: page, 2: "short", 4: "short", 5: None, 6: page + "x"}
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\n", v) for k, v in html.items()], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/new")
    got = {int(r.metadata.fields["page-id"]): r for r in read_captures(spark, f"{scratch}/new").collect()}
    assert sorted(got) == sorted(html)
    for k, text in html.items():
        raw = (text or "").encode()
        of = got[k].response
        assert (of.payload_bytes, of.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert of.type == ("revisit" if k == 3 else "response") and (k == 3 or bytes(of.payload) == raw)
        assert got[k].request.concurrent_to == of.record_id
    assert got[3].metadata.fields["refers-to-page-id"] == "1"


@pytest.mark.parametrize("some", [True, False])
def test_url_rules(spark, some):
    rules = [UrlRule("com/", "allow"), UrlRule("a.com/en/", "block"), UrlRule("www.a.com/en/", "allow")]
    urls = {1: "http://A.com/en/x?q", 2: "https://www.a.com/en/#t", 3: "http://b.com", 4: None, 5: "no url", 6: "http://xcom/en/", 7: "http://b.a.com/en/"}
    pages = spark.createDataFrame([(k, u, "<b>the news</b>") for k, u in urls.items()], "page_id long, url string, html string")
    got = {r.page_id: r for r in judge_urls(pages if some else pages.limit(0), rules).collect()}
    if some:
        assert [got[k].rule for k in range(1, 8)] == ["a.com/en/", "www.a.com/en/", None, None, None, None, "a.com/en/"]
        assert (got[1].host, got[1].path, got[1].verdict) == ("a.com", "/en/x", "block") and got[2].verdict == "allow"
        assert (got[4].host, got[4].path, got[4].verdict) == ("", "", "allow")
    assert len(got) == (7 if some else 0)
