"""Rows without ids, odd signs, other time zones, and executors that lack the package."""

from __future__ import annotations

import gzip
import os
import subprocess
import sys
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopflow.llm.decontamination import contaminated_documents, without_benchmark
from shopflow.llm.language import fit_languages, identify_languages
from shopflow.llm.packing import TextEncoder, pack_documents
from shopflow.llm.warc import parse_archive, read_captures, write_archives

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="module")
def words_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_large_ids_survive_beside_a_null_id(spark, words_file):
    large = 1_152_921_504_606_846_977
    rows = pack_documents(spark.createDataFrame([(large, "one two"), (None, "one two"), (None, "three")], "doc_id long, text string"), words_file, end=2).collect()
    assert sorted((r.doc_id for r in rows), key=str) == [large, None, None]


def test_words_are_encoded_as_the_tokenizer_does(words_file):
    tokenizer, encoder = Tokenizer.from_file(words_file), TextEncoder(words_file, 2)
    texts = ["ΟΔΟΣ οδος, ΣΑΣ.", "İstanbul! İ", "it's. don't, x'. 'tis", "été, été.", "a̸. ≮", "(hello) [x]...", "½ ² a1b2 ١٢", "ﬁne ŒUVRE ǅ ẞ.",
             "a--b, _x_ __", "東京都。 한국어!", "\tx\r\ny, z", "", "..."]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_languages_without_ids_and_letters(spark):
    english, german = "the cat sat on the mat and looked at the dog", "der Hund und die Katze sitzen auf einer Matte"
    rows = [(None, f"{text} {i}", lang) for i in range(4500) for text, lang in ((english, "en"), (german, "de"))]
    languages = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(0, "²"), (1, "½ 10"), (2, "the dog and the mat"), (3, "die Katze und der Hund")], "id int, text string")
    found = {r.id: (r.lang_pred, r.score) for r in identify_languages(texts, languages).collect()}
    assert found[0] == found[1] == ("und", 0)
    assert (found[2][0], found[3][0]) == ("en", "de")


def test_languages_are_told_where_executors_lack_the_package(tmp_path):
    script = f"""
import sys, tempfile
sys.path.insert(0, {ROOT!r})
from pyspark.sql import SparkSession
from shopflow.llm.language import fit_languages, identify_languages
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
texts = spark.createDataFrame([(1, "the cat and the dog " * 20, "en")], "doc_id long, text string, lang string")
print("found", identify_languages(texts, fit_languages(texts)).first().lang_pred)
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "found en" in out.stdout, out.stderr[-2000:]


def test_an_item_without_an_id_still_removes_its_leak(spark):
    item = "what is the boiling point of water at sea level in degrees"
    benchmark = spark.createDataFrame([(None, item), (7, "another question about the capital of a country"), (8, None)], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"so, {item}?"), (2, "nothing of that kind")], "doc_id long, text string")
    assert [tuple(r) for r in contaminated_documents(documents, benchmark).collect()] == [(1, None, 0)]
    assert [r.doc_id for r in without_benchmark(documents, benchmark).collect()] == [2]


def test_archives_are_dated_in_utc_and_revisits_name_their_original(spark, scratch):
    html = "<p>made up for the test</p>" * 10
    pages = spark.createDataFrame([(3, "http://b.example/", html), (2, "http://a.example/\nx", html), (None, "http://c.example/", html)], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        write_archives(pages, f"{scratch}/archives")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    files = [os.path.join(scratch, "archives", f) for f in os.listdir(f"{scratch}/archives") if f.endswith(".gz")]
    records = [r for f in files for r in parse_archive(gzip.open(f).read())]
    fields = {r["record_id"]: dict(r["fields"]) for r in records}
    now = datetime.now(UTC).replace(tzinfo=None)
    assert all(abs(now - datetime.strptime(f["warc-date"], "%Y-%m-%dT%H:%M:%SZ")) < timedelta(hours=1) for f in fields.values())
    revisits = [f for f in fields.values() if f["warc-type"] == "revisit"]
    assert [f["warc-refers-to-target-uri"] for f in revisits] == ["http://a.example/%0Ax"]
    assert fields[revisits[0]["warc-refers-to"]]["warc-target-uri"] == "http://a.example/%0Ax"
    assert read_captures(spark, f"{scratch}/archives").count() == 3
