"""Every stage of the corpus pipeline on small rows built here, with nulls, repeats and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, found string, document long"
WORDS = {"aa": ["banana", "mamba", "nabana", "sahara", "panama"], "oo": ["kolomo", "tokoro", "molok", "gonzo", "homolo"]}
ITEM = "mamba sahara banana panama nabana mamba banana sahara panama nabana mamba mamba"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: clean ones in two languages, then junk (110 on), a copy, a leak and odd rows."""
    rng = random.Random(6)
    prose = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n)) + "."
    rows = [(i, prose(lang, 60 + i), lang) for i, lang in enumerate(["aa", "oo"] * 50)]
    rows += [(i, prose("aa", 60).upper() + " !!! ###", "aa") for i in range(110, 150)]
    rows += [(200, rows[0][1], "aa"), (201, prose("aa", 40) + " " + ITEM, None), (202, None, "aa"), (203, "", None), (204, "12 !", "oo")]
    rows += [rows[1], (None, prose("oo", 70), None)]
    return [(i, text, lang, None, None, "kept as it is", None, 7) for i, text, lang in rows]


def _folder(spark, path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _stages(spark, docs, folder):
    """The ids that each stage but the last keeps, and the packed pieces."""
    kept, columns = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        if name != "packing":
            assert docs.dtypes == columns
            assert docs.where("score != 'kept as it is' or document != 7").isEmpty()
            kept[name] = [r.doc_id for r in docs.collect()]
    return kept, docs.collect()


def test_stages_keep_clean_documents(spark, scratch, rows):
    labels = [(i, int(i < 100), 0) for i in range(150) if i % 3] + [(None, 1, 0), (5, None, None)]
    kept, pieces = _stages(spark, spark.createDataFrame(rows, COLUMNS), _folder(spark, scratch, labels))
    clean = set(range(100))
    assert set(kept["language"]) == clean | set(range(110, 150)) | {200, 201, None}  # no text or no letter: gone
    assert set(kept["quality"]) == clean | {200, 201, None}
    assert len(kept["quality"]) == 104  # the repeated row is still there
    left = kept["near duplicates"]
    assert len(left) == len(set(left)) and 200 not in left and {0, 1, None} <= set(left)
    assert set(left) - set(kept["benchmark"]) == {201}
    assert {p.doc_id for p in pieces} == set(kept["benchmark"])


def test_stages_without_labels_reject_nothing_for_them(spark, scratch, rows):
    docs = spark.createDataFrame([r[:2] + (None,) + r[3:] for r in rows], COLUMNS)
    folder = _folder(spark, scratch, [])
    kept = corpus_pipeline.good_quality(spark, corpus_pipeline.known_language(spark, docs, folder), folder)
    assert kept.count() == len(rows)


def test_stages_pass_an_empty_table(spark, scratch, rows):
    kept, pieces = _stages(spark, spark.createDataFrame(rows, COLUMNS).limit(0), _folder(spark, scratch, []))
    assert not any(kept.values()) and not pieces
