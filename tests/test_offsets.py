"""Records of a topic pass once, by ranges of offsets, and sliding windows fold into spans."""

from __future__ import annotations

import datetime as dt
import random
import time

import numpy as np
import pytest

from shopflow.operators import ads as AD
from shopflow.sources import adlog as L
from shopflow.sources.tables import AD_LOG_SCHEMA

NOON = dt.datetime(2024, 5, 3, 12)


def _runs(offsets):
    """The ranges [start, end) of a set of numbers."""
    starts = sorted(o for o in offsets if o - 1 not in offsets)
    ends = sorted(o + 1 for o in offsets if o + 1 not in offsets)
    return list(zip(starts, ends))


def _log(spark, rows, path, mode="append"):
    spark.createDataFrame(rows, AD_LOG_SCHEMA).coalesce(1).write.mode(mode).parquet(path)


@pytest.fixture(scope="module")
def clicks_with_gaps(spark):
    rng = random.Random(10)
    start = 1_714_700_000_000
    times = [start + rng.choice([0, 1, 4999, 5000, 3_600_000, 9_000_000]) + rng.randrange(3) * 5000 for _ in range(60)]
    return spark.createDataFrame([(t, rng.choice("ab")) for t in times], "ts long, ad_id string")


def test_spans_unfold_to_the_sliding_windows(clicks_with_gaps):
    buckets = AD.slide_buckets(clicks_with_gaps)
    spans = AD.sliding_window_spans(buckets).collect()
    step = dt.timedelta(seconds=5)
    unfolded = {
        (s.ad_id, s.first_start + k * step): s.click_count for s in spans for k in range((s.last_start - s.first_start) // step + 1)
    }
    windows = {(w.ad_id, w.window_start): w.click_count for w in AD.sliding_window_counts(buckets).collect()}
    assert unfolded == windows
    ordered = sorted(spans, key=lambda s: (s.ad_id, s.first_start))
    touching = [(a, b) for a, b in zip(ordered, ordered[1:]) if a.ad_id == b.ad_id and a.last_start + step == b.first_start]
    assert touching and all(a.click_count != b.click_count for a, b in touching)  # spans are as long as possible
    assert AD.sliding_window_spans(buckets.where("false")).collect() == []
