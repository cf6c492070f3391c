"""Input that must be refused: unreadable job conditions and times beyond Spark's timestamps. All of it is made up."""

from __future__ import annotations

import pytest

from shopflow.operators.ads import ad_daily_counts
from shopflow.sources.adlog import ad_line_rejects, parse_ad_lines
from shopflow.sources.conditions import ConditionError, load_conditions


@pytest.mark.parametrize("text", ["{abc", '{"startDate" 1}', '{"startDate": "2024-05-01", "endDa'])
def test_unreadable_condition_fails_with_its_name(spark, text):
    rows = spark.createDataFrame([("broken one", text)], "cond_name string, params_json string")
    with pytest.raises(ConditionError, match="broken one"):
        load_conditions(rows)


def test_empty_condition_has_no_bounds(spark):
    rows = spark.createDataFrame([("all", "{}")], "cond_name string, params_json string")
    assert load_conditions(rows)[0].start_date in (None, "")


def test_times_beyond_timestamps_are_quarantined(spark):
    lines = ["9223372036854775807,N,A,1,5", "1714521600000000000,N,A,1,5", "1714521600000,N,A,1,5"]
    log = spark.createDataFrame([(x, 0, i) for i, x in enumerate(lines)], "value string, kafka_partition int, kafka_offset long")
    assert [r["reason"] for r in ad_line_rejects(log).collect()] == ["bad_ts"] * 2
    assert ad_daily_counts(parse_ad_lines(log)).count() == 1
