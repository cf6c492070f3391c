"""Worked example over eight ad clicks around midnight, with a blacklist threshold of 2."""

from __future__ import annotations

import json

import pytest

from shopflow.operators import ads as AD
from shopflow.sources import adlog as L
from tests import builders as B

CLICKS = [
    ("2019-07-20 23:00:40", "A", "u1", "1"),
    ("2019-07-20 23:30:00", "A", "u1", "1"),
    ("2019-07-20 23:30:20", "B", "u1", "1"),
    ("2019-07-20 23:40:00", "A", "u1", "2"),
    ("2019-07-20 23:58:00", "A", "u2", "1"),
    ("2019-07-20 23:59:59", "A", "u2", "1"),
    ("2019-07-21 00:00:00", "A", "u2", "1"),
    ("2019-07-21 00:00:30", "A", "u1", "2"),
]


@pytest.fixture(scope="module")
def clicks(spark):
    lines = [f"{B.utc_ms(t)},N,{city},{user},{ad}" for t, city, user, ad in CLICKS]
    return L.parse_ad_lines(B.ad_log(spark, lines))


def test_blacklist(clicks):
    assert [r[0] for r in AD.ad_blacklist(clicks, 2).collect()] == ["u1"]
    assert [tuple(r) for r in AD.blacklist_union(clicks, 2).collect()] == [("u1", "2019-07-20")]


def test_admitted_keeps_the_banning_click(clicks):
    kept = sorted(r["kafka_offset"] + 1 for r in AD.ad_clicks_admitted(clicks, 2).collect())
    assert kept == [1, 2, 3, 5, 6, 7]
    anti = sorted(r["kafka_offset"] + 1 for r in AD.anti_join_blacklist(clicks, AD.ad_blacklist(clicks, 2)).collect())
    assert anti == [5, 6, 7]


def test_odd_clicks_ban_as_their_group_says(spark):
    """Clicks without ad, time or user ban nobody; copies of a click count, and none of them comes after itself."""
    rows = [(1, "no ad", None, n) for n in range(4)] + [(None, "no time", "1", n) for n in range(10, 14)]
    rows += [(1, None, "1", n) for n in range(20, 24)] + [(5, "copies", "1", 30)] * 4 + [(6, "copies", "2", 31), (None, "copies", "2", 32)]
    clicks = spark.createDataFrame(
        [(ts, "N", "A", user, ad, 0, offset) for ts, user, ad, offset in rows],
        "ts long, area string, city string, user_id string, ad_id string, kafka_partition int, kafka_offset long",
    )
    kept = sorted(r["kafka_offset"] for r in AD.ad_clicks_admitted(clicks, 2).collect())
    assert kept == sorted(offset for *_, offset in rows if offset != 31)


def test_clicks_without_a_user_meet_nobody_on_a_list(spark):
    rows = [("a", 1), ("b", 2), (None, 3), (None, None), ("a", None), ("a", -5)]
    clicks = spark.createDataFrame(rows, "user_id string, kafka_offset long")
    listed = spark.createDataFrame([("a", 7), (None, 8)], "user_id string, since int")
    other = AD.join_users(clicks, listed, "left_anti").select("user_id", "kafka_offset").collect()
    assert {tuple(r) for r in other} == {("b", 2), (None, 3), (None, None)}
    joined = AD.join_users(clicks, listed, "left").select("user_id", "kafka_offset", "since").collect()
    assert sorted(map(str, map(tuple, joined))) == sorted(str((u, n, 7 if u == "a" else None)) for u, n in rows)


def test_daily_counts_and_top_ads(clicks):
    daily = sorted(tuple(r) for r in AD.ad_daily_counts(clicks).collect())
    assert daily == [
        ("2019-07-20", "N", "A", "1", 4),
        ("2019-07-20", "N", "A", "2", 1),
        ("2019-07-20", "N", "B", "1", 1),
        ("2019-07-21", "N", "A", "1", 1),
        ("2019-07-21", "N", "A", "2", 1),
    ]
    top = dict((r["day"], r["top_ads_json"]) for r in AD.area_ad_top(AD.ad_area_totals(AD.ad_daily_counts(clicks))).collect())
    assert top == {"2019-07-20": '[{"1":5},{"2":1}]', "2019-07-21": '[{"1":1},{"2":1}]'}


def test_last_hour_orders_minutes_across_midnight(clicks):
    got = dict((r["ad_id"], r["minutes_json"]) for r in AD.ad_last_hour(clicks).collect())
    assert json.loads(got["1"]) == [{"23:30": 2}, {"23:58": 1}, {"23:59": 1}, {"00:00": 1}]
    assert json.loads(got["2"]) == [{"23:40": 1}, {"00:00": 1}]


def test_first_seen_and_active_users(clicks):
    seen = sorted(tuple(r) for r in AD.daily_first_seen(clicks).collect())
    assert seen == [
        ("2019-07-20", "u1", "2019-07-20 23:00:40"),
        ("2019-07-20", "u2", "2019-07-20 23:58:00"),
        ("2019-07-21", "u1", "2019-07-21 00:00:30"),
        ("2019-07-21", "u2", "2019-07-21 00:00:00"),
    ]
    dau = sorted(tuple(r) for r in AD.daily_active_users(AD.daily_first_seen(clicks)).collect())
    assert dau == [("2019-07-20", 2), ("2019-07-21", 2)]


def test_capped_counter(clicks):
    got = dict((r["field"], (r["capped_count"], r["over_limit"])) for r in AD.capped_counts(clicks, 2).collect())
    assert got["2019-07-20:u1:1"] == (2, True)
    assert got["2019-07-20:u2:1"] == (2, False)


def test_sliding_windows_hold_each_click_720_times(clicks):
    windows = AD.sliding_window_counts(AD.slide_buckets(clicks))
    total = windows.agg({"click_count": "sum"}).collect()[0][0]
    assert total == 720 * len(CLICKS)
    # brute force: the window starting at 23:00:00 holds every click of 23:00:00 - 23:59:59
    start = B.utc_ms("2019-07-20 23:00:00")
    brute = sum(1 for t, *_ in CLICKS if start <= B.utc_ms(t) < start + 3_600_000)
    row = windows.where(f"ad_id = '1' AND window_start = timestamp_millis({start})").collect()
    assert row[0]["click_count"] == sum(1 for t, _, _, ad in CLICKS if ad == "1" and start <= B.utc_ms(t) < start + 3_600_000)
    assert brute == 6


LINES = [
    ("1,N,A,101,5", ("1", "N", "A", "101", "5"), ("1", "N", "A", "101", "5")),
    ("1, N ,A,101,5", ("1", " N ", "A", "101", "5"), ("1", "N", "A", "101", "5")),
    ("1,N,A,101,5,x", ("1", "N", "A", "101", "5"), None),
    ("1,N,A,101,5,", ("1", "N", "A", "101", "5"), ("1", "N", "A", "101", "5")),
    ("1,N,A,101,", None, None),
    ("x,N,A,101,5", None, None),
    ("", None, None),
    (" 7,N,A,0101,5", None, ("7", "N", "A", "0101", "5")),
    ("99999999999999999999,N,A,1,2", None, None),
]


def test_line_parsers(spark):
    log = B.ad_log(spark, [line for line, _, _ in LINES])

    def parsed(df):
        return {r["kafka_offset"]: (str(r["ts"]), r["area"], r["city"], r["user_id"], r["ad_id"]) for r in df.collect()}

    lenient, strict = parsed(L.parse_ad_lines(log)), parsed(L.parse_ad_lines_strict(log))
    for i, (_, want_lenient, want_strict) in enumerate(LINES):
        assert lenient.get(i) == want_lenient, LINES[i]
        assert strict.get(i) == want_strict, LINES[i]
    reasons = {r["kafka_offset"]: r["reason"] for r in L.ad_line_rejects(log).collect()}
    assert reasons == {4: "too_few_fields", 5: "bad_ts", 6: "empty", 7: "bad_ts", 8: "bad_ts"}
    assert len(reasons) + len(lenient) == len(LINES)


def test_repeated_records_count_once(spark):
    log = B.ad_log(spark, ["1,N,A,u,1"])
    assert L.parse_ad_lines(log.unionByName(log)).count() == 1
    # the same line at a new offset is a new record
    again = B.ad_log(spark, ["1,N,A,u,1"], start_offset=5)
    assert L.parse_ad_lines(log.unionByName(again)).count() == 2
