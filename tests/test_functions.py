"""Column functions against plain Python: percent rounding, id lists, UTC labels, condition parsing."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from shopflow.functions import day_label, id_list, minute_label, percent_text, second_label
from shopflow.sources.conditions import Condition, ConditionError, load_conditions


def python_percent(n: int, d: int) -> str:
    exact = Fraction(n * 100, d)
    whole, rest = divmod(exact * 100, 1)
    whole = int(whole)
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return f"{whole // 100}.{whole % 100:02d}%"


def test_percent_is_half_even_on_the_exact_ratio(spark):
    df = spark.range(0, 161).crossJoin(spark.range(1, 161).withColumnRenamed("id", "d")).where("id <= d")
    got = df.select("id", "d", percent_text("id", "d").alias("p")).collect()
    bad = [(r["id"], r["d"], r["p"]) for r in got if r["p"] != python_percent(r["id"], r["d"])]
    assert not bad, bad[:5]
    samples = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (1, 1), (0, 5), (29, 20000)], "n long, d long")
    texts = [r[0] for r in samples.select(percent_text("n", "d")).collect()]
    assert texts == ["3.12%", "12.50%", "66.67%", "100.00%", "0.00%", "0.14%"]


def test_id_lists(spark):
    df = spark.createDataFrame([("3, 5,,n/a,3",), ("7,7,12",), (" 4,6",), ("3,,",), (None,), ("n/a",)], "s string")
    got = [r[0] for r in df.select(id_list("s")).collect()]
    assert got == [[3, 5, 3], [7, 7, 12], [4, 6], [3], None, []]


def test_utc_labels_ignore_the_session_zone(spark):
    times = [0, 1_563_596_390_366, 1_714_522_240_999, 1_716_940_799_999]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(t,) for t in times], "ts long")
        got = df.select(day_label("ts"), minute_label("ts"), second_label("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for t, row in zip(times, got):
        u = dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc)
        assert tuple(row) == (u.strftime("%Y-%m-%d"), u.strftime("%H:%M"), u.strftime("%Y-%m-%d %H:%M:%S"))


def test_loose_condition_text(spark):
    table = spark.createDataFrame(
        [
            ("a", '{startDate:"2024-05-03", endDate:"", startAge: "20", endAge: "0", gender:"F", targetPageFlow:"1,2,2,3,1,2"}'),
            ("b", '{"startDate": "2024-05-01", "endAge": 65}'),
        ],
        "cond_name string, params_json string",
    )
    a, b = load_conditions(table)
    assert (a.start_date, a.end_date, a.start_age, a.end_age) == ("2024-05-03", None, 20, None)
    assert a.flow_steps == [(1, 2), (2, 2), (2, 3), (3, 1)]
    assert a.unused == {"gender": "F"}
    assert (b.start_date, b.start_age, b.end_age) == ("2024-05-01", None, 65)
    assert Condition.from_json('{startDate:"x", endAge: 5}').end_age == 5


def test_unreadable_condition_fails_with_its_name(spark):
    table = spark.createDataFrame([("broken.one", "not json at all")], "cond_name string, params_json string")
    with pytest.raises(ConditionError, match="broken.one"):
        load_conditions(table)


def test_queries_do_not_depend_on_the_session_zone(spark, sf0001):
    from shopflow import queries
    from tests import compare

    names = ["daily_first_seen", "ad_daily_counts", "ad_last_hour", "time_labels", "ad_minute_counts"]

    def results():
        return {n: compare.spark_rows(getattr(queries, n)(spark, sf0001)) for n in names}

    utc = results()
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        other = results()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
