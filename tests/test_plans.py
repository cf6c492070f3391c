"""Plan shapes: no cartesian product or Python UDF, top-k limits pushed before the shuffle, filters at the scan."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest

from shopflow import queries

BATCH_QUERIES = [
    "category_top10", "category_top_sessions", "category_top10_by_condition", "page_conversion",
    "page_conversion_by_condition", "area_product_top3", "city_remark", "top_k_per_group", "top_k_global",
    "ad_clicks_admitted", "area_ad_top3", "ad_last_hour", "daily_active_users", "filter_condition",
    "semi_join_top_categories", "session_page_path", "collect_by_key", "ad_blacklist", "split_ids",
]


def _plan(df) -> str:
    """The physical plan text as ``explain`` prints it (after a run, adaptive execution's final plan)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_python(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["category_top_sessions", "top_k_per_group", "area_product_top3", "area_ad_top3"])
def test_top_k_per_group_limits_before_shuffle(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_banning_clicks_shuffle_the_first_clicks_of_a_group_once(spark):
    from shopflow.operators.ads import banning_clicks

    clicks = spark.range(1000).selectExpr("id AS ts", "'bot' AS user_id", "'1' AS ad_id", "0 AS kafka_partition", "id AS kafka_offset")
    found = banning_clicks(clicks, 2)
    steps = re.findall(r"^\(\d+\) (Exchange|WindowGroupLimit)", _plan(found), re.M)
    assert steps == ["WindowGroupLimit", "Exchange", "WindowGroupLimit", "Exchange"]
    assert [tuple(r.ban_pos) for r in found.collect()] == [(2, 0, 2)]


def test_admission_reads_the_ad_log_once(spark, sf0001):
    """The clicks and the list of banned users come from one shuffle of unique records."""
    df = queries.ad_clicks_admitted(spark, sf0001)
    df.collect()
    final = _plan(df).split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1


def test_date_bounds_reach_the_scan(spark, sf0001):
    df = queries.filter_condition(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert "GreaterThanOrEqual(date,2024-05-03)" in plan
    assert "LessThanOrEqual(date,2024-05-25)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = queries.page_visit_counts(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert "ReadSchema: struct<page_id:bigint>" in plan


def test_a_user_with_very_many_sessions_is_split(spark, capsys):
    from pyspark.sql import functions as F

    from shopflow.plans.categories import category_top_sessions
    from shopflow.sources.conditions import Condition
    from tests import builders as B

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    one = B.actions(spark, [dict(date="2024-05-01", action_time="t", click_category_id=1)]).drop("user_id", "session_id")
    ids = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("session_id")
    )
    actions = ids.select("*", *[F.lit(v).cast(t).alias(c) for (c, t), v in zip(one.dtypes, one.first())])
    users = spark.range(60_000).select(F.col("id").alias("user_id"), F.lit(30).alias("age"))
    top = spark.createDataFrame([(1,)], "category_id long")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = category_top_sessions(actions, users, Condition(), top_categories=top)
        assert len(found.collect()) == 10
        found.explain()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in capsys.readouterr().out


def test_a_longer_log_counts_sessions_in_more_tasks(spark, monkeypatch):
    """Each task keeps its sessions in memory, so their number must not grow with the log."""
    from shopflow.plans import categories
    from tests import builders as B

    monkeypatch.setattr(categories, "ACTIONS_PER_TASK", 10, raising=False)
    rows = [dict(date="2024-05-01", action_time="t", user_id=1 + n % 2, session_id=f"s{n % 5}", click_category_id=1 + n % 3) for n in range(45)]
    users = B.users(spark, [dict(user_id=1, age=30), dict(user_id=2, age=40), dict(user_id=2, age=40)])
    conditions = spark.createDataFrame([("all", "{}"), ("young", '{"endAge": "35"}')], "cond_name string, params_json string")
    found = categories.category_top_sessions_by_condition(B.actions(spark, rows), users, conditions)
    plan = _plan(found)
    assert re.search(r"hashpartitioning\(cond_name#\d+, category_id#\d+L?, session_id#\d+, 5\)", plan)
    expected = Counter()
    for r in rows:
        for cond, weight in (("all", r["user_id"]), ("young", int(r["user_id"] == 1))):
            expected[cond, r["click_category_id"], r["session_id"]] += weight
    assert {tuple(r[:3]): r[3] for r in found.collect()} == {k: v for k, v in expected.items() if v}
