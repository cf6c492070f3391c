"""Distinct-user estimates stay within 5% of the exact counts."""

from __future__ import annotations

from shopflow import queries


def test_daily_active_estimate(spark, sf001):
    exact = {r["day"]: r["active_users"] for r in queries.daily_active_users(spark, sf001).collect()}
    est = {r["day"]: r["active_users_est"] for r in queries.approx_daily_active_users(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, n, est[day])


def test_daily_ad_users_estimate(spark, sf001):
    from pyspark.sql import functions as F

    from shopflow.functions.timecols import day_label

    clicks = queries.parse_ad_lines(spark, sf001)
    exact = clicks.groupBy(day_label("ts").alias("day"), "ad_id").agg(F.countDistinct("user_id").alias("n"))
    est = queries.approx_ad_daily_unique_users(spark, sf001)
    joined = exact.join(est, ["day", "ad_id"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r["n"] is not None and r["users_est"] is not None
        assert abs(r["users_est"] - r["n"]) <= 0.05 * r["n"], tuple(r)


def test_estimate_ignores_repeats(spark, sf001):
    from shopflow.operators.ads import approx_daily_active_users

    clicks = queries.parse_ad_lines_strict(spark, sf001)
    once = {r[0]: r[1] for r in approx_daily_active_users(clicks).collect()}
    twice = {r[0]: r[1] for r in approx_daily_active_users(clicks.unionByName(clicks)).collect()}
    assert once == twice
