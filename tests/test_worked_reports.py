"""Small hand-worked tables for lists, maps, reports and resumed streams, which have no reference SQL."""

from __future__ import annotations

import os

import pytest

from shopflow import queries
from shopflow.operators import actions as A
from shopflow.operators import ads as AD
from shopflow.operators import sessions as S
from shopflow.plans import regions as R
from shopflow.plans.attribution import ad_order_attribution
from shopflow.sources import adlog as L
from shopflow.sources.conditions import Condition
from shopflow.sources.tables import ACTION_COLUMNS
from shopflow.streaming import jobs as J
from tests import builders as B

COND = Condition(target_page_flow=(1, 2), unused={"city": "A"})


@pytest.fixture(scope="module")
def tables(spark):
    pages = [("s1", 2, 1), ("s1", 1, 1), ("s1", 3, 2), ("s2", 1, 2), ("s3", 1, 3)]
    acts = B.actions(spark, [
        dict(date="2024-05-01", user_id=1, session_id=s, page_id=p, city_id=c, click_category_id=7, click_product_id=1,
             action_time=f"2024-05-01 00:00:0{p}")
        for s, p, c in pages
    ])
    users = B.users(spark, [(1, "u", "U", 30, None, None)])
    return acts, users, B.cities(spark, [(1, "A", "N"), (2, "B", "N"), (3, None, "N")]), B.products(spark, [(1, "P", None)])


def test_scan_paths_and_pairs(tables):
    acts = tables[0]
    assert A.table_scan(acts).count() == 5 and set(A.table_scan(acts).columns) <= set(ACTION_COLUMNS)
    paths = S.session_page_path(acts)
    hops = {r["session_id"]: [tuple(h) for h in r["hops"]] for r in S.adjacent_pairs(paths).collect()}
    assert hops == {"s1": [(1, 2), (2, 3)], "s2": [], "s3": []}


def test_leading_cities_and_city_map(tables):
    acts, _, cities, products = tables
    top = R.top_k_in_array(acts, cities, products).collect()
    assert [(r["area"], r["product_name"], [tuple(c) for c in r["top_cities"]]) for r in top] == [("N", "P", [("A", 2), ("B", 2)])]
    assert R.count_map(acts, cities, products).first()["city_clicks"] == {"A": 2, "B": 2}


def test_ads_of_an_area_are_listed_largest_first(spark):
    totals = spark.createDataFrame([("d", "N", "2", 1), ("d", "N", "10", 1), ("d", "N", "3", 5)], "day string, area string, ad_id string, total_count long")
    assert [tuple(a) for a in AD.collect_by_key(totals).first()["ads"]] == [("3", 5), ("10", 1), ("2", 1)]


def test_last_click_within_a_day_gets_the_order(spark):
    at = B.utc_ms("2024-05-02 10:00:00")
    day = 86_400_000
    lines = [(at - day, "u_edge", 1), (at - day - 1, "u_old", 1), (at, "u_now", 2), (at + 1, "u_late", 2),
             (at - 5, "u_tie", 3), (at - 5, "u_tie", 2), (at - 900, "u_tie", 1)]
    ids = {name: i for i, name in enumerate(dict.fromkeys(u for _, u, _ in lines), start=1)}
    clicks = L.parse_ad_lines_strict(B.ad_log(spark, [f"{t},N,A,{ids[u]},{ad}" for t, u, ad in lines]))
    orders = B.actions(spark, [
        dict(user_id=i, session_id="s", action_time="2024-05-02 10:00:00", order_category_ids="1") for i in ids.values()
    ])
    got = sorted(tuple(r) for r in ad_order_attribution(clicks, orders).collect())
    assert got == [("1", 3, 1, 0), ("2", 3, 2, 0), ("3", 1, 0, 0)]


def _land(spark, scratch: str, lines: list[str], start: int) -> None:
    B.ad_log(spark, lines, start_offset=start).coalesce(1).write.parquet(f"{scratch}/out{start}")
    part = next(f for f in os.listdir(f"{scratch}/out{start}") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/log", exist_ok=True)
    os.rename(f"{scratch}/out{start}/{part}", f"{scratch}/log/{start}.parquet")


def test_clicks_behind_the_watermark_are_dropped(spark, scratch):
    stores = J.Stores(f"{scratch}/stores")
    for start, time in enumerate(["2024-05-03 10:00:00", "2024-05-03 11:00:00", "2024-05-01 10:00:00"]):
        _land(spark, scratch, [f"{B.utc_ms(time)},N,A,1,1"], start)
        records = J.L.parse_lines(spark.readStream.schema(J.LANDED_SCHEMA).parquet(f"{scratch}/log"))
        J.daily_counts(records, stores, lateness="2 hours").awaitTermination()
    assert [(r["day"], r["click_count"]) for r in stores.daily.latest(spark).collect()] == [("2024-05-03", 2)]
