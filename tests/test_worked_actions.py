"""Worked example over ten actions: kinds, repeated ids, unknown users, pages outside the flow, same-named products."""

from __future__ import annotations

import pytest

from shopflow.operators import actions as A
from shopflow.operators import categories as CAT
from shopflow.plans import categories as PC
from shopflow.plans import funnel as FN
from shopflow.plans import regions as R
from shopflow.sources.conditions import Condition
from tests import builders as B

COND = Condition(start_date="2019-07-17", end_date="2019-07-25", start_age=20, end_age=50, target_page_flow=(1, 2, 3, 4))


@pytest.fixture(scope="module")
def tables(spark):
    d1, d2, d3 = "2019-07-17", "2019-07-25", "2019-07-26"
    rows = [
        dict(date=d1, user_id=1, session_id="s1", page_id=1, click_category_id=1, click_product_id=1, city_id=1),
        dict(date=d1, user_id=1, session_id="s1", page_id=9, city_id=1),
        dict(date=d1, user_id=1, session_id="s1", page_id=2, order_category_ids="1,1,2", city_id=1),
        dict(date=d1, user_id=1, session_id="s1", page_id=3, pay_category_ids="2", city_id=1),
        dict(date=d2, user_id=2, session_id="s2", page_id=1, click_category_id=2, click_product_id=1,
             order_category_ids="3", city_id=2),
        dict(date=d2, user_id=2, session_id="s2", page_id=1, click_category_id=1, click_product_id=1, city_id=1),
        dict(date=d2, user_id=2, session_id="s2", page_id=2, order_category_ids="2", pay_category_ids="1", city_id=1),
        dict(date=d1, user_id=3, session_id="s3", page_id=1, click_category_id=3, click_product_id=1, city_id=3),
        dict(date=d1, user_id=4, session_id="s4", page_id=1, click_category_id=3, click_product_id=2, city_id=1),
        dict(date=d3, user_id=1, session_id="s5", page_id=1, click_category_id=3, click_product_id=3, city_id=1),
    ]
    for seq, r in enumerate(rows, start=1):
        r["action_time"] = f"2019-07-17 00:00:{seq:02d}"
    acts = B.actions(spark, rows)
    users = B.users(spark, [(1, "u1", "One", 20, None, "M"), (2, "u2", "Two", 50, None, "F"), (3, "u3", "Three", 51, None, "M")])
    cities = B.cities(spark, [(1, "A", "N"), (2, "B", "N"), (3, "C", "N")])
    products = B.products(spark, [(1, "P", None), (2, "P", None), (3, "R", None)])
    return acts, users, cities, products


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_top_categories(tables):
    acts, users, _, _ = tables
    assert rows(PC.category_top10(acts, users, COND)) == [(1, 2, 2, 0), (2, 1, 2, 1)]


def test_top_sessions_count_each_listed_id_once(tables):
    acts, users, _, _ = tables
    got = rows(PC.category_top_sessions(acts, users, COND))
    assert got == [(1, "s1", 2), (1, "s2", 1), (2, "s1", 2), (2, "s2", 2)]


def test_conversion_skips_pages_outside_the_flow(tables):
    acts, users, _, _ = tables
    got = rows(FN.page_conversion(acts, users, COND))
    assert got == [(1, 2, 2, 3, "66.67%"), (2, 3, 1, 2, "50.00%")]


def test_area_top_products_merge_names_and_ignore_the_condition(tables):
    acts, _, cities, products = tables
    got = rows(R.area_product_top3(acts, cities, products))
    assert got == [("N", "P", 5, "A:60.00%,B:20.00%,其他:20.00%"), ("N", "R", 1, "A:100.00%,其他:0.00%")]


def test_filter_condition_joins_users(tables):
    acts, users, _, _ = tables
    assert A.filter_condition(acts, users, COND).count() == 7


def test_duplicate_user_rows_double_actions(spark, tables):
    acts, users, _, _ = tables
    doubled = users.unionByName(users.where("user_id = 2"))
    top = dict((r[0], r[1:]) for r in PC.category_top10(acts, doubled, COND).collect())
    # user 2 contributes clicks on categories 2 and 1 and an order of 2; each now counts twice
    assert top[1] == (3, 2, 0)
    assert top[2] == (2, 3, 1)
    conv = rows(FN.page_conversion(acts, doubled, COND))
    # s2's pages 1,1,2 become 1,1,1,1,2,2: one 1->2 hop, four visits of page 1 from s2
    assert conv[0] == (1, 2, 2, 5, "40.00%")


def test_kinds(tables):
    acts, _, _, _ = tables
    kinds = [r["kind"] for r in A.classify_action(acts).orderBy("action_time").collect()]
    assert kinds == ["click", "other", "order", "pay", "click", "click", "order", "click", "click", "click"]


def test_intersect_and_overlap(tables):
    acts, _, _, _ = tables
    got = [r["categories"] for r in CAT.category_intersect(acts, [2, 3]).orderBy("action_time").collect()]
    assert got == [[], [2], [2], [2], [], [2], [3], [3], [3]]
    assert CAT.filter_category_overlap(acts, []).count() == 0
    # row 7 is an order (order list 2), so its pay list is not consulted
    assert CAT.filter_category_overlap(acts, [1]).count() == 3
