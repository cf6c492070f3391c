"""Properties: totals add up, rates are bounded, repartitioning changes nothing, and random logs match brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow import queries
from shopflow.operators import ads as AD
from shopflow.operators import categories as CAT
from shopflow.plans import categories as PC
from shopflow.sources import adlog as L
from shopflow.sources import tables as T
from shopflow.sources.conditions import Condition
from tests import builders as B
from tests import compare


def test_daily_counts_add_up_to_the_parsed_clicks(spark, sf001):
    clicks = L.parse_ad_lines(T.ad_click_log(spark, sf001))
    total = AD.ad_daily_counts(clicks).agg(F.sum("click_count")).collect()[0][0]
    assert total == clicks.count()
    by_batch = queries.ad_batch_counts(spark, sf001).agg(F.sum("click_count")).collect()[0][0]
    assert by_batch == total


def test_conversion_rates_are_bounded(spark, sf001):
    for r in queries.page_conversion_by_condition(spark, sf001).collect():
        assert 0 < r["hop_count"] <= r["visit_count"]
        assert 0 < float(r["conversion_rate"].rstrip("%")) <= 100


def test_results_survive_repartitioning(spark, sf001):
    acts, users = T.action_log(spark, sf001), T.user_info(spark, sf001)
    cond = Condition(start_date="2024-05-03", end_date="2024-05-25", start_age=20, end_age=50)
    shuffled = acts.repartition(7, "session_id")
    for fn in (PC.category_top10, PC.category_top_sessions):
        assert compare.spark_rows(fn(acts, users, cond)) == compare.spark_rows(fn(shuffled, users.repartition(3), cond))


TOKENS = st.sampled_from(["1", "2", "3", " 2", "3 ", "", "n/a", "02", "-1", "99999999999999999999"])
LISTS = st.one_of(st.none(), st.lists(TOKENS, min_size=1, max_size=4).map(",".join))
ROWS = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.sampled_from([-1, 1, 2, 4]), LISTS, LISTS), min_size=1, max_size=25
)


def _ids(text):
    if text is None:
        return None
    out = []
    for tok in text.split(","):
        tok = tok.strip(" ")
        if tok.lstrip("+-").isdigit() and tok[:1] not in ("",) and abs(int(tok)) < 2**63:
            out.append(int(tok))
    return out


def _brute(rows):
    counts, touches = Counter(), Counter()
    for session, click, orders, pays in rows:
        if click != -1:
            kind, ids = "click", [click]
        elif orders is not None:
            kind, ids = "order", _ids(orders)
        elif pays is not None:
            kind, ids = "pay", _ids(pays)
        else:
            continue
        for i in ids:
            counts[(i, kind)] += 1
        for i in set(ids):
            touches[(i, session)] += 1
    per_cat = {}
    for (i, kind), n in counts.items():
        c = per_cat.setdefault(i, [0, 0, 0])
        c[["click", "order", "pay"].index(kind)] += n
    return Counter({(i, *c): 1 for i, c in per_cat.items()}), Counter({(i, s, n): 1 for (i, s), n in touches.items()})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_category_counts_match_brute_force(spark, rows):
    acts = B.actions(
        spark,
        [
            dict(date="2024-05-01", user_id=1, session_id=s, action_time=f"t{i:03d}", click_category_id=c,
                 order_category_ids=o, pay_category_ids=p)
            for i, (s, c, o, p) in enumerate(rows)
        ],
    )
    want_counts, want_touches = _brute(rows)
    assert compare.spark_rows(CAT.category_action_counts(acts)) == want_counts
    assert compare.spark_rows(CAT.category_session_counts(acts)) == want_touches


CLICK_ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=3 * 86_400_000 - 1),  # ms within three UTC days
        st.sampled_from(["u1", "u2", "u3"]),
        st.sampled_from(["1", "2"]),
    ),
    min_size=1,
    max_size=30,
)


def _admitted_brute(rows, threshold):
    ordered = sorted((ts, 0, off, user, ad) for off, (ts, user, ad) in enumerate(rows))
    counts, banned_at, kept = Counter(), {}, []
    for ts, part, off, user, ad in ordered:
        if user in banned_at:
            continue
        key = (ts // 86_400_000, user, ad)
        counts[key] += 1
        kept.append(off)
        if counts[key] > threshold:
            banned_at[user] = off
    return sorted(kept), sorted(banned_at)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=CLICK_ROWS)
def test_admission_matches_brute_force(spark, rows):
    lines = [f"{ts},N,A,{user},{ad}" for ts, user, ad in rows]
    clicks = L.parse_ad_lines(B.ad_log(spark, lines))
    want_kept, want_banned = _admitted_brute(rows, 2)
    got_kept = sorted(r["kafka_offset"] for r in AD.ad_clicks_admitted(clicks, 2).collect())
    got_banned = sorted(r["user_id"] for r in AD.ad_blacklist(clicks, 2).collect())
    assert got_kept == want_kept
    assert got_banned == want_banned


SESSION_ROWS = st.lists(
    st.tuples(st.sampled_from(["s1", "s2"]), st.integers(min_value=0, max_value=5), st.integers(min_value=1, max_value=5)),
    min_size=1,
    max_size=25,
)


def _conversion_brute(rows, flow):
    pages = set(flow)
    steps = {(a, b) for a, b in zip(flow, flow[1:])}
    visits, hops = Counter(), Counter()
    for session in {r[0] for r in rows}:
        seq = sorted((t, p) for s, t, p in rows if s == session and p in pages)
        for _, p in seq:
            visits[p] += 1
        for (_, a), (_, b) in zip(seq, seq[1:]):
            if (a, b) in steps:
                hops[(a, b)] += 1
    return {(a, b): (n, visits[a]) for (a, b), n in hops.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=SESSION_ROWS)
def test_conversion_matches_brute_force(spark, rows):
    from shopflow.plans import funnel as FN

    flow = (1, 2, 3, 2)
    acts = B.actions(
        spark,
        [dict(date="2024-05-01", user_id=1, session_id=s, action_time=f"2024-05-01 00:00:0{t}", page_id=p) for s, t, p in rows],
    )
    users = B.users(spark, [(1, "u", "U", 30, None, "F")])
    got = {(r[0], r[1]): (r[2], r[3]) for r in FN.page_conversion(acts, users, Condition(target_page_flow=flow)).collect()}
    assert got == _conversion_brute(rows, flow)
