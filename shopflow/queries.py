"""Named analyses over a folder of tables, each a function of ``(spark, base)``.

``base`` is a folder holding ``user_visit_action``, ``user_info``,
``city_info``, ``product_info``, ``ad_click_log`` and ``job_conditions`` as
``<name>.parquet``. Each function returns a DataFrame (nothing is collected);
the report and streaming entry points also write their stores under the
session's checkpoint folder (see :mod:`shopflow.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import actions as A
from shopflow.operators import ads as AD
from shopflow.operators import categories as CAT
from shopflow.operators import sessions as S
from shopflow.plans import categories as PC
from shopflow.plans import funnel as FN
from shopflow.plans import regions as R
from shopflow.plans import segments as SG
from shopflow.plans.attribution import ad_order_attribution as attribute_orders
from shopflow.plans.audience import condition_audience as audience
from shopflow.plans.remarks import ad_city_remark as count_ads_by_city
from shopflow.sinks.jdbc import category_rows, conversion_rows, session_rows
from shopflow.sources import adlog as L
from shopflow.sources import tables as T
from shopflow.sources.conditions import Condition, load_condition, load_conditions
from shopflow.streaming.jobs import (
    LANDED_SCHEMA,
    Stores,
    active_user_counts,
    active_user_jobs,
    ad_jobs,
    admit_clicks,
    capped_counter,
    daily_counts,
    first_click_per_day,
    ingest_clicks,
    land_records,
    slide_buckets,
)
from shopflow.workspace import checkpoint_root, run_folder


def _cond(spark: SparkSession, base: str) -> Condition:
    return load_condition(T.job_conditions(spark, base))


def _act(spark: SparkSession, base: str) -> DataFrame:
    return T.action_log(spark, base)


def _users(spark: SparkSession, base: str) -> DataFrame:
    return T.user_info(spark, base)


def _dims(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _act(spark, base), T.city_info(spark, base), T.product_info(spark, base)


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return L.parse_ad_lines(T.ad_click_log(spark, base))


def _strict_clicks(spark: SparkSession, base: str) -> DataFrame:
    return L.parse_ad_lines_strict(T.ad_click_log(spark, base))


# --- category report -------------------------------------------------------


def category_top10(spark: SparkSession, base: str) -> DataFrame:
    return PC.category_top10(_act(spark, base), _users(spark, base), _cond(spark, base))


def category_top_sessions(spark: SparkSession, base: str) -> DataFrame:
    return PC.category_top_sessions(_act(spark, base), _users(spark, base), _cond(spark, base))


def category_top10_by_condition(spark: SparkSession, base: str) -> DataFrame:
    return PC.category_top10_by_condition(_act(spark, base), _users(spark, base), T.job_conditions(spark, base))


def category_top_sessions_by_condition(spark: SparkSession, base: str) -> DataFrame:
    return PC.category_top_sessions_by_condition(_act(spark, base), _users(spark, base), T.job_conditions(spark, base))


def filter_condition(spark: SparkSession, base: str) -> DataFrame:
    return A.filter_condition(_act(spark, base), _users(spark, base), _cond(spark, base))


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    return A.filter_date_range(_act(spark, base), A.DEFAULT_START_DATE, A.DEFAULT_END_DATE)


def filter_age_range(spark: SparkSession, base: str) -> DataFrame:
    return A.filter_age_range(_users(spark, base), A.DEFAULT_START_AGE, A.DEFAULT_END_AGE)


def join_action_user(spark: SparkSession, base: str) -> DataFrame:
    return A.join_action_user(_act(spark, base), _users(spark, base))


def classify_action(spark: SparkSession, base: str) -> DataFrame:
    return A.classify_action(_act(spark, base))


def category_action_counts(spark: SparkSession, base: str) -> DataFrame:
    return CAT.category_action_counts(_act(spark, base))


def category_session_counts(spark: SparkSession, base: str) -> DataFrame:
    return CAT.category_session_counts(_act(spark, base))


def explode_categories(spark: SparkSession, base: str) -> DataFrame:
    return CAT.explode_categories(_act(spark, base))


def _top_category_ids(spark: SparkSession, base: str) -> list[int]:
    # The ranking returns at most ten rows; their ids become a literal list.
    top = category_top10(spark, base)
    return [r["category_id"] for r in top.select("category_id").collect()]


def category_intersect(spark: SparkSession, base: str) -> DataFrame:
    return CAT.category_intersect(_act(spark, base), _top_category_ids(spark, base))


def filter_category_overlap(spark: SparkSession, base: str) -> DataFrame:
    return CAT.filter_category_overlap(_act(spark, base), _top_category_ids(spark, base))


def semi_join_top_categories(spark: SparkSession, base: str) -> DataFrame:
    cond = _cond(spark, base)
    acts, users = _act(spark, base), _users(spark, base)
    touches = CAT.explode_categories(A.filter_condition(acts, users, cond))
    return CAT.semi_join_top_categories(touches, PC.category_top10(acts, users, cond))


def split_ids(spark: SparkSession, base: str) -> DataFrame:
    return A.split_ids(_act(spark, base))


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    return A.table_scan(_act(spark, base))


def top_k_global(spark: SparkSession, base: str) -> DataFrame:
    return PC.top_k_categories(_act(spark, base))


def top_k_per_group(spark: SparkSession, base: str) -> DataFrame:
    return PC.top_k_sessions_per_category(_act(spark, base))


# --- shopping behaviour ----------------------------------------------------


def condition_audience(spark: SparkSession, base: str) -> DataFrame:
    """The users that each job condition describes, with all of its filters applied."""
    return audience(T.job_conditions(spark, base), _act(spark, base), _users(spark, base), T.city_info(spark, base))


def ad_order_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders and payments credited to the ad that their user clicked last within a day."""
    return attribute_orders(_strict_clicks(spark, base), _act(spark, base))


# --- page funnel -----------------------------------------------------------


def page_conversion(spark: SparkSession, base: str) -> DataFrame:
    return FN.page_conversion(_act(spark, base), _users(spark, base), _cond(spark, base))


def page_conversion_by_condition(spark: SparkSession, base: str) -> DataFrame:
    conds = load_conditions(T.job_conditions(spark, base))
    return FN.page_conversion_by_condition(_act(spark, base), _users(spark, base), conds)


def join_hop_visits(spark: SparkSession, base: str) -> DataFrame:
    return FN.join_hop_visits(_act(spark, base), _users(spark, base), _cond(spark, base))


def filter_flow_hops(spark: SparkSession, base: str) -> DataFrame:
    return FN.filter_flow_hops(_act(spark, base), _users(spark, base), _cond(spark, base))


def filter_flow_pages(spark: SparkSession, base: str) -> DataFrame:
    return A.filter_flow_pages(_act(spark, base), _cond(spark, base).target_page_flow)


def page_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.page_visit_counts(_act(spark, base))


def page_hop_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.page_hop_counts(_act(spark, base))


def session_next_page(spark: SparkSession, base: str) -> DataFrame:
    return S.session_next_page(_act(spark, base))


def session_page_path(spark: SparkSession, base: str) -> DataFrame:
    return S.session_page_path(_act(spark, base))


def adjacent_pairs(spark: SparkSession, base: str) -> DataFrame:
    return S.adjacent_pairs(S.session_page_path(_act(spark, base)))


def format_percent(spark: SparkSession, base: str) -> DataFrame:
    return S.page_visit_shares(_act(spark, base))


# --- area report -----------------------------------------------------------


def area_product_top3(spark: SparkSession, base: str) -> DataFrame:
    return R.area_product_top3(*_dims(spark, base))


def sql_views(spark: SparkSession, base: str) -> DataFrame:
    return R.area_product_top3_sql(*_dims(spark, base))


def filter_clicks(spark: SparkSession, base: str) -> DataFrame:
    return A.filter_clicks(_act(spark, base))


def join_click_star(spark: SparkSession, base: str) -> DataFrame:
    return R.join_click_star(*_dims(spark, base))


def area_product_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.area_product_counts(*_dims(spark, base))


def city_remark(spark: SparkSession, base: str) -> DataFrame:
    return R.city_remark(*_dims(spark, base))


def rank_in_area(spark: SparkSession, base: str) -> DataFrame:
    return R.rank_in_area(*_dims(spark, base))


def top_k_in_array(spark: SparkSession, base: str) -> DataFrame:
    return R.top_k_in_array(*_dims(spark, base))


def count_map(spark: SparkSession, base: str) -> DataFrame:
    return R.count_map(*_dims(spark, base))


# --- ad clicks, batch ------------------------------------------------------


def parse_ad_lines(spark: SparkSession, base: str) -> DataFrame:
    return _clicks(spark, base)


def parse_ad_lines_strict(spark: SparkSession, base: str) -> DataFrame:
    return _strict_clicks(spark, base)


def ad_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return L.ad_line_rejects(T.ad_click_log(spark, base))


def ad_line_rejects_strict(spark: SparkSession, base: str) -> DataFrame:
    return L.ad_line_rejects_strict(T.ad_click_log(spark, base))


def area_ad_top3_admitted(spark: SparkSession, base: str) -> DataFrame:
    admitted = AD.ad_clicks_admitted(_clicks(spark, base))
    return AD.area_ad_top(AD.ad_area_totals(AD.ad_daily_counts(admitted)))


def ad_blacklist(spark: SparkSession, base: str) -> DataFrame:
    return AD.ad_blacklist(_clicks(spark, base))


def blacklist_union(spark: SparkSession, base: str) -> DataFrame:
    return AD.blacklist_union(_clicks(spark, base))


def ad_clicks_admitted(spark: SparkSession, base: str) -> DataFrame:
    return AD.ad_clicks_admitted(_clicks(spark, base))


def anti_join_blacklist(spark: SparkSession, base: str) -> DataFrame:
    clicks = _clicks(spark, base)
    return AD.anti_join_blacklist(clicks, AD.ad_blacklist(clicks))


def ad_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return AD.ad_daily_counts(_clicks(spark, base))


def ad_daily_counts_admitted(spark: SparkSession, base: str) -> DataFrame:
    return AD.ad_daily_counts(AD.ad_clicks_admitted(_clicks(spark, base)))


def ad_area_totals(spark: SparkSession, base: str) -> DataFrame:
    return AD.ad_area_totals(AD.ad_daily_counts(_clicks(spark, base)))


def area_ad_top3(spark: SparkSession, base: str) -> DataFrame:
    return AD.area_ad_top(AD.ad_area_totals(AD.ad_daily_counts(_clicks(spark, base))))


def collect_by_key(spark: SparkSession, base: str) -> DataFrame:
    return AD.collect_by_key(AD.ad_area_totals(AD.ad_daily_counts(_clicks(spark, base))))


def ad_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    return AD.ad_minute_counts(_clicks(spark, base))


def ad_last_hour(spark: SparkSession, base: str) -> DataFrame:
    return AD.ad_last_hour(_clicks(spark, base))


def ad_busiest_hour(spark: SparkSession, base: str) -> DataFrame:
    """Each ad's sixty minutes with most clicks."""
    return AD.busiest_window(AD.slide_buckets(_clicks(spark, base)))


def daily_first_seen(spark: SparkSession, base: str) -> DataFrame:
    return AD.daily_first_seen(_strict_clicks(spark, base))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return AD.daily_active_users(AD.daily_first_seen(_strict_clicks(spark, base)))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return AD.approx_daily_active_users(_strict_clicks(spark, base))


def approx_ad_daily_unique_users(spark: SparkSession, base: str) -> DataFrame:
    return AD.approx_ad_daily_unique_users(_clicks(spark, base))


def ad_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    clicks = L.parse_lines(L.unique_records(T.ad_click_log(spark, base), extra=("ingest_ts",)), keep=("ingest_ts",))
    return AD.ad_batch_counts(clicks)


def time_labels(spark: SparkSession, base: str) -> DataFrame:
    return AD.time_labels(_clicks(spark, base))


# --- tables and reports ----------------------------------------------------

REPORT_DATABASE = "shopflow"


def jdbc_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """The rows the category table receives, in its column layout."""
    return category_rows(category_top10(spark, base))


def ad_city_remark(spark: SparkSession, base: str) -> DataFrame:
    """Where each ad is clicked, by the SQL function that users can call too."""
    return count_ads_by_city(L.parse_ad_lines_strict(T.ad_click_log(spark, base)))


def ad_lateness(spark: SparkSession, base: str) -> DataFrame:
    """How late ad clicks land, by day, as a guide to the lateness bound of the streams."""
    return AD.ad_lateness(L.parse_lines(L.unique_records(T.ad_click_log(spark, base), extra=("ingest_ts",)), keep=("ingest_ts",)))


# --- ad clicks, streaming ---------------------------------------------------

# Each job keeps its checkpoints and stores in ``folder``: given the same folder again it goes on where it stopped.
# Without one it starts afresh.

AD_LOG_FILE = "ad_click_log.parquet"


def _finish(*running) -> None:
    for q in running:
        q.awaitTermination()


STREAM_LATENESS = "2 hours"
