"""Reference DuckDB SQL for each named query, gathered by name.

Each statement runs over DuckDB views named after the tables (user_visit_action,
user_info, city_info, product_info, ad_click_log, job_conditions) and returns
what the Spark query of the same name returns.
"""

from shopflow.operators import actions_sql as A
from shopflow.operators import ads_sql as AD
from shopflow.plans import categories_sql as C
from shopflow.plans import funnel_sql as FN
from shopflow.plans import regions_sql as R
from shopflow.plans import shopping_sql as SH
from shopflow.sources import adlog_sql as L
from shopflow.streaming import jobs_sql as ST

ORACLE_SQL: dict[str, str] = {
    "category_top10": C.CATEGORY_TOP10_SQL,
    "category_top_sessions": C.CATEGORY_TOP_SESSIONS_SQL,
    "category_top10_by_condition": C.CATEGORY_TOP10_BY_CONDITION_SQL,
    "category_action_counts": C.CATEGORY_ACTION_COUNTS_SQL,
    "category_session_counts": C.CATEGORY_SESSION_COUNTS_SQL,
    "top_k_global": C.TOP_K_GLOBAL_SQL,
    "top_k_per_group": C.TOP_K_PER_GROUP_SQL,
    "page_conversion": FN.PAGE_CONVERSION_SQL,
    "page_conversion_by_condition": FN.PAGE_CONVERSION_BY_CONDITION_SQL,
    "join_hop_visits": FN.JOIN_HOP_VISITS_SQL,
    "filter_flow_hops": FN.FILTER_FLOW_HOPS_SQL,
    "join_click_star": R.JOIN_CLICK_STAR_SQL,
    "area_product_counts": R.AREA_PRODUCT_COUNTS_SQL,
    "city_remark": R.CITY_REMARK_SQL,
    "rank_in_area": R.RANK_IN_AREA_SQL,
    "area_product_top3": R.AREA_PRODUCT_TOP3_SQL,
    "sql_views": R.AREA_PRODUCT_TOP3_SQL,
    "filter_condition": A.FILTER_CONDITION_SQL,
    "filter_date_range": A.FILTER_DATE_RANGE_SQL,
    "filter_age_range": A.FILTER_AGE_RANGE_SQL,
    "join_action_user": A.JOIN_ACTION_USER_SQL,
    "classify_action": A.CLASSIFY_ACTION_SQL,
    "filter_clicks": A.FILTER_CLICKS_SQL,
    "filter_flow_pages": A.FILTER_FLOW_PAGES_SQL,
    "explode_categories": A.EXPLODE_CATEGORIES_SQL,
    "split_ids": A.SPLIT_IDS_SQL,
    "category_intersect": A.CATEGORY_INTERSECT_SQL,
    "filter_category_overlap": A.FILTER_CATEGORY_OVERLAP_SQL,
    "semi_join_top_categories": A.SEMI_JOIN_TOP_CATEGORIES_SQL,
    "session_next_page": A.SESSION_NEXT_PAGE_SQL,
    "page_hop_counts": A.PAGE_HOP_COUNTS_SQL,
    "page_visit_counts": A.PAGE_VISIT_COUNTS_SQL,
    "format_percent": A.FORMAT_PERCENT_SQL,
    "session_page_path": A.SESSION_PAGE_PATH_SQL,
    "parse_ad_lines": L.PARSE_AD_LINES_SQL,
    "parse_ad_lines_strict": L.PARSE_AD_LINES_STRICT_SQL,
    "ad_line_rejects": L.AD_LINE_REJECTS_SQL,
    "ad_line_rejects_strict": L.AD_LINE_REJECTS_STRICT_SQL,
    "area_ad_top3_admitted": AD.AREA_AD_TOP3_ADMITTED_SQL,
    "category_top_sessions_by_condition": C.CATEGORY_TOP_SESSIONS_BY_CONDITION_SQL,
    "ad_blacklist": AD.AD_BLACKLIST_SQL,
    "blacklist_union": AD.BLACKLIST_UNION_SQL,
    "ad_clicks_admitted": AD.AD_CLICKS_ADMITTED_SQL,
    "ad_daily_counts_admitted": AD.AD_DAILY_COUNTS_ADMITTED_SQL,
    "anti_join_blacklist": AD.ANTI_JOIN_BLACKLIST_SQL,
    "ad_daily_counts": AD.AD_DAILY_COUNTS_SQL,
    "ad_area_totals": AD.AD_AREA_TOTALS_SQL,
    "area_ad_top3": AD.AREA_AD_TOP3_SQL,
    "ad_minute_counts": AD.AD_MINUTE_COUNTS_SQL,
    "ad_last_hour": AD.AD_LAST_HOUR_SQL,
    "daily_first_seen": AD.DAILY_FIRST_SEEN_SQL,
    "daily_active_users": AD.DAILY_ACTIVE_USERS_SQL,
    "time_labels": AD.TIME_LABELS_SQL,
    "ad_batch_counts": AD.AD_BATCH_COUNTS_SQL,
    "ad_lateness": AD.AD_LATENESS_SQL,
    "jdbc_overwrite": C.JDBC_OVERWRITE_SQL,
    "condition_audience": SH.CONDITION_AUDIENCE_SQL,
    "ad_order_attribution": SH.AD_ORDER_ATTRIBUTION_SQL,
    "ad_busiest_hour": SH.AD_BUSIEST_HOUR_SQL,
}
