"""Fragments of DuckDB SQL shared by the reference queries that check the Spark jobs.

The reference queries restate each job's definition in plain SQL over the same
tables, written independently of the DataFrame code, and tests compare both.
"""

from __future__ import annotations

ACTION_COLS = (
    "date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, "
    "order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id"
)

KIND = (
    "CASE WHEN click_category_id <> -1 THEN 'click' "
    "WHEN order_category_ids IS NOT NULL THEN 'order' "
    "WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'other' END"
)


def ids(col: str) -> str:
    """Valid integer tokens of a comma-joined list, in order, repeats kept."""
    return (
        f"list_filter(list_transform(list_filter(list_transform(string_split({col}, ','), lambda t: trim(t)), "
        f"lambda t: regexp_full_match(t, '[+-]?[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)), lambda x: x IS NOT NULL)"
    )


def mentions(kind: str = "kind") -> str:
    return (
        f"CASE {kind} WHEN 'click' THEN [click_category_id] "
        f"WHEN 'order' THEN {ids('order_category_ids')} "
        f"WHEN 'pay' THEN {ids('pay_category_ids')} ELSE []::BIGINT[] END"
    )


def touches(kind: str = "kind") -> str:
    return f"list_distinct({mentions(kind)})"


def pct(n: str, d: str) -> str:
    """Percent text with two decimals, half to even on the exact ratio, in integer arithmetic."""
    s = f"(CAST({n} AS HUGEINT) * 10000)"
    q = f"({s} // ({d}))"
    r = f"({s} % ({d}))"
    v = f"({q} + CASE WHEN 2 * {r} > ({d}) OR (2 * {r} = ({d}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (
        f"CASE WHEN ({d}) > 0 THEN CAST({v} // 100 AS VARCHAR) || '.' || "
        f"lpad(CAST({v} % 100 AS VARCHAR), 2, '0') || '%' END"
    )


def condition_text(name: str, text: bool) -> str:
    pattern = '[^",}]*' if text else '[^"}]*'
    return f"""trim(regexp_extract(params_json, '"?{name}"?\\s*:\\s*"?({pattern})', 1))"""


def _age(name: str) -> str:
    return f"coalesce(TRY_CAST(nullif({condition_text(name, True)}, '') AS DOUBLE), 0)"


# One row per condition: date bounds (null = none), age bounds (<= 0 = none), flow text.
CONDITIONS_CTE = f"""conds AS (
  SELECT cond_name,
         nullif({condition_text('startDate', True)}, '') AS sd,
         nullif({condition_text('endDate', True)}, '') AS ed,
         {_age('startAge')} AS sa,
         {_age('endAge')} AS ea,
         {condition_text('targetPageFlow', False)} AS flow
  FROM job_conditions)"""

DATE_OK = "(c.sd IS NULL OR a.date >= c.sd) AND (c.ed IS NULL OR a.date <= c.ed)"
AGE_OK = "(c.sa <= 0 OR u.age >= c.sa) AND (c.ea <= 0 OR u.age <= c.ea)"

# The actions of the default condition, through the inner user join.
CONDITION_ACTIONS_CTE = f"""{CONDITIONS_CTE},
fc AS (
  SELECT a.* FROM user_visit_action a
  JOIN user_info u ON a.user_id = u.user_id
  JOIN conds c ON c.cond_name = 'condition.params.json'
  WHERE {DATE_OK} AND {AGE_OK})"""


def day(ts: str = "ts") -> str:
    return f"strftime(make_timestamp(CAST({ts} AS BIGINT) * 1000), '%Y-%m-%d')"


def minute(ts: str = "ts") -> str:
    return f"strftime(make_timestamp(CAST({ts} AS BIGINT) * 1000), '%H:%M')"


def second(ts: str = "ts") -> str:
    return f"strftime(make_timestamp(CAST({ts} AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S')"


_FIELDS = (
    "CASE WHEN regexp_replace(coalesce(value, ''), ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END"
)

# De-duplicated records with their fields split (trailing empty fields dropped).
RECORDS_CTE = f"""recs AS (
  SELECT value, kafka_partition, kafka_offset, ingest_ts, {_FIELDS} AS f
  FROM (SELECT DISTINCT value, kafka_partition, kafka_offset, ingest_ts FROM ad_click_log))"""

_TS_OK = "(regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)"
_TS_OK_TRIMMED = "(regexp_full_match(trim(f[1]), '[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL)"

LENIENT_REASON = (
    f"CASE WHEN len(f) = 0 THEN 'empty' WHEN len(f) < 5 THEN 'too_few_fields' "
    f"WHEN NOT coalesce({_TS_OK}, false) THEN 'bad_ts' END"
)

STRICT_REASON = (
    f"CASE WHEN len(f) = 0 THEN 'empty' WHEN len(f) < 5 THEN 'too_few_fields' "
    f"WHEN len(f) > 5 THEN 'too_many_fields' WHEN NOT coalesce({_TS_OK_TRIMMED}, false) THEN 'bad_ts' END"
)

# Lenient clicks: ts, area, city, user_id, ad_id, kafka_partition, kafka_offset (+ ingest_ts).
CLICKS_CTE = f"""{RECORDS_CTE},
clicks AS (
  SELECT CAST(f[1] AS BIGINT) AS ts, f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id,
         kafka_partition, kafka_offset, ingest_ts
  FROM recs WHERE {LENIENT_REASON} IS NULL)"""

# Strict clicks: exactly five fields, each trimmed.
STRICT_CLICKS_CTE = f"""{RECORDS_CTE},
sclicks AS (
  SELECT CAST(trim(f[1]) AS BIGINT) AS ts, trim(f[2]) AS area, trim(f[3]) AS city, trim(f[4]) AS user_id,
         trim(f[5]) AS ad_id, kafka_partition, kafka_offset
  FROM recs WHERE len(f) = 5 AND coalesce({_TS_OK_TRIMMED}, false))"""
