"""Reference DuckDB SQL for the category report, used to check the Spark jobs."""

from shopflow.sqlparts import CONDITION_ACTIONS_CTE, CONDITIONS_CTE, DATE_OK, AGE_OK, KIND, mentions, touches

_COUNTS = f"""mention AS (
  SELECT kind, unnest({mentions()}) AS category_id FROM (SELECT *, {KIND} AS kind FROM fc)),
counts AS (
  SELECT category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM mention GROUP BY category_id),
top10 AS (
  SELECT * FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10)"""

CATEGORY_TOP10_SQL = f"""WITH {CONDITION_ACTIONS_CTE},
{_COUNTS}
SELECT category_id, click_count, order_count, pay_count FROM top10"""

CATEGORY_TOP_SESSIONS_SQL = f"""WITH {CONDITION_ACTIONS_CTE},
{_COUNTS},
touch AS (
  SELECT session_id, unnest({touches()}) AS category_id FROM (SELECT *, {KIND} AS kind FROM fc)),
per AS (
  SELECT category_id, session_id, CAST(count(*) AS BIGINT) AS action_count
  FROM touch WHERE category_id IN (SELECT category_id FROM top10) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY action_count DESC, session_id) AS rn FROM per)
SELECT category_id, session_id, action_count FROM ranked WHERE rn <= 10"""

CATEGORY_TOP10_BY_CONDITION_SQL = f"""WITH {CONDITIONS_CTE},
fca AS (
  SELECT c.cond_name, a.* FROM user_visit_action a
  JOIN user_info u ON a.user_id = u.user_id
  JOIN conds c ON true
  WHERE {DATE_OK} AND {AGE_OK}),
mention AS (
  SELECT cond_name, kind, unnest({mentions()}) AS category_id FROM (SELECT *, {KIND} AS kind FROM fca)),
counts AS (
  SELECT cond_name, category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM mention GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cond_name
           ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rnk FROM counts)
SELECT cond_name, CAST(rnk AS INTEGER) AS rank, category_id, click_count, order_count, pay_count
FROM ranked WHERE rnk <= 10"""

_WHOLE_COUNTS = f"""mention AS (
  SELECT kind, unnest({mentions()}) AS category_id FROM (SELECT *, {KIND} AS kind FROM user_visit_action)),
counts AS (
  SELECT category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM mention GROUP BY category_id)"""

CATEGORY_ACTION_COUNTS_SQL = f"""WITH {_WHOLE_COUNTS}
SELECT * FROM counts"""

TOP_K_GLOBAL_SQL = f"""WITH {_WHOLE_COUNTS},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rnk
  FROM counts)
SELECT CAST(rnk AS INTEGER) AS rank, category_id, click_count, order_count, pay_count FROM ranked WHERE rnk <= 10"""

_SESSION_COUNTS = f"""touch AS (
  SELECT session_id, unnest({touches()}) AS category_id FROM (SELECT *, {KIND} AS kind FROM user_visit_action)),
per AS (SELECT category_id, session_id, CAST(count(*) AS BIGINT) AS action_count FROM touch GROUP BY ALL)"""

CATEGORY_SESSION_COUNTS_SQL = f"""WITH {_SESSION_COUNTS}
SELECT * FROM per"""

TOP_K_PER_GROUP_SQL = f"""WITH {_SESSION_COUNTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY action_count DESC, session_id) AS rnk FROM per)
SELECT category_id, session_id, action_count, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= 10"""

JDBC_OVERWRITE_SQL = f"""WITH {CONDITION_ACTIONS_CTE},
{_COUNTS}
SELECT category_id AS categoryId, click_count AS clickCount, order_count AS orderCount, pay_count AS payCount
FROM top10"""

CATEGORY_TOP_SESSIONS_BY_CONDITION_SQL = f"""WITH {CONDITIONS_CTE},
fca AS (
  SELECT c.cond_name, a.* FROM user_visit_action a
  JOIN user_info u ON a.user_id = u.user_id
  JOIN conds c ON true
  WHERE {DATE_OK} AND {AGE_OK}),
kinded AS (SELECT *, {KIND} AS kind FROM fca),
mention AS (SELECT cond_name, kind, unnest({mentions()}) AS category_id FROM kinded),
counts AS (
  SELECT cond_name, category_id,
         count(*) FILTER (WHERE kind = 'click') AS c, count(*) FILTER (WHERE kind = 'order') AS o,
         count(*) FILTER (WHERE kind = 'pay') AS p
  FROM mention GROUP BY ALL),
top AS (
  SELECT cond_name, category_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cond_name ORDER BY c DESC, o DESC, p DESC, category_id) AS rn FROM counts)
  WHERE rn <= 10),
touch AS (SELECT cond_name, session_id, unnest({touches()}) AS category_id FROM kinded),
per AS (
  SELECT t.cond_name, t.category_id, t.session_id, CAST(count(*) AS BIGINT) AS action_count
  FROM touch t JOIN top USING (cond_name, category_id) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cond_name, category_id ORDER BY action_count DESC, session_id) AS rn
  FROM per)
SELECT cond_name, category_id, session_id, action_count FROM ranked WHERE rn <= 10"""
