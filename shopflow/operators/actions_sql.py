"""Reference DuckDB SQL for the action-log operators, used to check the Spark jobs."""

from shopflow.sqlparts import ACTION_COLS, CONDITION_ACTIONS_CTE, KIND, ids, pct, touches

FILTER_CONDITION_SQL = f"""WITH {CONDITION_ACTIONS_CTE}
SELECT {ACTION_COLS} FROM fc"""

FILTER_DATE_RANGE_SQL = f"""SELECT {ACTION_COLS} FROM user_visit_action
WHERE date >= '2024-05-03' AND date <= '2024-05-25'"""

FILTER_AGE_RANGE_SQL = """SELECT user_id, username, name, age, professional, gender FROM user_info
WHERE age >= 20 AND age <= 50"""

JOIN_ACTION_USER_SQL = f"""SELECT {', '.join('a.' + c.strip() for c in ACTION_COLS.split(','))}
FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id"""

CLASSIFY_ACTION_SQL = f"""SELECT date, session_id, action_time, page_id, {KIND} AS kind FROM user_visit_action"""

FILTER_CLICKS_SQL = f"""SELECT {ACTION_COLS} FROM user_visit_action WHERE click_category_id <> -1"""

FILTER_FLOW_PAGES_SQL = f"""SELECT {ACTION_COLS} FROM user_visit_action WHERE page_id IN (1, 2, 3, 4, 5, 6, 7)"""

EXPLODE_CATEGORIES_SQL = f"""SELECT session_id, action_time, kind, unnest({touches()}) AS category_id
FROM (SELECT *, {KIND} AS kind FROM user_visit_action)"""

SPLIT_IDS_SQL = f"""WITH lists AS (
  SELECT session_id, action_time, 'order_category_ids' AS list_name, {ids('order_category_ids')} AS l FROM user_visit_action
  UNION ALL SELECT session_id, action_time, 'order_product_ids', {ids('order_product_ids')} FROM user_visit_action
  UNION ALL SELECT session_id, action_time, 'pay_category_ids', {ids('pay_category_ids')} FROM user_visit_action
  UNION ALL SELECT session_id, action_time, 'pay_product_ids', {ids('pay_product_ids')} FROM user_visit_action)
SELECT session_id, action_time, list_name, CAST(i AS INTEGER) AS pos, l[i] AS id
FROM (SELECT *, unnest(range(1, len(l) + 1)) AS i FROM lists WHERE len(l) > 0)"""

_TOP10_IDS = f"""{CONDITION_ACTIONS_CTE},
mention AS (
  SELECT kind, unnest(CASE kind WHEN 'click' THEN [click_category_id]
                               WHEN 'order' THEN {ids('order_category_ids')}
                               WHEN 'pay' THEN {ids('pay_category_ids')} ELSE []::BIGINT[] END) AS category_id
  FROM (SELECT *, {KIND} AS kind FROM fc)),
counts AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS c, count(*) FILTER (WHERE kind = 'order') AS o,
         count(*) FILTER (WHERE kind = 'pay') AS p FROM mention GROUP BY category_id),
top10 AS (SELECT category_id FROM counts ORDER BY c DESC, o DESC, p DESC, category_id LIMIT 10),
toplist AS (SELECT list(category_id) AS l FROM top10)"""

CATEGORY_INTERSECT_SQL = f"""WITH {_TOP10_IDS}
SELECT session_id, action_time, kind, list_sort(list_intersect({touches()}, (SELECT l FROM toplist))) AS categories
FROM (SELECT *, {KIND} AS kind FROM user_visit_action) WHERE kind <> 'other'"""

FILTER_CATEGORY_OVERLAP_SQL = f"""WITH {_TOP10_IDS}
SELECT {ACTION_COLS} FROM (SELECT *, {KIND} AS kind FROM user_visit_action)
WHERE len(list_intersect({touches()}, (SELECT l FROM toplist))) > 0"""

SEMI_JOIN_TOP_CATEGORIES_SQL = f"""WITH {_TOP10_IDS},
touch AS (SELECT session_id, action_time, kind, unnest({touches()}) AS category_id
          FROM (SELECT *, {KIND} AS kind FROM fc))
SELECT session_id, action_time, kind, category_id FROM touch WHERE category_id IN (SELECT category_id FROM top10)"""

_NEXT = """nexts AS (
  SELECT session_id, action_time, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
  FROM user_visit_action)"""

SESSION_NEXT_PAGE_SQL = f"""WITH {_NEXT}
SELECT * FROM nexts"""

PAGE_HOP_COUNTS_SQL = f"""WITH {_NEXT}
SELECT page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
FROM nexts WHERE next_page IS NOT NULL GROUP BY ALL"""

PAGE_VISIT_COUNTS_SQL = """SELECT page_id, CAST(count(*) AS BIGINT) AS visit_count FROM user_visit_action GROUP BY page_id"""

FORMAT_PERCENT_SQL = f"""WITH v AS (SELECT page_id, CAST(count(*) AS BIGINT) AS visit_count FROM user_visit_action GROUP BY page_id),
t AS (SELECT sum(visit_count) AS total FROM v)
SELECT page_id, visit_count, {pct('visit_count', 't.total')} AS share FROM v, t"""

SESSION_PAGE_PATH_SQL = """SELECT session_id,
       list(page_id ORDER BY action_time, page_id) AS pages,
       CAST(count(*) AS BIGINT) AS n_actions
FROM user_visit_action GROUP BY session_id"""

ACTION_LOG_LOAD_SQL = f"""SELECT {ACTION_COLS} FROM user_visit_action"""

ACTION_LOG_REPAIR_SQL = """SELECT DISTINCT substr(action_time, 1, 10) AS date, * EXCLUDE (date)
FROM user_visit_action
WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_cast(action_time AS TIMESTAMP) IS NOT NULL"""
