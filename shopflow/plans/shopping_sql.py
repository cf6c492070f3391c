"""Reference DuckDB SQL for the analyses of shopping behaviour, audiences and ad attribution."""

from shopflow.sqlparts import AGE_OK, CLICKS_CTE, CONDITIONS_CTE, DATE_OK, KIND, STRICT_CLICKS_CTE, condition_text, ids, pct, touches

PURCHASE_FUNNEL_SQL = f"""WITH t AS (
  SELECT DISTINCT session_id, action_time, kind, unnest({touches()}) AS category_id
  FROM (SELECT *, {KIND} AS kind FROM user_visit_action)),
c AS (SELECT category_id, session_id, action_time FROM t WHERE kind = 'click'),
o AS (SELECT c.category_id, c.session_id, o.action_time FROM c JOIN t o
      ON o.kind = 'order' AND o.category_id = c.category_id AND o.session_id = c.session_id AND o.action_time >= c.action_time),
p AS (SELECT o.category_id, o.session_id FROM o JOIN t p
      ON p.kind = 'pay' AND p.category_id = o.category_id AND p.session_id = o.session_id AND p.action_time >= o.action_time)
SELECT category_id, count(DISTINCT session_id) AS click_sessions,
       (SELECT count(DISTINCT session_id) FROM o WHERE o.category_id = c.category_id) AS order_sessions,
       (SELECT count(DISTINCT session_id) FROM p WHERE p.category_id = c.category_id) AS pay_sessions
FROM c GROUP BY category_id"""

BOUGHT_TOGETHER_SQL = f"""WITH baskets AS (
  SELECT row_number() OVER () AS id, list_distinct({ids('order_product_ids')}) AS l
  FROM user_visit_action WHERE order_product_ids IS NOT NULL),
items AS (SELECT id, unnest(l) AS product FROM baskets),
singles AS (SELECT product, count(*) AS n FROM items GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count,
       count(*) * CAST((SELECT count(DISTINCT id) FROM items) AS DOUBLE) / (CAST(any_value(sa.n) AS DOUBLE) * any_value(sb.n)) AS lift
FROM items a JOIN items b ON a.id = b.id AND a.product < b.product
JOIN singles sa ON sa.product = a.product JOIN singles sb ON sb.product = b.product
GROUP BY a.product, b.product"""

SALE_MODE_REPORT_SQL = f"""WITH m AS (
  SELECT city_id, 'click' AS kind, click_product_id AS product_id FROM user_visit_action WHERE click_product_id <> -1
  UNION ALL SELECT city_id, 'order', unnest({ids('order_product_ids')}) FROM user_visit_action
  UNION ALL SELECT city_id, 'pay', unnest({ids('pay_product_ids')}) FROM user_visit_action),
p AS (SELECT product_id, CASE WHEN json_valid(extend_info) AND json_type(extend_info, '$.sale_mode') = 'VARCHAR'
                              THEN json_extract_string(extend_info, '$.sale_mode') END AS sale_mode FROM product_info)
SELECT area, sale_mode, count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM m JOIN city_info USING (city_id) JOIN p USING (product_id) GROUP BY area, sale_mode"""

# White space as Unicode defines it.
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

HOT_KEYWORDS_SQL = f"""WITH s AS (
  SELECT action_time[1:10] AS day, lower(trim(regexp_replace(search_keyword, '{_SPACE}', ' ', 'g'))) AS keyword, user_id
  FROM user_visit_action),
n AS (SELECT day, keyword, count(DISTINCT user_id) AS user_count, count(*) AS search_count
      FROM s WHERE keyword <> '' GROUP BY day, keyword)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY user_count DESC, keyword) AS INTEGER) AS rank,
       keyword, user_count, search_count FROM n QUALIFY rank <= 10"""

USER_RETENTION_SQL = f"""WITH a AS (SELECT DISTINCT user_id, action_time[1:10] AS day FROM user_visit_action),
c AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
z AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day),
n AS (SELECT cohort_day, day, count(*) AS active_users FROM a JOIN c USING (user_id) GROUP BY cohort_day, day)
SELECT cohort_day, CAST(date_diff('day', CAST(cohort_day AS DATE), CAST(day AS DATE)) AS INTEGER) AS day_offset,
       cohort_size, active_users, {pct('active_users', 'cohort_size')} AS retention_rate FROM n JOIN z USING (cohort_day)"""

_ACTION_MS = "epoch_ms(CAST(action_time AS TIMESTAMP))"

AD_ORDER_ATTRIBUTION_SQL = f"""WITH {STRICT_CLICKS_CTE},
b AS (SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS user_id, {_ACTION_MS} AS at, {KIND} AS kind
      FROM user_visit_action WHERE {KIND} IN ('order', 'pay')),
credited AS (
  SELECT b.id, b.kind, s.ad_id FROM b JOIN sclicks s ON s.user_id = b.user_id AND s.ts BETWEEN b.at - 86400000 AND b.at
  QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY s.ts DESC, s.ad_id) = 1),
sums AS (SELECT ad_id, count(*) FILTER (WHERE kind = 'order') AS o, count(*) FILTER (WHERE kind = 'pay') AS p
         FROM credited GROUP BY ad_id)
SELECT n.ad_id, n.click_count, coalesce(o, 0) AS order_count, coalesce(p, 0) AS pay_count
FROM (SELECT ad_id, count(*) AS click_count FROM sclicks GROUP BY ad_id) n LEFT JOIN sums USING (ad_id)"""

AD_BUSIEST_HOUR_SQL = f"""WITH {CLICKS_CTE},
b AS (SELECT ad_id, ts // 5000 AS bucket, count(*) AS n FROM clicks GROUP BY ALL),
w AS (SELECT ad_id, start, sum(n) AS clicks FROM (SELECT ad_id, n, unnest(range(bucket - 719, bucket + 1)) AS start FROM b)
      GROUP BY ad_id, start)
SELECT ad_id, make_timestamp(start * 5000000) AS window_start, make_timestamp(start * 5000000 + 3600000000) AS window_end,
       CAST(clicks AS BIGINT) AS click_count
FROM w QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY clicks DESC, start) = 1"""


def _listed(key: str, value: str) -> str:
    text = f"lower({condition_text(key, False)})"
    return f"({text} = '' OR coalesce(list_contains(list_transform(string_split({text}, ','), lambda w: trim(w)), {value}), false))"


CONDITION_AUDIENCE_SQL = f"""WITH {CONDITIONS_CTE},
a AS (SELECT v.*, {touches(f'({KIND})')} AS cats, city_name FROM user_visit_action v LEFT JOIN city_info USING (city_id)),
did AS (
  SELECT c.cond_name, a.user_id
  FROM a JOIN conds c ON {DATE_OK} JOIN job_conditions j ON j.cond_name = c.cond_name
  GROUP BY c.cond_name, a.user_id
  HAVING bool_or({_listed('city', 'lower(trim(city_name))')}) AND bool_or({_listed('keywords', 'lower(trim(search_keyword))')})
     AND bool_or({condition_text('categoryIds', False)} = ''
                 OR len(list_intersect(cats, {ids(condition_text('categoryIds', False))})) > 0))
SELECT DISTINCT d.cond_name, d.user_id
FROM did d JOIN conds c ON c.cond_name = d.cond_name JOIN job_conditions j ON j.cond_name = c.cond_name
JOIN user_info u ON u.user_id = d.user_id
WHERE {AGE_OK} AND {_listed('professionals', 'lower(trim(professional))')} AND {_listed('gender', 'lower(trim(gender))')}"""

STREAM_DEDUP_KEYS_SQL = f"""WITH {STRICT_CLICKS_CTE}
SELECT DISTINCT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS day, user_id FROM sclicks"""

SEGMENT_ACTIVITY_SQL = f"""SELECT professional, gender, count(DISTINCT user_id) AS user_count, count(*) AS action_count,
       count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'order') AS order_count,
       count(*) FILTER (kind = 'pay') AS pay_count
FROM (SELECT user_id, {KIND} AS kind FROM user_visit_action) JOIN user_info USING (user_id)
GROUP BY professional, gender"""
