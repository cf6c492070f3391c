"""Reference DuckDB SQL for the area report, used to check the Spark jobs."""

from shopflow.sqlparts import pct

_STAR = """star AS (
  SELECT a.session_id, a.action_time, a.city_id, c.city_name, c.area, p.product_id, p.product_name
  FROM user_visit_action a
  JOIN city_info c ON c.city_id = a.city_id
  JOIN product_info p ON p.product_id = a.click_product_id
  WHERE a.click_category_id <> -1)"""

JOIN_CLICK_STAR_SQL = f"""WITH {_STAR}
SELECT * FROM star"""

_GROUPS = f"""{_STAR},
cc AS (SELECT area, product_name, city_name, CAST(count(*) AS BIGINT) AS clicks FROM star GROUP BY ALL),
tot AS (SELECT area, product_name, CAST(sum(clicks) AS BIGINT) AS click_count FROM cc GROUP BY ALL),
named AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY clicks DESC, city_name) AS rn
  FROM cc WHERE city_name IS NOT NULL),
lead2 AS (
  SELECT n.area, n.product_name,
         string_agg(n.city_name || ':' || {pct('n.clicks', 't.click_count')}, ',' ORDER BY n.rn) AS named_text,
         CAST(sum(n.clicks) AS BIGINT) AS named_sum
  FROM named n JOIN tot t ON t.area = n.area AND t.product_name IS NOT DISTINCT FROM n.product_name
  WHERE n.rn <= 2 GROUP BY ALL),
remark AS (
  SELECT t.area, t.product_name, t.click_count,
         coalesce(l.named_text || ',', '') || '其他:' || {pct('t.click_count - coalesce(l.named_sum, 0)', 't.click_count')}
           AS city_remark
  FROM tot t LEFT JOIN lead2 l ON l.area = t.area AND l.product_name IS NOT DISTINCT FROM t.product_name)"""

AREA_PRODUCT_COUNTS_SQL = f"""WITH {_GROUPS}
SELECT area, product_name, click_count FROM tot"""

CITY_REMARK_SQL = f"""WITH {_GROUPS}
SELECT area, product_name, click_count, city_remark FROM remark"""

RANK_IN_AREA_SQL = f"""WITH {_GROUPS}
SELECT area, product_name, click_count,
       CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_name ASC NULLS LAST) AS INTEGER)
         AS rank
FROM tot"""

AREA_PRODUCT_TOP3_SQL = f"""WITH {_GROUPS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_name ASC NULLS LAST) AS rn
  FROM remark)
SELECT area, product_name, click_count, city_remark FROM ranked WHERE rn <= 3"""
