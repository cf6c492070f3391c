"""Reference DuckDB SQL for the page funnel, used to check the Spark jobs."""

from shopflow.sqlparts import AGE_OK, CONDITIONS_CTE, DATE_OK, pct

# Actions of every condition on its flow pages, through the user join, with the next page.
_FLOW = f"""{CONDITIONS_CTE},
steps AS (
  SELECT DISTINCT cond_name, CAST(trim(p[i]) AS BIGINT) AS from_page, CAST(trim(p[i + 1]) AS BIGINT) AS to_page
  FROM (SELECT cond_name, p, unnest(range(1, len(p))) AS i
        FROM (SELECT cond_name, string_split(flow, ',') AS p FROM conds))),
pages AS (SELECT DISTINCT cond_name, from_page AS page FROM steps
          UNION SELECT DISTINCT cond_name, to_page FROM steps),
rows_ AS (
  SELECT c.cond_name, a.session_id, a.page_id, a.action_time FROM user_visit_action a
  JOIN user_info u ON a.user_id = u.user_id
  JOIN conds c ON true
  JOIN pages g ON g.cond_name = c.cond_name AND g.page = a.page_id
  WHERE {DATE_OK} AND {AGE_OK}),
nexts AS (
  SELECT *, lead(page_id) OVER (PARTITION BY cond_name, session_id ORDER BY action_time, page_id) AS next_page
  FROM rows_),
visits AS (SELECT cond_name, page_id, CAST(count(*) AS BIGINT) AS visit_count FROM nexts GROUP BY ALL),
hops AS (
  SELECT n.cond_name, n.page_id AS from_page, n.next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
  FROM nexts n JOIN steps s ON s.cond_name = n.cond_name AND s.from_page = n.page_id AND s.to_page = n.next_page
  GROUP BY ALL),
conv AS (
  SELECT h.cond_name, h.from_page, h.to_page, h.hop_count, v.visit_count,
         {pct('h.hop_count', 'v.visit_count')} AS conversion_rate
  FROM hops h JOIN visits v ON v.cond_name = h.cond_name AND v.page_id = h.from_page)"""

PAGE_CONVERSION_BY_CONDITION_SQL = f"""WITH {_FLOW}
SELECT cond_name, from_page, to_page, hop_count, visit_count, conversion_rate FROM conv"""

PAGE_CONVERSION_SQL = f"""WITH {_FLOW}
SELECT from_page, to_page, hop_count, visit_count, conversion_rate FROM conv
WHERE cond_name = 'condition.params.json'"""

JOIN_HOP_VISITS_SQL = f"""WITH {_FLOW}
SELECT from_page, to_page, hop_count, visit_count FROM conv WHERE cond_name = 'condition.params.json'"""

FILTER_FLOW_HOPS_SQL = f"""WITH {_FLOW}
SELECT n.session_id, n.page_id AS from_page, n.next_page AS to_page, n.action_time AS from_time
FROM nexts n JOIN steps s ON s.cond_name = n.cond_name AND s.from_page = n.page_id AND s.to_page = n.next_page
WHERE n.cond_name = 'condition.params.json'"""
