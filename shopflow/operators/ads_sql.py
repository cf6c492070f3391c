"""Reference DuckDB SQL for the batch ad-click analyses, used to check the Spark jobs."""

from shopflow.sqlparts import CLICKS_CTE, STRICT_CLICKS_CTE, day, minute, second

_DAILY_USER = f"""{CLICKS_CTE},
dated AS (SELECT *, {day()} AS day FROM clicks),
uad AS (SELECT day, user_id, ad_id, count(*) AS n FROM dated GROUP BY ALL)"""

AD_BLACKLIST_SQL = f"""WITH {_DAILY_USER}
SELECT DISTINCT user_id FROM uad WHERE n > 100"""

BLACKLIST_UNION_SQL = f"""WITH {_DAILY_USER}
SELECT user_id, min(day) AS ban_day FROM uad WHERE n > 100 GROUP BY user_id"""

_ADMITTED = f"""{_DAILY_USER},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY ts, kafka_partition, kafka_offset) AS g,
         row_number() OVER (PARTITION BY day, user_id, ad_id ORDER BY ts, kafka_partition, kafka_offset) AS rn
  FROM dated),
bans AS (SELECT user_id, min(g) AS ban_g FROM ordered WHERE rn = 101 GROUP BY user_id),
admitted AS (
  SELECT o.* FROM ordered o LEFT JOIN bans b ON b.user_id = o.user_id
  WHERE b.ban_g IS NULL OR o.g <= b.ban_g)"""

AD_CLICKS_ADMITTED_SQL = f"""WITH {_ADMITTED}
SELECT ts, area, city, user_id, ad_id, kafka_partition, kafka_offset FROM admitted"""

AD_DAILY_COUNTS_ADMITTED_SQL = f"""WITH {_ADMITTED}
SELECT day, area, city, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM admitted GROUP BY ALL"""

ANTI_JOIN_BLACKLIST_SQL = f"""WITH {_DAILY_USER}
SELECT ts, area, city, user_id, ad_id, kafka_partition, kafka_offset FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM uad WHERE n > 100)"""

_DAILY = f"""{CLICKS_CTE},
daily AS (SELECT {day()} AS day, area, city, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL),
totals AS (SELECT day, area, ad_id, CAST(sum(click_count) AS BIGINT) AS total_count FROM daily GROUP BY ALL)"""

AD_DAILY_COUNTS_SQL = f"""WITH {_DAILY}
SELECT * FROM daily"""

AD_AREA_TOTALS_SQL = f"""WITH {_DAILY}
SELECT * FROM totals"""

AREA_AD_TOP3_SQL = f"""WITH {_DAILY},
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY total_count DESC, ad_id) AS rn FROM totals)
SELECT day, area,
       '[' || string_agg('{{"' || ad_id || '":' || CAST(total_count AS VARCHAR) || '}}', ',' ORDER BY rn) || ']'
         AS top_ads_json
FROM ranked WHERE rn <= 3 GROUP BY ALL"""

AD_MINUTE_COUNTS_SQL = f"""WITH {CLICKS_CTE}
SELECT ad_id, make_timestamp((ts // 60000) * 60000000) AS minute, CAST(count(*) AS BIGINT) AS click_count
FROM clicks GROUP BY ALL"""

AD_LAST_HOUR_SQL = f"""WITH {CLICKS_CTE},
bounds AS (SELECT (max(ts) // 60000) * 60000 AS end_min FROM clicks),
recent AS (SELECT c.* FROM clicks c, bounds b WHERE c.ts >= b.end_min - 59 * 60000 AND c.ts < b.end_min + 60000),
per AS (SELECT ad_id, (ts // 60000) * 60000 AS m, count(*) AS n FROM recent GROUP BY ALL)
SELECT ad_id,
       '[' || string_agg('{{"' || {minute('m')} || '":' || CAST(n AS VARCHAR) || '}}', ',' ORDER BY m) || ']'
         AS minutes_json
FROM per GROUP BY ad_id"""

_FIRST_SEEN = f"""{STRICT_CLICKS_CTE},
fs AS (SELECT {day()} AS day, user_id, min(ts) AS first_ts FROM sclicks GROUP BY ALL)"""

DAILY_FIRST_SEEN_SQL = f"""WITH {_FIRST_SEEN}
SELECT day, user_id, {second('first_ts')} AS first_seen FROM fs"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {_FIRST_SEEN}
SELECT day, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users FROM fs GROUP BY day"""

TIME_LABELS_SQL = f"""WITH {CLICKS_CTE}
SELECT kafka_partition, kafka_offset, {day()} AS day, {minute()} AS minute_label, {second()} AS second_label
FROM clicks"""

AD_BATCH_COUNTS_SQL = f"""WITH {CLICKS_CTE}
SELECT make_timestamp((epoch_us(ingest_ts) // 3600000000) * 3600000000) AS batch_start,
       {day()} AS day, area, city, ad_id, CAST(count(*) AS BIGINT) AS click_count
FROM clicks GROUP BY ALL"""

STREAM_CAPPED_COUNTER_SQL = f"""WITH {_DAILY_USER}
SELECT day, user_id, ad_id, day || ':' || user_id || ':' || ad_id AS field,
       CAST(least(n, 100) AS BIGINT) AS capped_count, n > 100 AS over_limit
FROM uad"""

STREAM_DEDUP_KEYS_SQL = f"""WITH {STRICT_CLICKS_CTE}
SELECT DISTINCT {day()} AS day, user_id FROM sclicks"""

AREA_AD_TOP3_ADMITTED_SQL = f"""WITH {_ADMITTED},
daily AS (SELECT day, area, city, ad_id, count(*) AS click_count FROM admitted GROUP BY ALL),
totals AS (SELECT day, area, ad_id, CAST(sum(click_count) AS BIGINT) AS total_count FROM daily GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY total_count DESC, ad_id) AS rn FROM totals)
SELECT day, area,
       '[' || string_agg('{{"' || ad_id || '":' || CAST(total_count AS VARCHAR) || '}}', ',' ORDER BY rn) || ']'
         AS top_ads_json
FROM ranked WHERE rn <= 3 GROUP BY ALL"""

SLIDING_SPANS_SQL = f"""WITH {CLICKS_CTE},
windows AS (
  SELECT ad_id, unnest(range(ts // 5000 - 719, ts // 5000 + 1)) AS w FROM clicks
), counts AS (
  SELECT ad_id, w, count(*) AS n FROM windows GROUP BY ALL
), islands AS (
  SELECT *, w - row_number() OVER (PARTITION BY ad_id, n ORDER BY w) AS island FROM counts
)
SELECT ad_id, make_timestamp(min(w) * 5000000) AS first_start, make_timestamp(max(w) * 5000000) AS last_start,
       CAST(n AS BIGINT) AS click_count
FROM islands GROUP BY ad_id, n, island"""

AD_LATENESS_SQL = f"""WITH {CLICKS_CTE},
late AS (
  SELECT {day()} AS day, max(ts) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) - ts AS ms
  FROM clicks
)
SELECT day, ms // 3600000 AS late_hours, CAST(count(*) AS BIGINT) AS click_count FROM late GROUP BY ALL"""
