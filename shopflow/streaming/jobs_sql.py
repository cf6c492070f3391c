"""Reference DuckDB SQL for the final content of the streaming jobs' stores, used to check them.

A stream over the whole table, however it is cut into micro-batches, must end
with the same content as these batch statements.
"""

from shopflow.operators import ads_sql as AD
from shopflow.sqlparts import CLICKS_CTE, day

AD_CLICK_INGEST_SQL = f"""WITH {CLICKS_CTE}
SELECT ts, area, city, user_id, ad_id, {day()} AS day, kafka_partition, kafka_offset FROM clicks"""

STREAM_SOURCE_SQL = """SELECT DISTINCT value, kafka_partition, kafka_offset, timezone('UTC', ingest_ts) AS ingest_ts
FROM ad_click_log"""

AD_STREAM_JOB_SQL = AD.AD_CLICKS_ADMITTED_SQL
STREAM_REFRESHED_FILTER_SQL = AD.AD_CLICKS_ADMITTED_SQL
DAILY_ACTIVE_STREAM_JOB_SQL = AD.DAILY_FIRST_SEEN_SQL
STREAM_RUNNING_COUNT_SQL = AD.AD_DAILY_COUNTS_SQL
STREAM_MICRO_BATCH_SQL = AD.AREA_AD_TOP3_SQL
STREAM_CAPPED_COUNTER_SQL = AD.STREAM_CAPPED_COUNTER_SQL

SET_STORE_SQL = AD.AD_BLACKLIST_SQL.replace("SELECT DISTINCT user_id FROM uad", "SELECT DISTINCT user_id AS member FROM uad")

KEYED_UPSERT_SQL = f"""WITH {CLICKS_CTE}
SELECT 'date:area:city:ads' AS hash_key, {day()} || ':' || area || ':' || city || ':' || ad_id AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM clicks GROUP BY ALL"""

