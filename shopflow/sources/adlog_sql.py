"""Reference DuckDB SQL for ad-line parsing, used to check the Spark jobs."""

from shopflow.sqlparts import CLICKS_CTE, LENIENT_REASON, RECORDS_CTE, STRICT_CLICKS_CTE, STRICT_REASON

PARSE_AD_LINES_SQL = f"""WITH {CLICKS_CTE}
SELECT ts, area, city, user_id, ad_id, kafka_partition, kafka_offset FROM clicks"""

PARSE_AD_LINES_STRICT_SQL = f"""WITH {STRICT_CLICKS_CTE}
SELECT ts, area, city, user_id, ad_id, kafka_partition, kafka_offset FROM sclicks"""

AD_LINE_REJECTS_SQL = f"""WITH {RECORDS_CTE}
SELECT value, kafka_partition, kafka_offset, {LENIENT_REASON} AS reason FROM recs
WHERE {LENIENT_REASON} IS NOT NULL"""

AD_LINE_ENCODE_SQL = f"""WITH {STRICT_CLICKS_CTE}
SELECT kafka_partition, kafka_offset, concat_ws(',', CAST(ts AS VARCHAR), area, city, user_id, ad_id) AS line
FROM sclicks"""

AD_LINE_REJECTS_STRICT_SQL = f"""WITH {RECORDS_CTE}
SELECT value, kafka_partition, kafka_offset, {STRICT_REASON} AS reason FROM recs
WHERE {STRICT_REASON} IS NOT NULL"""
