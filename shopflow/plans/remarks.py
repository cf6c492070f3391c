"""The city-share text as a SQL function, for users' own queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans.regions import OTHER_LABEL, percent_sql


def create_remark(spark: SparkSession, name: str = "remark", top: int = 2, other_label: str = OTHER_LABEL) -> None:
    """Create the temporary SQL function ``name`` in the session.

    It takes an array of ``(city_name, clicks)``, a city once, and gives the ``top`` cities with most clicks and the rest, such as
    ``A:60.00%,B:20.00%,其他:20.00%``. Clicks without a city name count among the rest; an array without clicks gives null. For any group of rows::

        SELECT ad_id, remark(collect_list(struct(city_name, clicks)))
        FROM (SELECT ad_id, city_name, count(*) AS clicks FROM my_clicks GROUP BY ad_id, city_name) GROUP BY ad_id
    """
    total = "aggregate(cities, 0L, (n, c) -> n + c.clicks)"
    order = (
        "CASE WHEN a.clicks > b.clicks THEN -1 WHEN a.clicks < b.clicks THEN 1 "
        "WHEN a.city_name < b.city_name THEN -1 WHEN a.city_name > b.city_name THEN 1 ELSE 0 END"
    )
    leading = f"slice(array_sort(filter(cities, c -> c.city_name IS NOT NULL), (a, b) -> {order}), 1, {int(top)})"
    rest = f"({total} - aggregate({leading}, 0L, (n, c) -> n + c.clicks))"
    label = other_label.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(cities ARRAY<STRUCT<city_name: STRING, clicks: BIGINT>>) RETURNS STRING
        RETURN concat(
          array_join(transform({leading}, t -> concat(t.city_name, ':', {percent_sql('t.clicks', total)}, ',')), ''),
          '{label}:', {percent_sql(rest, total)})""")


def ad_city_remark(clicks: DataFrame) -> DataFrame:
    """``ad_id, click_count, city_remark``: where each ad is clicked, by the SQL function ``remark``."""
    spark = clicks.sparkSession
    create_remark(spark)
    return spark.sql(
        """
        SELECT ad_id, sum(clicks) AS click_count, remark(collect_list(struct(city AS city_name, clicks))) AS city_remark
        FROM (SELECT ad_id, city, count(*) AS clicks FROM {clicks} GROUP BY ad_id, city)
        GROUP BY ad_id""",
        clicks=clicks,
    )
