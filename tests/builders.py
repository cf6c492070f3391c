"""Small hand-made tables in the shop's schemas, for worked examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources.tables import ACTION_SCHEMA, AD_LOG_SCHEMA, CITY_SCHEMA, PRODUCT_SCHEMA, USER_SCHEMA


def actions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; absent columns are null, absent ids are -1."""
    defaults = {"click_category_id": -1, "click_product_id": -1, "page_id": 1, "city_id": 1}
    data = []
    for r in rows:
        full = {**defaults, **r}
        data.append(tuple(full.get(f.name) for f in ACTION_SCHEMA.fields))
    return spark.createDataFrame(data, ACTION_SCHEMA)


def users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, USER_SCHEMA)


def cities(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CITY_SCHEMA)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def ad_log(spark: SparkSession, lines: list[str], partition: int = 0, start_offset: int = 0) -> DataFrame:
    landed = dt.datetime(2024, 1, 1)
    rows = [(v, "ads_log", partition, start_offset + i, landed + dt.timedelta(seconds=i)) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, AD_LOG_SCHEMA)


def utc_ms(text: str) -> int:
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)
