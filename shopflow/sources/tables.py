"""Fixed schemas of the shop's tables and readers that bind data to them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

AD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

CONDITION_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("cond_name", T.StringType()),
        T.StructField("params_json", T.StringType()),
    ]
)

ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


# Types that may stand in for another, because every value stays the same.
WIDENS_TO = {
    T.LongType(): {T.ByteType(), T.ShortType(), T.IntegerType()},
    T.IntegerType(): {T.ByteType(), T.ShortType()},
    T.TimestampType(): {T.TimestampNTZType()},
}


class SchemaMismatch(ValueError):
    """A table lacks a column of its fixed schema, or holds another type there."""


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, with the schema's types.

    A missing column raises at once, and so does one of another type, unless
    every value of that type stays the same (a narrower whole number, or an
    untyped column that holds only nulls).
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    wrong = [
        f"{f.name} is {present[f.name].simpleString()}, not {f.dataType.simpleString()}"
        for f in schema.fields
        if present[f.name] not in {f.dataType, T.NullType()} | WIDENS_TO.get(f.dataType, set())
    ]
    if wrong:
        raise SchemaMismatch("; ".join(wrong))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet``; bind it to ``schema`` when one is given."""
    df = spark.read.parquet(table_path(base, name))
    return bind_schema(df, schema) if schema is not None else df


def action_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_visit_action", ACTION_SCHEMA)


def user_info(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_info", USER_SCHEMA)


def city_info(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "city_info", CITY_SCHEMA)


def product_info(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_info", PRODUCT_SCHEMA)


def ad_click_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_click_log", AD_LOG_SCHEMA)


def job_conditions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "job_conditions", CONDITION_TABLE_SCHEMA)
