"""JDBC result tables in the serving database's layouts.

The writers use Spark's JDBC data source, which opens one connection per
partition and commits each partition as one transaction. A batch of rows that
must land all together or not at all is therefore written from a single
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_TABLE = "category_top10"
SESSION_TABLE = "category_top10_session_count"
CONVERSION_TABLE = "page_conversion_rate"
AREA_TABLE = "area_click_top3"


def category_rows(top: DataFrame) -> DataFrame:
    """``categoryId, clickCount, orderCount, payCount`` (all long)."""
    return top.select(
        F.col("category_id").cast("long").alias("categoryId"),
        F.col("click_count").cast("long").alias("clickCount"),
        F.col("order_count").cast("long").alias("orderCount"),
        F.col("pay_count").cast("long").alias("payCount"),
    )


def session_rows(sessions: DataFrame, task_id: str) -> DataFrame:
    """``taskId, categoryId, sessionId`` as text and ``clickCount`` long."""
    return sessions.select(
        F.lit(task_id).alias("taskId"),
        F.col("category_id").cast("string").alias("categoryId"),
        F.col("session_id").cast("string").alias("sessionId"),
        F.col("action_count").cast("long").alias("clickCount"),
    )


def conversion_rows(conversion: DataFrame, task_id: str) -> DataFrame:
    """``task_id, page_jump, conversion_rate`` with ``page_jump`` written ``from->to``."""
    return conversion.select(
        F.lit(task_id).alias("task_id"),
        F.concat(F.col("from_page").cast("string"), F.lit("->"), F.col("to_page").cast("string")).alias("page_jump"),
        F.col("conversion_rate"),
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Write ``df`` to ``table`` through JDBC (``mode`` is ``overwrite`` or ``append``)."""
    props = {"batchsize": str(batchsize), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def overwrite_category_table(top: DataFrame, url: str, properties: dict | None = None) -> None:
    """Replace the category table with the ranked categories."""
    write_jdbc(category_rows(top), url, CATEGORY_TABLE, "overwrite", {"truncate": "true", **(properties or {})})


def append_session_rows(sessions: DataFrame, task_id: str, url: str, properties: dict | None = None) -> None:
    """Append one run's session rows."""
    write_jdbc(session_rows(sessions, task_id), url, SESSION_TABLE, "append", properties)


def insert_conversion_rows(conversion: DataFrame, task_id: str, url: str, properties: dict | None = None) -> None:
    """Insert one run's conversion rates in a single transaction (one partition, one commit)."""
    rows = conversion_rows(conversion, task_id).coalesce(1)
    write_jdbc(rows, url, CONVERSION_TABLE, "append", {"isolationLevel": "READ_COMMITTED", **(properties or {})})
