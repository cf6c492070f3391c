"""Credit orders and payments to the ad that their user clicked last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import ORDER, PAY, action_kind
from shopflow.functions.timecols import epoch_second

DAY_SECONDS = 86_400


def ad_order_attribution(clicks: DataFrame, actions: DataFrame, look_back: int = DAY_SECONDS) -> DataFrame:
    """``ad_id, click_count, order_count, pay_count``: each order and payment credits its user's last click.

    A click counts for ``look_back`` seconds; of clicks at the same time, the smallest ad id is taken. Clicks and
    actions are first reduced to one row per user and second, then matched within spans of ``look_back`` seconds
    (a click is also placed in the next span). One match therefore never holds more than a few rows per second
    of two spans, however much of the log a user owns.
    """
    span = F.floor(F.col("second") / F.lit(look_back))
    last = F.min(F.struct((-F.col("ts")).alias("before"), "ad_id"))
    clicked = (
        clicks.groupBy("user_id", F.ceil(F.col("ts") / F.lit(1000)).alias("second"))
        .agg(last.alias("click"))
        .withColumn("span", F.explode(F.array(span, span + 1)))
    )
    bought = (
        actions.select(F.col("user_id").cast("string").alias("user_id"), epoch_second("action_time").alias("second"),
                       action_kind().alias("kind"))
        .where(F.col("kind").isin(ORDER, PAY))
        .groupBy("user_id", "second")
        .agg(F.count_if(F.col("kind") == ORDER).alias("orders"), F.count_if(F.col("kind") == PAY).alias("pays"))
        .withColumn("span", span)
    )
    # a click in the same second comes first: its time was rounded up, so it isn't later than the action
    order = Window.partitionBy("user_id", "span").orderBy("second", F.col("orders").isNotNull())
    matched = clicked.unionByName(bought, allowMissingColumns=True).withColumn(
        "click", F.last("click", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    recent = -F.col("click.before") >= (F.col("second") - F.lit(look_back)) * F.lit(1000)
    credited = (
        matched.where(F.col("orders").isNotNull() & recent)
        .groupBy(F.col("click.ad_id").alias("ad_id"))
        .agg(F.sum("orders").alias("order_count"), F.sum("pays").alias("pay_count"))
    )
    per_ad = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    return per_ad.join(credited, "ad_id", "left").select(
        "ad_id", "click_count", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("order_count", "pay_count")]
    )
