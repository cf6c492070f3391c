"""The SQL function for city shares gives the texts of the reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.plans.regions import city_remark, count_map
from shopflow.plans.remarks import ad_city_remark, create_remark
from shopflow.sources import tables as T


def _remark(spark, cities):
    rows = spark.createDataFrame([(cities,)], "cities array<struct<city_name: string, clicks: bigint>>")
    rows.createOrReplaceTempView("remark_cities")
    return spark.sql("SELECT remark(cities) FROM remark_cities").first()[0]


def test_worked_texts(spark):
    create_remark(spark)
    assert _remark(spark, [("B", 1), ("A", 3), ("C", 1)]) == "A:60.00%,B:20.00%,其他:20.00%"
    assert _remark(spark, [("A", 7)]) == "A:100.00%,其他:0.00%"
    assert _remark(spark, [("A", 1), (None, 30), ("", 1)]) == ":3.12%,A:3.12%,其他:93.75%"  # 1/32 is rounded to the even digit
    assert _remark(spark, [(None, 2)]) == "其他:100.00%"
    assert _remark(spark, []) is None and _remark(spark, None) is None


def test_the_function_gives_the_texts_of_the_area_report(spark, sf0001):
    tables = [T.action_log(spark, sf0001), T.city_info(spark, sf0001), T.product_info(spark, sf0001)]
    create_remark(spark)
    counted = count_map(*tables).join(city_remark(*tables), ["area", "product_name"])
    named = F.transform(F.map_entries("city_clicks"), lambda e: F.struct(e["key"].alias("city_name"), e["value"].cast("long").alias("clicks")))
    known = F.aggregate(named, F.lit(0).cast("long"), lambda n, e: n + e["clicks"])
    unknown = F.struct(F.lit(None).cast("string").alias("city_name"), (F.col("click_count") - known).alias("clicks"))
    counted.withColumn("cities", F.concat(named, F.array(unknown))).createOrReplaceTempView("remark_groups")
    wrong, n = spark.sql("SELECT count_if(remark(cities) <> city_remark), count(*) FROM remark_groups").first()
    assert wrong == 0 and n > 50


def test_ads_by_city(spark):
    clicks = spark.createDataFrame([("1", "A")] * 3 + [("1", "B"), ("01", "")], "ad_id string, city string")
    assert {tuple(r) for r in ad_city_remark(clicks).collect()} == {("1", 4, "A:75.00%,B:25.00%,其他:0.00%"), ("01", 1, ":100.00%,其他:0.00%")}
