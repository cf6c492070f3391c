"""Area report: the most clicked product names per area, with the share of the two leading cities.

Clicks are counted per city and product first, so a hot product or city never
moves as raw rows, and only those counts meet the city and product dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import percent_text
from shopflow.operators.actions import filter_clicks
from shopflow.operators.ranking import rank_within, top_k_per_group

OTHER_LABEL = "其他"  # label of the remaining share in a city remark ("other")
TOP_CITIES = 2
GROUP = ["area", "product_name"]
def product_order() -> list:
    """Most clicks first, then product name with null names last."""
    return [F.col("click_count").desc(), F.col("product_name").asc_nulls_last()]


def join_click_star(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Per click with a known city and product: ``session_id, action_time, city_id, city_name, area, product_id, product_name``."""
    clicks = filter_clicks(actions).select("session_id", "action_time", "city_id", "click_product_id")
    city = cities.select("city_id", "city_name", "area")
    product = products.select("product_id", "product_name")
    joined = clicks.join(city, "city_id", "inner").join(
        product, clicks["click_product_id"] == product["product_id"], "inner"
    )
    return joined.select("session_id", "action_time", "city_id", "city_name", "area", "product_id", "product_name")


def area_city_counts(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """``area, product_name, city_name, clicks``."""
    clicks = filter_clicks(actions).groupBy("city_id", F.col("click_product_id").alias("product_id"))
    counts = clicks.agg(F.count(F.lit(1)).alias("clicks"))
    star = counts.join(cities.select("city_id", "city_name", "area"), "city_id").join(
        products.select("product_id", "product_name"), "product_id"
    )
    return star.groupBy("area", "product_name", "city_name").agg(F.sum("clicks").alias("clicks"))


def area_product_counts(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """``area, product_name, click_count``; same-named products merge, null names form one group."""
    counts = area_city_counts(actions, cities, products)
    return counts.groupBy(*GROUP).agg(F.sum("clicks").cast("long").alias("click_count"))


def _city_summary(city_counts: DataFrame, top: int = TOP_CITIES) -> DataFrame:
    """``area, product_name, click_count, top_cities, city_clicks`` in one aggregation.

    ``top_cities`` keeps the ``top`` named cities by clicks, then name; null
    names never enter it. The cities of one group are bounded by the city
    dimension, so collecting them stays small.
    """
    w = Window.partitionBy(*GROUP).orderBy(
        F.col("city_name").isNull().asc(), F.col("clicks").desc(), F.col("city_name").asc()
    )
    ranked = city_counts.withColumn("_rn", F.row_number().over(w))
    leading = F.when(
        (F.col("_rn") <= top) & F.col("city_name").isNotNull(),
        F.struct((-F.col("clicks")).alias("_neg"), F.col("city_name"), F.col("clicks")),
    )
    named = F.when(F.col("city_name").isNotNull(), F.struct(F.col("city_name"), F.col("clicks")))
    agg = ranked.groupBy(*GROUP).agg(
        F.sum("clicks").cast("long").alias("click_count"),
        F.array_sort(F.collect_list(leading)).alias("_lead"),
        F.collect_list(named).alias("_named"),
    )
    return agg.select(
        *GROUP,
        "click_count",
        F.transform("_lead", lambda e: F.struct(e["city_name"].alias("city_name"), e["clicks"].cast("long").alias("clicks"))).alias(
            "top_cities"
        ),
        F.map_from_entries("_named").alias("city_clicks"),
    )


def remark_text(top_cities: Column, total: Column, other_label: str = OTHER_LABEL) -> Column:
    """``A:60.00%,B:20.00%,其他:20.00%``; the rest is the total minus the named counts."""
    named = F.transform(top_cities, lambda e: F.concat(e["city_name"], F.lit(":"), percent_text(e["clicks"], total)))
    named_sum = F.aggregate(top_cities, F.lit(0).cast("long"), lambda acc, e: acc + e["clicks"])
    rest = F.concat(F.lit(other_label + ":"), percent_text(total - named_sum, total))
    return F.array_join(F.concat(named, F.array(rest)), ",")


def top_k_in_array(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """``area, product_name, top_cities``: the two named cities with most clicks, most first."""
    return _city_summary(area_city_counts(actions, cities, products)).select(*GROUP, "top_cities")


def count_map(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """``area, product_name, city_clicks``: map of named city to clicks."""
    return _city_summary(area_city_counts(actions, cities, products)).select(*GROUP, "city_clicks")


def city_remark(actions: DataFrame, cities: DataFrame, products: DataFrame, other_label: str = OTHER_LABEL) -> DataFrame:
    """``area, product_name, click_count, city_remark`` for every group."""
    summary = _city_summary(area_city_counts(actions, cities, products))
    return summary.select(
        *GROUP, "click_count", remark_text(F.col("top_cities"), F.col("click_count"), other_label).alias("city_remark")
    )


def rank_in_area(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """``area, product_name, click_count, rank``: every product name numbered within its area."""
    return rank_within(area_product_counts(actions, cities, products), ["area"], product_order())


def area_product_top3(
    actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3, other_label: str = OTHER_LABEL
) -> DataFrame:
    """Top k product names per area by clicks (name breaks ties, null last), with their city remark."""
    remarks = city_remark(actions, cities, products, other_label)
    return top_k_per_group(remarks, ["area"], product_order(), k, keep_rank=False).select(
        *GROUP, "click_count", "city_remark"
    )


def percent_sql(n: str, d: str) -> str:
    """Spark SQL text of :func:`shopflow.functions.percent_text` (exact half-even percent)."""
    s = f"(CAST({n} AS DECIMAL(38,0)) * 10000)"
    q = f"({s} DIV {d})"
    r = f"pmod({s}, {d})"
    v = f"({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND pmod({q}, 2) = 1) THEN 1 ELSE 0 END)"
    return f"CASE WHEN {d} > 0 THEN concat(CAST({v} DIV 100 AS STRING), '.', lpad(CAST(pmod({v}, 100) AS STRING), 2, '0'), '%') END"


# The area report as one Spark SQL statement over named intermediate results.
AREA_REPORT_SPARK_SQL = f"""
WITH clicks AS (
  SELECT c.area, c.city_name, p.product_name
  FROM {{actions}} a
  JOIN {{cities}} c ON c.city_id = a.city_id
  JOIN {{products}} p ON p.product_id = a.click_product_id
  WHERE a.click_category_id <> -1),
per_city AS (
  SELECT area, product_name, city_name, count(*) AS clicks FROM clicks GROUP BY area, product_name, city_name),
ranked_city AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name
                               ORDER BY city_name IS NULL, clicks DESC, city_name) AS city_rank
  FROM per_city),
per_product AS (
  SELECT area, product_name,
         CAST(sum(clicks) AS BIGINT) AS click_count,
         array_sort(collect_list(CASE WHEN city_rank <= :top_cities AND city_name IS NOT NULL
                                      THEN named_struct('neg', -clicks, 'city_name', city_name, 'clicks', clicks) END))
           AS leading
  FROM ranked_city GROUP BY area, product_name),
remarked AS (
  SELECT area, product_name, click_count,
         array_join(concat(
           transform(leading, e -> concat(e.city_name, ':', {percent_sql('e.clicks', 'click_count')})),
           array(concat(:other_label, ':',
             {percent_sql("(click_count - aggregate(leading, 0L, (acc, e) -> acc + e.clicks))", 'click_count')}))), ',')
           AS city_remark
  FROM per_product),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_name ASC NULLS LAST) AS product_rank
  FROM remarked)
SELECT area, product_name, click_count, city_remark FROM ranked WHERE product_rank <= :k
"""


def area_product_top3_sql(
    actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3, other_label: str = OTHER_LABEL
) -> DataFrame:
    """The area report written in Spark SQL; the same plan shape and result as :func:`area_product_top3`.

    The three inputs are bound to the statement as DataFrame references, so no
    session-wide view names are taken.
    """
    spark = actions.sparkSession
    return spark.sql(
        AREA_REPORT_SPARK_SQL,
        args={"k": k, "top_cities": TOP_CITIES, "other_label": other_label},
        actions=actions,
        cities=cities,
        products=products,
    )
