"""The users that each job condition describes, with all of its filters applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import action_kind, touched_categories
from shopflow.plans.conditions import admitted_dates
from shopflow.sources.conditions import condition_table


def _plain(c: str | Column) -> Column:
    return F.lower(F.trim(c))


def _facts(field: str, values: Column) -> Column:
    """``(field, value)`` for each value of an array; none for a null array or value."""
    facts = F.transform(values, lambda v: F.struct(F.lit(field).alias("field"), v.cast("string").alias("value")))
    return F.coalesce(F.filter(facts, lambda f: f["value"].isNotNull()), F.array().cast("array<struct<field:string,value:string>>"))


def condition_audience(conditions: DataFrame, actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """``cond_name, user_id``: users whose actions and own data meet everything that a condition sets.

    Within the condition's dates a user needs some action, and for each of the city, keyword and category lists
    some action that meets it, not necessarily the same one. One row of the user must meet age, profession and
    gender. What each user did per date is de-duplicated before conditions are looked at.
    """
    bounds = condition_table(conditions)
    anything = _facts("any", F.array(F.lit("")))
    wanted = bounds.select(
        "cond_name",
        F.explode(F.concat(anything, _facts("city", F.col("cities")), _facts("keyword", F.col("keywords")),
                           _facts("category", F.col("categories")))).alias("fact"),
    ).distinct()
    named = actions.join(cities.select("city_id", "city_name"), "city_id", "left").withColumn("kind", action_kind())
    done = named.select(
        "date",
        "user_id",
        F.explode(F.concat(anything, _facts("city", F.array(_plain("city_name"))), _facts("keyword", F.array(_plain("search_keyword"))),
                           _facts("category", touched_categories("kind")))).alias("fact"),
    ).distinct()
    met = (
        done.join(admitted_dates(actions, bounds).join(wanted, "cond_name"), ["date", "fact"])
        .select("cond_name", "user_id", "fact.field")
        .distinct()
        .groupBy("cond_name", "user_id")
        .agg(F.count(F.lit(1)).alias("fields_met"))
    )
    lists = [F.col(c).isNotNull().cast("int") for c in ("cities", "keywords", "categories")]

    def listed(words: str, value: str) -> Column:
        return F.col(words).isNull() | F.array_contains(words, _plain(value))

    holds = (
        (F.col("fields_met") == 1 + sum(lists))
        & (F.col("start_age").isNull() | (F.col("age") >= F.col("start_age")))
        & (F.col("end_age").isNull() | (F.col("age") <= F.col("end_age")))
        & listed("professionals", "professional")
        & listed("genders", "gender")
    )
    return met.join(bounds, "cond_name").join(users, "user_id").where(holds).select("cond_name", "user_id").distinct()
