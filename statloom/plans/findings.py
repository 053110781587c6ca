"""Ranked findings for a report: top areas, priority actions, digests of
trends and disparities, and the regions most often worst.

They all read small result tables (one row per country and measure or
region), so ordered windows and ``limit`` here never see raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import first_match
from statloom.plans.star import THEME_RULES

ACTION_LIMIT = 5
DECLINE_BELOW = -2.0
RISE_ABOVE = 2.0


def top_areas(distribution: DataFrame, k: int = 20, value: str = "mean") -> DataFrame:
    """The ``k`` area-measure rows with the highest value, all measures mixed."""
    w = Window.orderBy(F.desc(value), "variable", "country_code", "region")
    return (distribution.where(F.col(value).isNotNull())
            .select(F.row_number().over(w).alias("rank"), "country_code", "region", "variable",
                    value)
            .where(F.col("rank") <= k))


def _theme(name):
    return first_match(name, THEME_RULES, "other")


def priority_actions(trends: DataFrame, disparities: DataFrame, worst_first: bool = False,
                     limit: int = ACTION_LIMIT) -> DataFrame:
    """Actions for declining trends and for high regional disparities.

    Trends come in descending growth order, so by default the first five
    declines are the mildest; ``worst_first`` takes the steepest instead.
    Each output row carries ``_order`` (trend actions first) for lists that
    keep this order.
    """
    g = F.col("avg_annual_growth")
    order = [g.asc() if worst_first else g.desc(), "country_code", "indicator"]
    declining = (trends.where(F.rint(g * 10.0) / 10.0 < DECLINE_BELOW)
                 .withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
                 .where(F.col("_pos") <= limit))
    t = declining.select(
        F.lit("high").alias("priority"), _theme(F.col("indicator")).alias("theme"),
        "country_code", "indicator",
        F.format_string("%s falls by %.2f%% a year", F.col("indicator"), g).alias("issue"),
        F.format_string("Investigate and reverse the decline of %s in %s", F.col("indicator"),
                        F.col("country_code")).alias("action"),
        F.lit("trend").alias("type"), F.lit(None).cast("string").alias("target_region"),
        F.col("_pos").alias("_order"))
    cv = F.col("coefficient_variation")
    high = (disparities.where(F.col("disparity_level") == "high")
            .withColumn("_pos", F.row_number().over(
                Window.orderBy(cv.desc(), "country_code", "indicator")))
            .where(F.col("_pos") <= limit))
    d = high.select(
        F.lit("high").alias("priority"), _theme(F.col("indicator")).alias("theme"),
        "country_code", "indicator",
        F.format_string("%s varies strongly between regions (cv %.1f%%)", F.col("indicator"),
                        cv).alias("issue"),
        F.format_string("Target %s to narrow the gap in %s", F.col("worst_region"),
                        F.col("indicator")).alias("action"),
        F.lit("disparity").alias("type"), F.col("worst_region").alias("target_region"),
        (F.col("_pos") + limit).alias("_order"))
    return t.unionByName(d)


def trend_digest(trends: DataFrame, rising: int = 5, falling: int = 5, stable: int = 3
                 ) -> DataFrame:
    """Rising, falling and stable trends for a report, in descending growth order."""
    g = F.col("avg_annual_growth")
    group = F.when(g > RISE_ABOVE, "rising").when(g < DECLINE_BELOW, "falling").otherwise("stable")
    w = Window.partitionBy("group").orderBy(g.desc(), "country_code", "indicator")
    caps = F.when(F.col("group") == "rising", rising).when(
        F.col("group") == "falling", falling).otherwise(stable)
    return (trends.where(g.isNotNull()).withColumn("group", group)
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= caps)
            .select("group", "position", "country_code", "indicator", "avg_annual_growth",
                    "trend_direction"))


def disparity_digest(disparities: DataFrame, high: int = 5, moderate: int = 3) -> DataFrame:
    """High and moderate disparities for a report, by descending cv."""
    w = Window.partitionBy("disparity_level").orderBy(
        F.col("coefficient_variation").desc(), "country_code", "indicator")
    caps = F.when(F.col("disparity_level") == "high", high).otherwise(moderate)
    return (disparities.where(F.col("disparity_level").isin("high", "moderate"))
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= caps)
            .select("disparity_level", "position", "country_code", "indicator",
                    "coefficient_variation", "worst_region"))


def actions_by_theme(actions: DataFrame, per_theme: int = 3) -> DataFrame:
    """The first actions of each theme, in priority-list order."""
    w = Window.partitionBy("theme").orderBy("_order")
    return (actions.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= per_theme)
            .select("theme", "position", "type", "country_code", "indicator"))


def priority_regions(disparities: DataFrame, k: int = 5) -> DataFrame:
    """The regions most often worst across disparities, with their counts."""
    counts = (disparities.groupBy("country_code", F.col("worst_region").alias("region"))
              .agg(F.count(F.lit(1)).alias("times_worst")))
    w = Window.orderBy(F.desc("times_worst"), "country_code", "region")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("rank", "country_code", "region", "times_worst"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the findings above return, used by tests.

def top_areas_sql(distribution_sql: str) -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mean DESC, variable, country_code, region)::INT AS rank,
         country_code, region, variable, mean
  FROM ({distribution_sql}) WHERE mean IS NOT NULL)
WHERE rank <= 20"""


def priority_regions_sql(disparities_sql: str) -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY times_worst DESC, country_code, region)::INT AS rank, *
  FROM (SELECT country_code, worst_region AS region, count(*) AS times_worst
        FROM ({disparities_sql}) GROUP BY ALL))
WHERE rank <= 5"""
