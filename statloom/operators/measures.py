"""Report measures over yearly and regional sums: growth against the year
before and the first year, deviation from the national average, regional rank,
share of total, status labels and priority zones.

Each works on small aggregated tables (one row per country, region or year
and measure), so their windows never hold raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions import sqltext as _q
from statloom.functions.columns import col, pct_change, safe_div, threshold_label
from statloom.functions.stats import stacked
from statloom.operators.aggregates import (DISPARITY_BANDS, DISPARITY_LAST, with_region_key,
                                           with_valid_year)

HEADLINE = ("total_population", "gdp")
# Performance status labels by yearly growth in percent.
STATUS_BANDS = [(5.0, "excellent"), (2.0, "good"), (-2.0, "stable")]
STATUS_LAST = "concerning"


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0.0))


def yearly_sums(panel: DataFrame, group: str = "country_code", time_col: str = "year",
                measures: Sequence[str] = HEADLINE) -> DataFrame:
    return stacked(with_valid_year(panel, time_col), [group, time_col], list(measures),
                   {"sum": _sum0})


def yoy_growth(panel: DataFrame, group: str = "country_code", time_col: str = "year",
               measures: Sequence[str] = HEADLINE) -> DataFrame:
    """Percent change of each yearly sum against calendar year minus one.

    A gap year is not bridged: the window frame covers exactly ``year - 1``.
    """
    s = yearly_sums(panel, group, time_col, measures)
    w = Window.partitionBy(group, "variable").orderBy(time_col).rangeBetween(-1, -1)
    prev = F.sum("sum").over(w)
    return s.select(group, "variable", time_col, "sum",
                    pct_change(F.col("sum"), prev).alias("yoy_growth"))


def cumulative_growth(panel: DataFrame, group: str = "country_code", time_col: str = "year",
                      measures: Sequence[str] = HEADLINE) -> DataFrame:
    """Percent change of each yearly sum from the series' earliest year; 0 for a
    zero base."""
    s = yearly_sums(panel, group, time_col, measures)
    w = Window.partitionBy(group, "variable").orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, 0)
    first = F.first("sum").over(w)
    growth = F.when(first == 0, F.lit(0.0)).otherwise(pct_change(F.col("sum"), first))
    return s.select(group, "variable", time_col, "sum", growth.alias("cumulative_growth"))


def region_sums(panel: DataFrame, group: str = "country_code", area: str = "region",
                measures: Sequence[str] = HEADLINE) -> DataFrame:
    return stacked(with_region_key(panel, area), [group, area], list(measures),
                   {"sum": _sum0})


def deviation_from_national(panel: DataFrame, group: str = "country_code", area: str = "region",
                            measures: Sequence[str] = HEADLINE) -> DataFrame:
    """Each area's sum minus the country's row-level average, which counts the
    country's rows without an area as well."""
    sums = region_sums(panel, group, area, measures)
    national = stacked(panel, [group], list(measures), {"national_average": F.avg})
    return (sums.join(national, [group, "variable"], "left")
            .select(group, area, "variable", F.col("sum").alias("value"), "national_average",
                    (F.col("sum") - F.col("national_average")).alias("deviation")))


def regional_rank(panel: DataFrame, group: str = "country_code", area: str = "region",
                  measures: Sequence[str] = HEADLINE) -> DataFrame:
    """Dense rank of areas by summed value within each country, highest first."""
    sums = region_sums(panel, group, area, measures)
    w = Window.partitionBy(group, "variable").orderBy(F.desc("sum"))
    return sums.select(group, area, "variable", "sum", F.dense_rank().over(w).alias("rank"))


def share_of_total(panel: DataFrame, group: str = "country_code", area: str = "region",
                   measures: Sequence[str] = HEADLINE) -> DataFrame:
    """Each area's sum as a percent of its country's total over areas; 0 for a
    zero total."""
    sums = region_sums(panel, group, area, measures)
    total = F.sum("sum").over(Window.partitionBy(group, "variable"))
    pct = F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * safe_div(F.col("sum"), total))
    return sums.select(group, area, "variable", "sum", pct.alias("pct_of_total"))


def status_bands(yoy: DataFrame, disparities: DataFrame, group: str = "country_code",
                 time_col: str = "year") -> DataFrame:
    """Performance status of yearly growth and level of each disparity."""
    growth = yoy.select(F.lit("growth").alias("kind"), group,
                        F.col("variable").alias("subject"), col(time_col).cast("int").alias("year"),
                        F.col("yoy_growth").alias("score"),
                        threshold_label(F.col("yoy_growth"), STATUS_BANDS,
                                        STATUS_LAST).alias("label"))
    disp = disparities.select(F.lit("disparity").alias("kind"), group,
                              F.col("indicator").alias("subject"),
                              F.lit(None).cast("int").alias("year"),
                              F.col("coefficient_variation").alias("score"),
                              threshold_label(F.col("coefficient_variation"), DISPARITY_BANDS,
                                              DISPARITY_LAST).alias("label"))
    return growth.unionByName(disp)


def priority_zones(panel: DataFrame, group: str = "country_code", area: str = "region",
                   time_col: str = "year", measures: Sequence[str] = HEADLINE,
                   lookback: int = 3) -> DataFrame:
    """Areas below their country's mean in the country's latest year whose sum
    also fell against ``lookback`` years before."""
    rows = with_region_key(with_valid_year(panel, time_col), area)
    sums = stacked(rows, [group, area, time_col], list(measures), {"sum": _sum0})
    latest_year = (with_valid_year(panel, time_col).groupBy(group)
                   .agg(F.max(time_col).alias("_latest")))
    s = sums.join(latest_year, group, "inner")
    latest = s.where(F.col(time_col) == F.col("_latest")).select(
        group, area, "variable", "_latest", F.col("sum").alias("latest_value"))
    before = s.where(F.col(time_col) == F.col("_latest") - lookback).select(
        group, area, "variable", F.col("sum").alias("value_3y_before"))
    means = latest.groupBy(group, "variable").agg(F.avg("latest_value").alias("country_mean"))
    return (latest.join(means, [group, "variable"], "inner")
            .join(before, [group, area, "variable"], "inner")
            .where((F.col("latest_value") < F.col("country_mean"))
                   & (F.col("latest_value") < F.col("value_3y_before")))
            .select(group, area, "variable", "latest_value", "country_mean", "value_3y_before"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the measures above return, used by tests.

_YEARLY = f"""
  SELECT country_code, variable, year, coalesce(sum(value), 0) AS sum
  FROM {_q.unpivot_all(f"(SELECT * FROM commune_panel WHERE {_q.VALID_YEAR})",
                       ('total_population', 'gdp'))}
  GROUP BY ALL"""

_REGION_SUMS = f"""
  SELECT country_code, region, variable, coalesce(sum(value), 0) AS sum
  FROM {_q.unpivot_all(f"(SELECT * REPLACE ({_q.key('region')} AS region) FROM commune_panel)",
                       ('total_population', 'gdp'))}
  WHERE region IS NOT NULL GROUP BY ALL"""

YOY_GROWTH_SQL = f"""
WITH s AS ({_YEARLY})
SELECT a.country_code, a.variable, a.year, a.sum,
       100 * (a.sum - b.sum) / nullif(b.sum, 0) AS yoy_growth
FROM s a LEFT JOIN s b ON a.country_code = b.country_code AND a.variable = b.variable
 AND b.year = a.year - 1
"""

CUMULATIVE_GROWTH_SQL = f"""
WITH s AS ({_YEARLY})
SELECT country_code, variable, year, sum,
       CASE WHEN first_value(sum) OVER w = 0 THEN 0
            ELSE 100 * (sum - first_value(sum) OVER w) / first_value(sum) OVER w END
         AS cumulative_growth
FROM s WINDOW w AS (PARTITION BY country_code, variable ORDER BY year)
"""

DEVIATION_FROM_NATIONAL_SQL = f"""
WITH s AS ({_REGION_SUMS}),
n AS (SELECT country_code, variable, avg(value) AS national_average
      FROM {_q.unpivot_all('commune_panel', ('total_population', 'gdp'))} GROUP BY ALL)
SELECT s.country_code, region, s.variable, sum AS value, national_average,
       sum - national_average AS deviation
FROM s LEFT JOIN n ON s.country_code = n.country_code AND s.variable = n.variable
"""

REGIONAL_RANK_SQL = f"""
WITH s AS ({_REGION_SUMS})
SELECT *, dense_rank() OVER (PARTITION BY country_code, variable ORDER BY sum DESC)::INT AS rank
FROM s
"""

SHARE_OF_TOTAL_SQL = f"""
WITH s AS ({_REGION_SUMS})
SELECT *, CASE WHEN sum(sum) OVER w = 0 THEN 0 ELSE 100 * sum / sum(sum) OVER w END
  AS pct_of_total
FROM s WINDOW w AS (PARTITION BY country_code, variable)
"""
