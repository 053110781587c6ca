"""Forecasts of yearly series that stray values cannot upset.

A series grows by a steady rate: a line through the logarithms of its values.
The slope is the median of the slopes between all pairs of years and the level
the median distance of the latest values from that slope, so a few values that
are a thousand times too large change neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import col
from statloom.functions.stats import long_values

MIN_YEARS = 5
# Latest values that set the level, and the least spread of a series' logarithms.
RECENT = 7
LEAST_SPREAD = 0.005


def _median(ordered: str) -> Column:
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _t_value(df: Column) -> Column:
    """97.5% point of Student's t distribution, by its expansion in 1 / df."""
    return 1.96 + 2.37 / df + 2.82 / (df * df) + 2.56 / (df * df * df)


def forecast(panel: DataFrame, key: str, measures: Sequence[str], years: int = 5, lo: int = 1900,
             hi: int = 2025) -> DataFrame:
    """The ``years`` years after each series' latest one, with a 95% interval.

    Only positive values in years from ``lo`` to ``hi`` count; a series needs them in
    five years. Repeated rows count once, and of several values for a year their
    median. A series holds at most one point per year, so its array stays small
    however many rows the key has.
    """
    usable = panel.where(col("year").between(lo, hi)).select(
        col(key), col("year").cast("int").alias("year"), *[col(m).cast("double").alias(m) for m in measures])
    yearly = (long_values(usable, [key, "year"], measures, variable="variable")
              .where((F.col("value") > 0) & (F.col("value") < float("inf"))).distinct()
              .groupBy(key, "variable", "year").agg(F.log(F.percentile_approx("value", 0.5)).alias("v")))
    series = (yearly.groupBy(key, "variable").agg(F.array_sort(F.collect_list(F.struct("year", "v"))).alias("points"))
              .where(F.size("points") >= MIN_YEARS))
    slopes = F.flatten(F.transform("points", lambda p: F.transform(
        F.filter("points", lambda q: q.year > p.year), lambda q: (q.v - p.v) / (q.year - p.year))))
    last = F.element_at("points", -1).year
    fitted = (series.withColumn("slopes", F.array_sort(slopes)).withColumn("slope", _median("slopes"))
              .withColumn("rest", F.transform("points", lambda p: p.v - F.col("slope") * (p.year - last)))
              .withColumn("recent", F.array_sort(F.slice("rest", -F.least(F.size("rest"), F.lit(RECENT)), RECENT)))
              .withColumn("level", _median("recent"))
              .withColumn("errors", F.array_sort(F.transform("rest", lambda r: F.abs(r - F.col("level")))))
              .withColumn("spread", F.greatest(1.4826 * _median("errors"), F.lit(LEAST_SPREAD))))
    n, ahead = F.size("points"), F.col("ahead")
    width = _t_value(n - 2) * F.col("spread") * F.sqrt(1 + 1 / n + 12 * F.pow(ahead + n / 2, F.lit(2)) / F.pow(n, F.lit(3)))
    out = fitted.select("*", last.alias("last"), F.explode(F.sequence(F.lit(1), F.lit(years))).alias("ahead"))
    middle = F.col("level") + F.col("slope") * ahead

    def value(log: Column) -> Column:
        return F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), log)))

    return out.select(key, "variable", (F.col("last") + ahead).alias("year"), value(middle).alias("forecast"),
                      value(middle - width).alias("lower"), value(middle + width).alias("upper"))
