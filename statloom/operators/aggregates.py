"""Aggregations over a wide panel: per period, per area, per level, and the
regional spread and inequality statistics built on them.

Every operator takes the panel as a DataFrame and returns a long result with
one row per key and measure. Simple statistics are computed for all measures
in one wide aggregate (see ``stacked``); order statistics go through the
distributed exact quantiles of ``statloom.functions.ranks``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions import sqltext as _q
from statloom.functions.columns import (col, double_columns, nan_to_null, norm_key, safe_div,
                                        threshold_label, valid_year)
from statloom.functions.ranks import exact_quantiles, gini_by
from statloom.functions.stats import long_values, sample_std, stacked

# Trend direction labels by average annual growth in percent, highest band first.
TREND_BANDS = [(5.0, "strong_rise"), (1.0, "moderate_rise"), (-1.0, "stable"),
               (-5.0, "moderate_fall")]
TREND_LAST = "strong_fall"
# Disparity level labels by coefficient of variation in percent.
DISPARITY_BANDS = [(30.0, "high"), (15.0, "moderate")]
DISPARITY_LAST = "low"


def measures_of(df: DataFrame, measures: Sequence[str] | None = None) -> list[str]:
    """The given measures, or every floating column of the table in order."""
    return list(measures) if measures else double_columns(df)


def with_valid_year(df: DataFrame, year_col: str = "year") -> DataFrame:
    return df.where(valid_year(col(year_col)))


def with_region_key(df: DataFrame, region_col: str = "region") -> DataFrame:
    """Region text trimmed and lower-cased; rows without a region left out."""
    return (df.withColumn(region_col, norm_key(col(region_col)))
              .where(col(region_col).isNotNull()))


def temporal_aggregate(panel: DataFrame, time_col: str = "year",
                       measures: Sequence[str] | None = None) -> DataFrame:
    """Mean and count of non-null values per period and measure."""
    ms = measures_of(panel, measures)
    return stacked(with_valid_year(panel, time_col), [time_col], ms,
                   {"mean": F.avg, "count": F.count})


def spatial_aggregate(panel: DataFrame, keys: Sequence[str] = ("country_code", "region"),
                      measures: Sequence[str] | None = None) -> DataFrame:
    """Sum of non-null values per area and measure, 0 when all are null."""
    ms = measures_of(panel, measures)
    return stacked(with_region_key(panel), list(keys), ms,
                   {"sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0))})


ROLLUPS = {"mean": F.avg, "sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0)), "min": F.min, "max": F.max,
           "count": F.count, "std": sample_std}
DEFAULT_CHOICE = {"total_population": "sum", "gdp": "sum", "surface_area_km2": "max", "total_teachers": "count",
                  "life_expectancy": "mean", "access_electricity": "median"}


def _rollup(df: DataFrame, keys: Sequence[str], choice: Mapping[str, str]) -> DataFrame:
    names = {m: f"{m}_{how}" for m, how in choice.items()}
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[
        ROLLUPS[how](nan_to_null(col(m).cast("double"))).alias(names[m])
        for m, how in choice.items() if how != "median"])
    for m in (m for m, how in choice.items() if how == "median"):
        out = out.join(exact_quantiles(df, keys, m, [0.5], [names[m]]).drop("n"), list(keys), "left")
    return out.select(*keys, *names.values())


def rollup_by_choice(panel: DataFrame, choice: Mapping[str, str] | None = None) -> DataFrame:
    """The panel by year and by region, with an aggregate chosen for each measure.

    ``choice`` maps measures to mean, sum, min, max, median, count or std; names
    that are no columns are ignored. Rows of ``level`` year cover valid years,
    those of ``level`` region all years. A sum or count of nothing is 0, any
    other aggregate of nothing null.
    """
    known = {m: how for m, how in (choice or DEFAULT_CHOICE).items() if m in panel.columns}
    years = _rollup(with_valid_year(panel), ["year"], known)
    regions = _rollup(with_region_key(panel), ["country_code", "region"], known)
    both = years.withColumn("level", F.lit("year")).unionByName(
        regions.withColumn("level", F.lit("region")), allowMissingColumns=True)
    return both.select("level", "year", "country_code", "region", *[f"{m}_{how}" for m, how in known.items()])


MULTI_LEVEL_KEYS = ("country_code", "region", "department", "commune")


def multi_level_aggregate(panel: DataFrame, keys: Sequence[str] = MULTI_LEVEL_KEYS,
                          measures: Sequence[str] = ("total_population", "gdp")) -> DataFrame:
    """Sum, mean and count at every non-empty prefix of the keys, no grand total.

    One ``rollup`` computes all levels in a single shuffle. A level is named by
    its keys joined with ``_``; groups with a real null key at their level are
    left out, told apart from roll-up nulls by ``grouping_id``.
    """
    keys = list(keys)
    normed = panel.select(*[norm_key(col(k)).alias(k) for k in keys],
                          *[col(m).cast("double").alias(m) for m in measures])
    aggs = []
    for i, m in enumerate(measures):
        aggs += [F.coalesce(F.sum(m), F.lit(0.0)).alias(f"m{i}__sum"),
                 F.avg(m).alias(f"m{i}__mean"), F.count(m).alias(f"m{i}__count")]
    rolled = normed.rollup(*keys).agg(F.grouping_id().alias("_gid"), *aggs)
    k = len(keys)
    level_name = None
    keep = None
    for depth in range(1, k + 1):
        gid = (1 << (k - depth)) - 1  # keys beyond the level are rolled up
        name = "_".join(keys[:depth])
        present = F.lit(True)
        for key in keys[:depth]:
            present = present & F.col(key).isNotNull()
        cond = (F.col("_gid") == gid) & present
        level_name = F.when(F.col("_gid") == gid, F.lit(name)) if level_name is None \
            else level_name.when(F.col("_gid") == gid, F.lit(name))
        keep = cond if keep is None else (keep | cond)
    rows = F.array(*[
        F.struct(F.lit(m).alias("variable"), F.col(f"m{i}__sum").alias("sum"),
                 F.col(f"m{i}__mean").alias("mean"), F.col(f"m{i}__count").alias("count"))
        for i, m in enumerate(measures)])
    return (rolled.where(keep)
            .select(level_name.alias("level"), *keys, F.inline(rows)))


def _describe_long(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """count, mean, median, sample std, min, max and sum of ``value`` per key."""
    basic = long_df.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        sample_std("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.sum("value").alias("sum"))
    med = exact_quantiles(long_df, keys, "value", [0.5], ["median"]).drop("n")
    return basic.join(med, list(keys), "left")


def spatial_distribution(panel: DataFrame, keys: Sequence[str] = ("country_code", "region"),
                         measures: Sequence[str] | None = None) -> DataFrame:
    """Per area and measure: count, mean, median, std, min, max, sum and cv."""
    ms = measures_of(panel, measures)
    long_df = long_values(with_region_key(panel), keys, ms)
    d = _describe_long(long_df, list(keys) + ["variable"])
    cv = F.when((F.col("mean") != 0) & (F.col("std") != 0),
                F.lit(100.0) * F.col("std") / F.col("mean"))
    return d.select(*keys, "variable", "count", "mean", "median", "std", "min", "max",
                    "sum", cv.alias("cv"))


def area_means(panel: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Mean and sample std of each measure per area, one row per area and measure."""
    return stacked(panel, keys, measures, {"mean": F.avg, "std": sample_std})


def disparity_metrics(panel: DataFrame, group: Sequence[str] = ("country_code",),
                      area: str = "region", measures: Sequence[str] | None = None) -> DataFrame:
    """Inequality between the unweighted area means of each group and measure.

    Gini, cv = 100 * sample std / mean of the area means, max / min (null
    unless min > 0), max, min, mean and the number of areas with a mean.
    """
    ms = measures_of(panel, measures)
    g = list(group)
    means = (area_means(with_region_key(panel, area), g + [area], ms)
             .where(F.col("mean").isNotNull()))
    keys = g + ["variable"]
    stats = means.groupBy(*keys).agg(
        sample_std("mean").alias("_sd"), F.avg("mean").alias("mean"),
        F.max("mean").alias("max"), F.min("mean").alias("min"),
        F.count("mean").alias("regions"))
    gini = gini_by(means, keys, "mean").drop("n")
    return (stats.join(gini, keys, "left")
            .select(*keys, "gini",
                    (F.lit(100.0) * safe_div(F.col("_sd"), F.col("mean"))).alias("cv"),
                    F.when(F.col("min") > 0, F.col("max") / F.col("min")).alias("max_min_ratio"),
                    "max", "min", "mean", "regions"))


def gini(panel: DataFrame, group: Sequence[str] = ("country_code", "year"),
         value: str = "total_population") -> DataFrame:
    """Gini coefficient of a measure per group; null for no values or a zero sum."""
    g = list(group)
    rows = with_valid_year(panel) if "year" in g else panel
    groups = rows.select(*g).distinct()
    got = gini_by(rows, g, value)
    return (groups.join(got, g, "left")
            .select(*g, "gini", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def regional_disparities(panel: DataFrame, group: Sequence[str] = ("country_code",),
                         area: str = "region", measures: Sequence[str] | None = None
                         ) -> DataFrame:
    """Spread within and gap between areas, per group and measure.

    coefficient_variation is 100 * mean of the area stds / mean of the area
    means, so it measures spread inside areas, not between them. best and
    worst are the areas with the highest and lowest mean; ties go to the
    area first in name order. Groups need at least two areas with a mean.
    """
    ms = measures_of(panel, measures)
    g = list(group)
    means = (area_means(with_region_key(panel, area), g + [area], ms)
             .where(F.col("mean").isNotNull()))
    keys = g + ["variable"]
    best = F.struct(-F.col("mean"), F.col(area))
    worst = F.struct(F.col("mean"), F.col(area))
    agg = means.groupBy(*keys).agg(
        F.count("mean").alias("_areas"), F.avg("std").alias("_sd"),
        F.avg("mean").alias("_mean"),
        F.min_by(F.col(area), best).alias("best_region"),
        F.max("mean").alias("best_value"),
        F.min_by(F.col(area), worst).alias("worst_region"),
        F.min("mean").alias("worst_value"))
    cv = F.lit(100.0) * safe_div(F.col("_sd"), F.col("_mean"))
    return (agg.where(F.col("_areas") >= 2)
            .select(*g, F.col("variable").alias("indicator"),
                    cv.alias("coefficient_variation"),
                    F.when(F.col("worst_value") > 0,
                           F.col("best_value") / F.col("worst_value")).alias("max_min_ratio"),
                    "best_region", "best_value", "worst_region", "worst_value")
            .withColumn("disparity_level",
                        threshold_label(F.col("coefficient_variation"), DISPARITY_BANDS,
                                        DISPARITY_LAST)))


def key_trends(panel: DataFrame, group: Sequence[str] = ("country_code",),
               time_col: str = "year", measures: Sequence[str] | None = None) -> DataFrame:
    """Change of the yearly mean from the first to the last period with a value.

    total_growth = 100 * (end - start) / start and avg_annual_growth =
    total_growth / (periods - 1), a simple average rather than a compound
    rate. Under two periods or a zero start gives no row.
    """
    ms = measures_of(panel, measures)
    g = list(group)
    yearly = (stacked(with_valid_year(panel, time_col), g + [time_col], ms, {"mean": F.avg})
              .where(F.col("mean").isNotNull()))
    ends = yearly.groupBy(*g, "variable").agg(
        F.min_by("mean", time_col).alias("start_value"),
        F.max_by("mean", time_col).alias("end_value"),
        F.count(F.lit(1)).alias("periods"))
    total = F.lit(100.0) * (F.col("end_value") - F.col("start_value")) / F.col("start_value")
    out = (ends.where((F.col("periods") >= 2) & (F.col("start_value") != 0))
           .withColumn("total_growth", total)
           .withColumn("avg_annual_growth", F.col("total_growth") / (F.col("periods") - 1)))
    return out.select(*g, F.col("variable").alias("indicator"),
                      threshold_label(F.col("avg_annual_growth"), TREND_BANDS,
                                      TREND_LAST).alias("trend_direction"),
                      "avg_annual_growth", "total_growth", "start_value", "end_value",
                      F.col("periods").cast("long").alias("periods"))


def headline_measures(panel: DataFrame, group: str = "country_code", time_col: str = "year",
                      population: str = "total_population", gdp: str = "gdp") -> DataFrame:
    """Latest year, the year before, its population and GDP totals and GDP per head.

    GDP per head is the ratio of the sums, 0 for a zero population.
    """
    yearly = with_valid_year(panel, time_col).groupBy(group, time_col).agg(
        F.coalesce(F.sum(population), F.lit(0.0)).alias("p"),
        F.coalesce(F.sum(gdp), F.lit(0.0)).alias("g"))
    latest = yearly.groupBy(group).agg(
        F.max_by(F.struct(time_col, "p", "g"), time_col).alias("s"))
    return latest.select(
        group, F.col(f"s.{time_col}").alias("current_year"),
        (F.col(f"s.{time_col}") - 1).alias("previous_year"),
        F.col("s.p").alias("total_population"), F.col("s.g").alias("total_gdp"),
        F.coalesce(safe_div(F.col("s.g"), F.col("s.p")), F.lit(0.0)).alias("gdp_per_capita"))


def temporal_trends(panel: DataFrame, time_col: str = "year",
                    measures: Sequence[str] | None = None) -> DataFrame:
    """Per measure and period: count, mean, median, std, min, max and the mean's
    percent change from the previous period present and from the first one."""
    ms = measures_of(panel, measures)
    long_df = long_values(with_valid_year(panel, time_col), [time_col], ms)
    d = _describe_long(long_df, ["variable", time_col])
    w = Window.partitionBy("variable").orderBy(time_col)
    prev = F.lag("mean").over(w)
    first = F.first("mean").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return d.select(
        "variable", time_col, "count", "mean", "median", "std", "min", "max",
        (F.lit(100.0) * safe_div(F.col("mean") - prev, prev)).alias("pct_change"),
        (F.lit(100.0) * safe_div(F.col("mean") - first, first)).alias("pct_from_first"))


def trend_band(panel: DataFrame, time_col: str = "year", measures: Sequence[str] | None = None,
               first_k: int = 3) -> DataFrame:
    """Mean and a one-std band per period for the first ``first_k`` measures."""
    ms = measures_of(panel, measures)[:first_k]
    s = stacked(with_valid_year(panel, time_col), [time_col], ms,
                {"mean": F.avg, "std": sample_std, "count": F.count})
    return (s.where(F.col("count") > 0)
            .select("variable", time_col, "mean",
                    (F.col("mean") - F.col("std")).alias("lower"),
                    (F.col("mean") + F.col("std")).alias("upper")))


def distribution_summary(panel: DataFrame, keys: Sequence[str] = ("country_code", "region"),
                         measures: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """Box-plot statistics per area and measure, and equal-width histograms.

    Box rows: q1, median, q3, the whiskers in ``lo`` and ``hi`` (the most
    extreme values within 1.5 IQR of the quartiles), the number of outliers
    beyond them and the value count. Bin rows: per measure, ``bins`` bins
    from the overall min to max numbered from 1, each ``[lo, hi)`` with the
    last one closed, and the count in each.
    """
    ms = measures_of(panel, measures)
    k = list(keys)
    long_df = long_values(with_region_key(panel), k, ms)
    gk = k + ["variable"]
    q = exact_quantiles(long_df, gk, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fenced = q.select(*gk, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"),
                      (F.col("q3") + 1.5 * iqr).alias("_uf"))
    inside = (F.col("value") >= F.col("_lf")) & (F.col("value") <= F.col("_uf"))
    box = (long_df.join(fenced, gk, "inner").groupBy(*gk).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("value"))).alias("lo"),
        F.max(F.when(inside, F.col("value"))).alias("hi"),
        F.count_if(~inside).alias("outliers"), F.count(F.lit(1)).alias("count"))
        .select(F.lit("box").alias("kind"), *k, "variable",
                F.lit(None).cast("int").alias("bin"), "lo", "hi", "q1", "median", "q3",
                "outliers", "count"))
    # Histograms over all areas of each measure.
    rng = long_df.groupBy("variable").agg(F.min("value").alias("_mn"),
                                          F.max("value").alias("_mx"))
    lo_all = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi_all = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    rng = rng.select("variable", lo_all.alias("_lo"), hi_all.alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # One row per measure column, so the values stay where they are. The quotient can round
    # across an edge; the edges as they are returned decide.
    near = F.least(F.floor((F.col("value") - F.col("_lo")) / width) + 1, F.lit(bins))
    binned = long_df.join(F.broadcast(rng), "variable").withColumn("bin", near).select(
        "variable", (F.col("bin") - (F.col("value") < F.col("_lo") + (F.col("bin") - 1) * width).cast("int")
                     + ((F.col("bin") < bins) & (F.col("value") >= F.col("_lo") + F.col("bin") * width)).cast("int"))
        .cast("int").alias("bin"))
    counts = binned.groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("variable", "_lo", "_hi",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    hist = (grid.join(counts, ["variable", "bin"], "left").select(
        F.lit("bin").alias("kind"),
        *[F.lit(None).cast("string").alias(c) for c in k], "variable", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi"))
         .otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
        F.lit(None).cast("double").alias("q1"), F.lit(None).cast("double").alias("median"),
        F.lit(None).cast("double").alias("q3"), F.lit(None).cast("long").alias("outliers"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    return box.unionByName(hist)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the panel queries above return, used by tests.

TEMPORAL_AGGREGATE_SQL = f"""
SELECT year, variable, avg(value) AS mean, count(value) AS count FROM
{_q.unpivot_all(f"(SELECT * FROM commune_panel WHERE {_q.VALID_YEAR})")}
GROUP BY year, variable
"""

SPATIAL_AGGREGATE_SQL = f"""
SELECT country_code, region, variable, coalesce(sum(value), 0) AS sum FROM
{_q.unpivot_all(f"(SELECT * REPLACE ({_q.key('region')} AS region) FROM commune_panel)")}
WHERE region IS NOT NULL GROUP BY ALL
"""

_CHOSEN_SQL = """coalesce(sum(total_population), 0) AS total_population_sum, coalesce(sum(gdp), 0) AS gdp_sum,
  max(surface_area_km2) AS surface_area_km2_max, count(total_teachers) AS total_teachers_count,
  avg(life_expectancy) AS life_expectancy_mean, quantile_cont(access_electricity, 0.5) AS access_electricity_median"""
ROLLUP_BY_CHOICE_SQL = f"""
SELECT 'year' AS level, year, NULL AS country_code, NULL AS region, {_CHOSEN_SQL}
FROM commune_panel WHERE {_q.VALID_YEAR} GROUP BY year
UNION ALL
SELECT 'region', NULL, country_code, region, {_CHOSEN_SQL}
FROM (SELECT * REPLACE ({_q.key('region')} AS region) FROM commune_panel)
WHERE region IS NOT NULL GROUP BY country_code, region
"""

SPATIAL_DISTRIBUTION_SQL = f"""
SELECT country_code, region, variable, count(value) AS count, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, min(value) AS min,
       max(value) AS max, sum(value) AS sum,
       CASE WHEN avg(value) <> 0 AND stddev_samp(value) <> 0
            THEN 100 * stddev_samp(value) / avg(value) END AS cv
FROM (UNPIVOT (SELECT * REPLACE ({_q.key('region')} AS region) FROM commune_panel)
      ON {', '.join(_q.PANEL_MEASURES)} INTO NAME variable VALUE value)
WHERE region IS NOT NULL AND NOT isnan(value) GROUP BY ALL
"""

GINI_SQL = f"""
WITH r AS (
  SELECT country_code, year, total_population AS x,
         row_number() OVER (PARTITION BY country_code, year ORDER BY total_population) AS i
  FROM commune_panel WHERE {_q.VALID_YEAR} AND total_population IS NOT NULL
)
SELECT g.country_code, g.year,
       CASE WHEN sum(x) <> 0 THEN 2 * sum(i * x) / (count(x) * sum(x)) - (count(x) + 1) / count(x)
       END AS gini,
       count(x) AS n
FROM (SELECT DISTINCT country_code, year FROM commune_panel WHERE {_q.VALID_YEAR}) g
LEFT JOIN r ON g.country_code = r.country_code AND g.year = r.year
GROUP BY ALL
"""

REGIONAL_DISPARITIES_SQL = f"""
WITH m AS (
  SELECT country_code, region, variable, avg(value) AS mean, stddev_samp(value) AS std
  FROM (UNPIVOT (SELECT * REPLACE ({_q.key('region')} AS region) FROM commune_panel)
        ON {', '.join(_q.PANEL_MEASURES)} INTO NAME variable VALUE value)
  WHERE region IS NOT NULL GROUP BY ALL
), g AS (
  SELECT country_code, variable AS indicator,
         100 * avg(std) / nullif(avg(mean), 0) AS coefficient_variation,
         CASE WHEN min(mean) > 0 THEN max(mean) / min(mean) END AS max_min_ratio,
         arg_min(region, (-mean, region)) AS best_region, max(mean) AS best_value,
         arg_min(region, (mean, region)) AS worst_region, min(mean) AS worst_value,
         count(*) AS areas
  FROM m GROUP BY ALL
)
SELECT country_code, indicator, coefficient_variation, max_min_ratio, best_region, best_value,
       worst_region, worst_value,
       CASE WHEN coefficient_variation IS NULL THEN NULL
            WHEN coefficient_variation > 30 THEN 'high'
            WHEN coefficient_variation > 15 THEN 'moderate' ELSE 'low' END AS disparity_level
FROM g WHERE areas >= 2
"""

KEY_TRENDS_SQL = f"""
WITH y AS (
  SELECT country_code, variable, year, avg(value) AS v FROM
  (UNPIVOT (SELECT * FROM commune_panel WHERE {_q.VALID_YEAR})
   ON {', '.join(_q.PANEL_MEASURES)} INTO NAME variable VALUE value)
  GROUP BY ALL
), e AS (
  SELECT country_code, variable, arg_min(v, year) AS v0, arg_max(v, year) AS v1,
         count(*) AS periods FROM y GROUP BY ALL
), g AS (
  SELECT *, 100 * (v1 - v0) / v0 AS total, 100 * (v1 - v0) / v0 / (periods - 1) AS annual
  FROM e WHERE periods >= 2 AND v0 <> 0
)
SELECT country_code, variable AS indicator,
       CASE WHEN annual > 5 THEN 'strong_rise' WHEN annual > 1 THEN 'moderate_rise'
            WHEN annual > -1 THEN 'stable' WHEN annual > -5 THEN 'moderate_fall'
            ELSE 'strong_fall' END AS trend_direction,
       annual AS avg_annual_growth, total AS total_growth, v0 AS start_value, v1 AS end_value,
       periods
FROM g
"""

HEADLINE_MEASURES_SQL = f"""
WITH y AS (
  SELECT country_code, year, coalesce(sum(total_population), 0) AS p, coalesce(sum(gdp), 0) AS g
  FROM commune_panel WHERE {_q.VALID_YEAR} GROUP BY ALL
), l AS (SELECT country_code, max(year) AS current_year FROM y GROUP BY ALL)
SELECT l.country_code, l.current_year::INT AS current_year, (l.current_year - 1)::INT AS previous_year,
       p AS total_population, g AS total_gdp, coalesce({_q.div('g', 'p')}, 0) AS gdp_per_capita
FROM l JOIN y ON l.country_code = y.country_code AND l.current_year = y.year
"""

MULTI_LEVEL_AGGREGATE_SQL = "\n".join(
    (" UNION ALL " if i else "") + f"""
SELECT '{'_'.join(('country_code', 'region', 'department', 'commune')[:d])}' AS level,
       {', '.join(f"{_q.key(k)} AS {k}" if j < d else f"NULL::VARCHAR AS {k}"
                  for j, k in enumerate(('country_code', 'region', 'department', 'commune')))},
       variable, coalesce(sum(value), 0) AS sum, avg(value) AS mean, count(value) AS count
FROM {_q.unpivot_all('commune_panel', ('total_population', 'gdp'))}
WHERE {' AND '.join(f"{_q.key(k)} IS NOT NULL"
                    for k in ('country_code', 'region', 'department', 'commune')[:d])}
GROUP BY ALL"""
    for i, d in enumerate(range(1, 5)))

TEMPORAL_TRENDS_SQL = f"""
WITH d AS (
  SELECT variable, year, count(value) AS count, avg(value) AS mean,
         quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, min(value) AS min,
         max(value) AS max
  FROM (UNPIVOT (SELECT * FROM commune_panel WHERE {_q.VALID_YEAR})
        ON {', '.join(_q.PANEL_MEASURES)} INTO NAME variable VALUE value)
  WHERE NOT isnan(value) GROUP BY ALL
)
SELECT *, 100 * (mean - lag(mean) OVER w) / nullif(lag(mean) OVER w, 0) AS pct_change,
       100 * (mean - first_value(mean) OVER w) / nullif(first_value(mean) OVER w, 0)
         AS pct_from_first
FROM d WINDOW w AS (PARTITION BY variable ORDER BY year)
"""

TREND_BAND_SQL = f"""
SELECT variable, year, avg(value) AS mean, avg(value) - stddev_samp(value) AS lower,
       avg(value) + stddev_samp(value) AS upper
FROM (UNPIVOT (SELECT * FROM commune_panel WHERE {_q.VALID_YEAR})
      ON total_population, population_0_14, population_65_plus INTO NAME variable VALUE value)
GROUP BY ALL
"""
