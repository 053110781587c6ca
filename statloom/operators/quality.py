"""Profiling, data-quality checks and anomaly findings.

All per-column statistics of a table come from one wide aggregate (plus one
shuffle for exact distinct rows and one for exact medians), so the number of
jobs does not grow with the number of columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions import sqltext as _q
from statloom.functions.columns import (col, double_columns, first_match, is_floating_type,
                                        is_numeric_type, is_temporal_type, nan_to_null,
                                        round_half_even, valid_year)
from statloom.functions.ranks import exact_quantiles
from statloom.functions.stats import iqr_fences, long_values, sample_std
from statloom.operators.cleaning import COPIES

# Share of null cells above which a column is reported as mostly empty.
HIGH_NULL_SHARE = 0.5
# Names that mark count-like and year-like columns.
COUNT_WORDS = ("population", "count", "nombre", "effectif")
YEAR_WORDS = ("year", "année")
ZSCORE_THRESHOLD = 3.0
ZSCORE_MIN_VALUES = 3
IQR_MULTIPLIER = 1.5
IQR_MIN_VALUES = 4
# Slack on the z-score comparison: the same value can come out a few ulps
# above the threshold in one summation order and below it in another.
ZSCORE_SLACK = 1e-9


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_key(df: DataFrame):
    """Columns to compare whole rows with: sorted entries for maps, and digests for
    long texts, so that landed bodies are never shuffled."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        elif isinstance(f.dataType, T.StringType):
            c = F.when(F.octet_length(c) > DIGEST_ABOVE, F.sha2(c, 256)).otherwise(c)
        out.append(c.alias(f.name))
    return out


# Texts of more bytes than a digest has are compared by their digests.
DIGEST_ABOVE = 64


def row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows (see ``_row_key``) with how many times each occurs, nulls equal to nulls.

    Statistics that need both per-row facts and the duplicate count are sums
    over this table weighted by the copies, so the input is scanned once and
    shuffled once; the map side of the grouping already merges repeats.
    """
    return df.select(*_row_key(df)).groupBy(*[col(c) for c in df.columns]).agg(
        F.count(F.lit(1)).alias(COPIES))


def _weighted(cond) -> Column:
    """Rows of the original table meeting ``cond``, summed over ``row_copies``."""
    return F.sum(F.when(cond, F.col(COPIES)).otherwise(F.lit(0))).cast("long")


def null_cells_expr(df: DataFrame):
    return reduce(lambda a, b: a + b,
                  [F.count_if(col(c).isNull()) for c in df.columns], F.lit(0).cast("long"))


def row_checks(df: DataFrame, year_col: str = "year", lo: int = 1900, hi: int = 2025) -> DataFrame:
    """One row for a table: its rows, distinct rows, nulls per column (``_n0``, ...) and implausible years.

    One pass over ``row_copies``, or over rows that ``counted_rows`` has counted, with
    every count weighted by copies. ``dataset_summary`` and ``quality_issues`` both
    start from this row; a job that needs both writes it and hands it to them.
    """
    cols = [c for c in df.columns if c != COPIES]
    checks = [F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("_rows"),
              F.count(F.lit(1)).alias("distinct_rows")]
    checks += [_weighted(col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    if year_col in cols:
        y = col(year_col)
        checks.append(_weighted(y.isNotNull() & ~y.between(lo, hi)).alias("_bad_year"))
    return (df if COPIES in df.columns else row_copies(df)).agg(*checks)


def dataset_summary(tables: Mapping[str, DataFrame], checks: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Per non-empty table: rows, columns, nulls, type counts and duplicate rows.

    ``checks`` holds the tables' ``row_checks`` where they are known already.
    """
    frames = []
    for name, df in tables.items():
        ncols = len(df.columns)
        numeric = sum(1 for f in df.schema.fields if is_numeric_type(f.dataType))
        dates = sum(1 for f in df.schema.fields if is_temporal_type(f.dataType))
        stats = (checks[name] if checks else row_checks(df)).select(
            F.col("_rows").alias("rows"), "distinct_rows",
            reduce(lambda a, b: a + b, [F.col(f"_n{i}") for i in range(ncols)], F.lit(0)).alias("_nulls"))
        frames.append(stats.where(F.col("rows") > 0).select(
            F.lit(name).alias("dataset"), "rows", F.lit(ncols).alias("columns"),
            (F.col("_nulls") > 0).alias("has_nulls"),
            (F.lit(100.0) * F.col("_nulls") / (F.col("rows") * F.lit(ncols))).alias("null_pct"),
            F.lit(numeric).alias("numeric_columns"), F.lit(dates).alias("date_columns"),
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))
    return _union(frames)


def completeness_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, null cells and percent of cells filled."""
    frames = []
    for name, df in tables.items():
        ncols = len(df.columns)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"),
                             null_cells_expr(df).alias("null_cells")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(ncols).alias("columns"), "null_cells",
            F.when(F.col("rows") > 0, F.lit(100.0) * (F.lit(1.0) - F.col("null_cells")
                                                      / (F.col("rows") * F.lit(ncols))))
            .alias("completeness")))
    return _union(frames)


def quality_issues(tables: Mapping[str, DataFrame], year_col: str = "year",
                   lo: int = 1900, hi: int = 2025, checks: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Duplicate rows, mostly empty columns and implausible years, one row each.

    ``checks`` holds the tables' ``row_checks`` where they are known already.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        stats = checks[name] if checks else row_checks(df, year_col, lo, hi)
        issues = [F.struct(F.lit("duplicate_rows").alias("issue"),
                           F.lit(None).cast("string").alias("column"),
                           (F.col("_rows") - F.col("distinct_rows")).alias("count"))]
        issues += [F.struct(F.lit("high_nulls").alias("issue"), F.lit(c).alias("column"),
                            F.when(F.col(f"_n{i}") > F.lit(HIGH_NULL_SHARE) * F.col("_rows"),
                                   F.col(f"_n{i}")).alias("count"))
                   for i, c in enumerate(cols)]
        if year_col in cols:
            issues.append(F.struct(F.lit("year_out_of_range").alias("issue"),
                                   F.lit(year_col).alias("column"),
                                   F.col("_bad_year").alias("count")))
        frames.append(stats.select(F.lit(name).alias("dataset"), F.inline(F.array(*issues))))
    return _union(frames).where(F.col("count") > 0)


def _numeric_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType, with_boolean=True)]


def _profile(name: str, df: DataFrame, approx: bool = False, with_std: bool = False,
             mean_places: int = 2) -> DataFrame:
    """Per-column profile of one table as rows (dataset, column, ...), without
    the exact distinct counts and medians, which ``_profiles`` adds."""
    fields = df.schema.fields
    numeric = _numeric_names(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs.append(F.count(c).alias(f"c{i}_nn"))
        if approx:
            aggs.append(F.approx_count_distinct(c, 0.02).alias(f"c{i}_d"))
        if f.name in numeric:
            v = nan_to_null(c.cast("double")) if is_floating_type(f.dataType) else c.cast("double")
            aggs += [F.min(v).alias(f"c{i}_min"), F.max(v).alias(f"c{i}_max"),
                     F.avg(v).alias(f"c{i}_mean")]
            if with_std:
                aggs.append(sample_std(v).alias(f"c{i}_std"))
            if approx:
                aggs.append(F.percentile_approx(v, 0.5, 10000).cast("double")
                            .alias(f"c{i}_med"))
    wide = df.agg(*aggs)
    none = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(fields):
        isnum = f.name in numeric
        parts = [F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}_nn").alias("non_null"),
                 (F.col("_rows") - F.col(f"c{i}_nn")).alias("nulls"),
                 (F.col(f"c{i}_d") if approx else F.lit(None)).cast("long").alias("distinct"),
                 (F.col(f"c{i}_min") if isnum else none).alias("min"),
                 (F.col(f"c{i}_max") if isnum else none).alias("max"),
                 (round_half_even(F.col(f"c{i}_mean"), mean_places) if isnum else none)
                 .alias("mean")]
        if with_std:
            parts.append((round_half_even(F.col(f"c{i}_std"), mean_places) if isnum else none)
                         .alias("std"))
        parts.append((F.col(f"c{i}_med") if approx and isnum else none).alias("median"))
        rows.append(F.struct(*parts))
    prof = wide.select(F.col("_rows"), F.inline(F.array(*rows)))
    prof = prof.withColumn("null_pct", F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("nulls")
                                              / F.col("_rows")))
    return prof.select(F.lit(name).alias("dataset"), "column", "data_type", "non_null", "nulls",
                       "null_pct", "distinct", "min", "max", "mean",
                       *(["std"] if with_std else []), "median")


def _distinct_counts(name: str, df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values of every column with one.

    Each cell becomes a short row of its own with one field per type, so a value is
    compared and shuffled without the other columns or their statistics.
    """
    keys = df.select(*_row_key(df))
    types = list(dict.fromkeys(f.dataType for f in keys.schema.fields))
    values = [f"v{j}" for j in range(len(types))]
    cells = keys.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), *[
            (col(f.name) if f.dataType == t else F.lit(None).cast(t)).alias(v) for v, t in zip(values, types)])
        for i, f in enumerate(keys.schema.fields)])))
    present = reduce(lambda a, b: a | b, [F.col(v).isNotNull() for v in values])
    counts = cells.where(present).distinct().groupBy("position").agg(F.count(F.lit(1)).alias("_distinct"))
    names = F.array(*[F.lit(c) for c in df.columns])
    return counts.select(F.lit(name).alias("dataset"), F.get(names, F.col("position")).alias("column"), "_distinct")


def _exact_medians(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Exact median of every numeric column of every table, in one plan.

    The numeric columns of all tables are stacked into one long table keyed by
    (dataset, column), so the size check and the quantile step run once
    however many tables are profiled. None when no table has a number column.
    """
    parts = []
    for name, df in tables.items():
        numeric = _numeric_names(df)
        if numeric:
            vals = df.select(*[(nan_to_null(col(n).cast("double"))).alias(n) for n in numeric])
            parts.append(long_values(vals, [], numeric, variable="column")
                         .select(F.lit(name).alias("dataset"), "column", "value"))
    if not parts:
        return None
    return exact_quantiles(_union(parts), ["dataset", "column"], "value", [0.5],
                           ["_median"]).drop("n")


def _profiles(tables: Mapping[str, DataFrame], approx: bool = False, with_std: bool = False,
              mean_places: int = 2) -> DataFrame:
    prof = _union([_profile(n, df, approx, with_std, mean_places) for n, df in tables.items()])
    if approx:
        return prof
    cols = prof.columns
    prof = (prof.join(_union([_distinct_counts(n, df) for n, df in tables.items()]), ["dataset", "column"], "left")
            .withColumn("distinct", F.coalesce("_distinct", F.lit(0).cast("long"))).select(*cols))
    med = _exact_medians(tables)
    if med is None:
        return prof
    return (prof.join(med, ["dataset", "column"], "left")
            .withColumn("median", F.col("_median")).select(*cols))


def data_dictionary(tables: Mapping[str, DataFrame], approx: bool = False) -> DataFrame:
    """Per table and column: type, null counts, distinct count and, for numbers,
    min, max, mean (2 places) and median. ``approx`` trades exact distinct
    counts and medians for bounded-memory sketches."""
    return _profiles(tables, approx=approx)


def column_profile(df: DataFrame, name: str = "table") -> DataFrame:
    """``data_dictionary`` for one table with sample std, mean and std at 3
    places, and the number of columns sharing each type."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
    type_count = None
    for t, n in counts.items():
        cond = F.col("data_type") == t
        type_count = F.when(cond, F.lit(n)) if type_count is None else type_count.when(cond, F.lit(n))
    prof = _profiles({name: df}, with_std=True, mean_places=3)
    return prof.drop("dataset").withColumn("type_count", type_count)


def zscore_anomalies(df: DataFrame, measures: Sequence[str] | None = None,
                     threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Values more than ``threshold`` population deviations from the mean."""
    ms = list(measures) if measures else double_columns(df)
    clean = df.select(*[nan_to_null(col(m).cast("double")).alias(m) for m in ms])
    stats = clean.agg(F.count(F.lit(1)).alias("_rows"), *[a for i, m in enumerate(ms) for a in (
        F.count(m).alias(f"n{i}"), F.avg(m).alias(f"mu{i}"), F.stddev_pop(m).alias(f"sd{i}"),
        (F.min(m) == F.max(m)).alias(f"k{i}"))])
    joined = clean.join(F.broadcast(stats), how="inner", on=F.lit(True))
    hits = joined.agg(*[F.count_if(
        ~F.col(f"k{i}") & (F.col(f"n{i}") >= ZSCORE_MIN_VALUES)
        & (F.abs((F.col(m) - F.col(f"mu{i}")) / F.col(f"sd{i}")) > threshold + ZSCORE_SLACK)
    ).alias(f"h{i}") for i, m in enumerate(ms)])
    both = stats.join(hits, how="inner", on=F.lit(True))
    rows = F.array(*[F.struct(
        F.lit(m).alias("variable"), F.col(f"h{i}").alias("count"),
        round_half_even(F.lit(100.0) * F.col(f"h{i}") / F.col("_rows"), 2).alias("percentage"),
        F.col(f"mu{i}").alias("mean"), F.col(f"sd{i}").alias("std")) for i, m in enumerate(ms)])
    return both.select(F.inline(rows)).where(F.col("count") > 0)


def iqr_anomalies(df: DataFrame, measures: Sequence[str] | None = None,
                  multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Values strictly outside the interquartile fences, per measure."""
    ms = list(measures) if measures else double_columns(df)
    longv = long_values(df, [], ms)
    fences = iqr_fences(longv, ["variable"], multiplier=multiplier, min_count=IQR_MIN_VALUES)
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    outside = (F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))
    # One row per measure column, so the values stay where they are.
    counts = (longv.join(F.broadcast(fences.select("variable", "lower_bound", "upper_bound")), "variable")
              .groupBy("variable").agg(F.count_if(outside).alias("count")))
    return (fences.join(counts, "variable").join(F.broadcast(rows), how="inner", on=F.lit(True))
            .where(F.col("count") > 0)
            .select("variable", "count",
                    round_half_even(F.lit(100.0) * F.col("count") / F.col("_rows"), 2)
                    .alias("percentage"), "q1", "q3", "lower_bound", "upper_bound"))


def outlier_rows(df: DataFrame, keep: Sequence[str], measures: Sequence[str] | None = None,
                 multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Every cell strictly outside its measure's interquartile fences, with the columns ``keep`` of its row.

    One row per cell, so a row with several outlying cells comes up several
    times. All fences travel as a single row, so no table row is shuffled.
    """
    ms = list(measures) if measures else double_columns(df)
    fences = (iqr_fences(long_values(df, [], ms), ["variable"], multiplier=multiplier, min_count=IQR_MIN_VALUES)
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "variable", F.struct("lower_bound", "upper_bound")))).alias("_fences")))
    cells = F.array(*[F.struct(F.lit(m).alias("variable"), nan_to_null(col(m).cast("double")).alias("value"),
                               F.col("_fences")[m]["lower_bound"].alias("lower_bound"),
                               F.col("_fences")[m]["upper_bound"].alias("upper_bound")) for m in ms])
    return (df.join(F.broadcast(fences), how="inner", on=F.lit(True))
            .select(*[col(c) for c in keep], F.inline(cells))
            .where("value < lower_bound OR value > upper_bound"))


def inconsistencies(df: DataFrame, dataset: str, lo: int = 1900, hi: int = 2025) -> DataFrame:
    """Negative counts in count-like columns and impossible years in year-like ones."""
    checks = []
    for f in df.schema.fields:
        if not is_numeric_type(f.dataType):
            continue
        low = f.name.lower()
        c = col(f.name)
        if any(w in low for w in COUNT_WORDS):
            checks.append(F.struct(F.lit(f.name).alias("variable"),
                                   F.lit("negative_values").alias("issue"),
                                   F.count_if(c < 0).alias("count")))
        if any(w in low for w in YEAR_WORDS):
            checks.append(F.struct(F.lit(f.name).alias("variable"),
                                   F.lit("invalid_years").alias("issue"),
                                   F.count_if(c.isNotNull() & ~valid_year(c, lo, hi))
                                   .alias("count")))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "dataset string, variable string, issue string, count bigint")
    return (df.agg(F.array(*checks).alias("_c"))
            .select(F.lit(dataset).alias("dataset"), F.inline("_c"))
            .where(F.col("count") > 0))


def anomaly_report(df: DataFrame, dataset: str, started: dt.datetime,
                   measures: Sequence[str] | None = None) -> DataFrame:
    """All z-score and interquartile findings as one report table."""
    ts = F.lit(started).cast("timestamp_ntz")
    z = zscore_anomalies(df, measures).select(
        F.lit(dataset).alias("dataset"), "variable", F.lit("zscore").alias("anomaly_type"),
        "count", "percentage",
        F.format_string("threshold=%s; mean=%s; std=%s", F.lit(ZSCORE_THRESHOLD),
                        F.col("mean"), F.col("std")).alias("details"), ts.alias("timestamp"))
    q = iqr_anomalies(df, measures).select(
        F.lit(dataset).alias("dataset"), "variable", F.lit("iqr").alias("anomaly_type"),
        "count", "percentage",
        F.format_string("multiplier=%s; q1=%s; q3=%s; lower=%s; upper=%s",
                        F.lit(IQR_MULTIPLIER), F.col("q1"), F.col("q3"),
                        F.col("lower_bound"), F.col("upper_bound")).alias("details"),
        ts.alias("timestamp"))
    return z.unionByName(q)


# Fixed audit rows describing the derived indicators and aggregations.
METHOD_NOTES = [
    ("derived_indicators", "demographic",
     "population growth rate, youth and elderly ratios, population density"),
    ("derived_indicators", "economic", "GDP per capita, GDP growth rate, GDP index base 2015"),
    ("derived_indicators", "education", "net enrolment rate, student-teacher ratio"),
    ("aggregation", "temporal", "mean of each measure per year"),
    ("aggregation", "spatial", "sum of each measure per region"),
]


def methodology_log(report: DataFrame, started: dt.datetime) -> DataFrame:
    """One audit row per anomaly finding with its rule, plus the fixed notes."""
    ts = F.lit(started).cast("timestamp_ntz")
    rule = F.when(F.col("anomaly_type") == "zscore",
                  F.format_string("|z| > %s with the population standard deviation",
                                  F.lit(ZSCORE_THRESHOLD))) \
        .otherwise(F.format_string("outside Q1 - %s IQR and Q3 + %s IQR",
                                   F.lit(IQR_MULTIPLIER), F.lit(IQR_MULTIPLIER)))
    findings = report.select(
        F.lit("anomaly_detection").alias("step"), F.col("anomaly_type").alias("method"),
        F.format_string("%s.%s: %s values flagged (%s%%); rule %s", F.col("dataset"),
                        F.col("variable"), F.col("count"), F.col("percentage"), rule)
        .alias("description"), ts.alias("timestamp"))
    notes = report.sparkSession.createDataFrame(METHOD_NOTES, "step string, method string, "
                                                "description string")
    return findings.unionByName(notes.withColumn("timestamp", ts))


def run_metrics(log: DataFrame, by: str = "operation") -> DataFrame:
    """Per operation and overall: runs, successes, failures, durations, items
    and throughput. A run without an end, or ending before its start, has no
    duration. The overall row has a null operation."""
    start_us = F.unix_micros(col("start").cast("timestamp"))
    end_us = F.unix_micros(col("end").cast("timestamp"))
    dur = F.when(end_us >= start_us, (end_us - start_us) / 1e6)
    rolled = log.select(col(by).alias(by), col("success"), dur.alias("_d"),
                        col("items")).rollup(by).agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        F.sum("_d").alias("total_seconds"), F.avg("_d").alias("mean_seconds"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"))
    return metrics_output(rolled, by)


def metrics_output(agg: DataFrame, by: str = "operation") -> DataFrame:
    thr = F.when(F.col("total_seconds") > 0, F.col("items") / F.col("total_seconds")) \
        .otherwise(F.lit(0.0))
    return agg.select(by, "runs", "successes", "failures", "total_seconds", "mean_seconds",
                      "items", thr.alias("throughput"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the checks above return, used by tests.

ZSCORE_ANOMALIES_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{m}' AS variable,
         count(CASE WHEN k AND abs(({m} - mu) / sd) > 3 + 1e-9 THEN 1 END) AS count,
         round_even(100.0 * count(CASE WHEN k AND abs(({m} - mu) / sd) > 3 + 1e-9 THEN 1 END)
                    / count(*) * 100, 0) / 100 AS percentage,
         any_value(mu) AS mean, any_value(sd) AS std
  FROM (SELECT CASE WHEN NOT isnan({m}) THEN {m} END AS {m} FROM commune_panel),
       (SELECT avg({m}) AS mu, stddev_pop({m}) AS sd,
               count({m}) >= 3 AND min({m}) < max({m}) AS k
        FROM (SELECT CASE WHEN NOT isnan({m}) THEN {m} END AS {m} FROM commune_panel)))
WHERE count > 0""" for m in _q.PANEL_MEASURES)

IQR_ANOMALIES_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{m}' AS variable,
         count(CASE WHEN {m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1) THEN 1 END)
           AS count,
         round_even(100.0 * count(CASE WHEN {m} < q1 - 1.5 * (q3 - q1)
                                        OR {m} > q3 + 1.5 * (q3 - q1) THEN 1 END)
                    / (SELECT count(*) FROM commune_panel) * 100, 0) / 100 AS percentage,
         any_value(q1) AS q1, any_value(q3) AS q3,
         any_value(q1 - 1.5 * (q3 - q1)) AS lower_bound, any_value(q3 + 1.5 * (q3 - q1)) AS upper_bound
  FROM (SELECT {m} FROM commune_panel WHERE {m} IS NOT NULL AND NOT isnan({m})),
       (SELECT quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.75) AS q3, count({m}) AS n
        FROM commune_panel WHERE NOT isnan({m}))
  WHERE n >= 4)
WHERE count > 0""" for m in _q.PANEL_MEASURES)

OUTLIER_ROWS_SQL = f"""
WITH cells AS (SELECT * FROM {_q.unpivot("commune_panel")} WHERE NOT isnan(value)),
fences AS (SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
           FROM cells GROUP BY variable HAVING count(*) >= 4)
SELECT country_code, year, region, department, commune, commune_code, variable, value,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM cells JOIN fences USING (variable)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

RUN_METRICS_SQL = """
WITH r AS (
  SELECT operation, success, items,
         CASE WHEN "end" >= start THEN epoch_us("end") / 1e6 - epoch_us(start) / 1e6 END AS d
  FROM run_log
)
SELECT operation, count(*) AS runs, count(CASE WHEN success THEN 1 END) AS successes,
       count(CASE WHEN NOT success THEN 1 END) AS failures, sum(d) AS total_seconds,
       avg(d) AS mean_seconds, coalesce(sum(items), 0)::BIGINT AS items,
       CASE WHEN sum(d) > 0 THEN coalesce(sum(items), 0) / sum(d) ELSE 0 END AS throughput
FROM r GROUP BY ROLLUP (operation)
"""
