"""Correlation matrices in long form, one row per unordered pair of measures.

Pearson uses co-moments (``regr_sxy``, ``regr_sxx``, ``regr_syy``) over each
pair's complete rows, all pairs in one aggregate. Spearman ranks each measure
once for all its pairs with the distributed exact ranks of
``statloom.functions.ranks``, so no measure is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions import sqltext as _q
from statloom.functions.columns import col, double_columns, nan_to_null
from statloom.functions.ranks import value_ranks
from statloom.functions.stats import pair_correlation, pair_moments
from statloom.session import new_run_dir
from statloom.sources.tables import rewritten

# Default threshold and the level from which a correlation counts as strong.
STRONG_THRESHOLD = 0.7
STRONG_LEVEL = 0.8


def measure_pairs(measures: Sequence[str]) -> list[tuple[str, str]]:
    ms = list(measures)
    return [(ms[i], ms[j]) for i in range(len(ms)) for j in range(i + 1, len(ms))]


def _pair_rows(df: DataFrame, measures: Sequence[str]) -> tuple[DataFrame, list]:
    """One row per input row and pair whose two values are both present:
    ``(pair, x, y)``, with NaN counted as missing."""
    pairs = measure_pairs(measures)
    clean = df.select(*[nan_to_null(col(m).cast("double")).alias(m) for m in measures])
    per_pair = clean.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
        for k, (a, b) in enumerate(pairs)]))).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return per_pair, pairs


def _with_pair_names(df: DataFrame, got: DataFrame, pairs) -> DataFrame:
    """All pairs in column order, a pair without complete rows having n = 0."""
    names = df.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)],
        "pair int, variable_1 string, variable_2 string")
    return (names.join(got, "pair", "left")
            .select("variable_1", "variable_2", "correlation",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def pearson_matrix(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Pearson coefficient and pair count for every pair, in column order.

    Rows are expanded to one row per pair and aggregated by pair: the partial
    aggregate leaves one row per pair and task, so only those are shuffled,
    and the plan stays a small, fully code-generated aggregate however many
    measures there are.
    """
    ms = list(measures) if measures else double_columns(df)
    per_pair, pairs = _pair_rows(df, ms)
    got = per_pair.groupBy("pair").agg(*pair_moments(F.col("x"), F.col("y"), "p_")).select(
        "pair", pair_correlation("p_").alias("correlation"), F.col("p_n").alias("n"))
    return _with_pair_names(df, got, pairs)


def spearman_matrix(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Pearson over average ranks, ranked within each pair's complete rows.

    For each value of a measure, the rows that also have a value of another measure
    are counted, for all other measures at once. Their running sums are the ranks
    within every pair, and each row then gets back the ranks of its values.
    """
    ms = list(measures) if measures else double_columns(df)
    pairs, has = measure_pairs(ms), [f"has{i}" for i in range(len(ms))]
    rows = df.select(F.monotonically_increasing_id().alias("row"), *[
        nan_to_null(col(m).cast("double")).alias(f"v{i}") for i, m in enumerate(ms)])
    # The row numbers are written, so that every later step sees the same ones.
    rows = rewritten(rows, new_run_dir(df.sparkSession, "numbered-rows"))
    cells = rows.select("row", *[F.col(f"v{i}").isNotNull().cast("int").alias(h) for i, h in enumerate(has)],
                        F.inline(F.array(*[F.struct(F.lit(i).alias("measure"), F.col(f"v{i}").alias("value"))
                                           for i in range(len(ms))]))).where("value IS NOT NULL")
    # Twice the average rank is a whole number, which takes less room.
    ranks = value_ranks(cells, ["measure"], "value", weights=has).select(
        "measure", "value", F.array(*[2 * F.col(f"below_{h}") + F.col(h) + 1 for h in has]).alias("ranks"))
    # Both sides grow with the rows, so neither may be sent to every task.
    placed = (cells.select("row", "measure", "value").join(ranks.hint("merge"), ["measure", "value"])
              .repartition("row").groupBy("row")
              .agg(*[F.max(F.when(F.col("measure") == i, F.col("ranks"))).alias(f"r{i}") for i in range(len(ms))]))
    at = {m: i for i, m in enumerate(ms)}
    ranked = placed.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("pair"), (F.col(f"r{at[a]}")[at[b]] / 2.0).alias("rx"),
                 (F.col(f"r{at[b]}")[at[a]] / 2.0).alias("ry")) for k, (a, b) in enumerate(pairs)]))).where(
        F.col("rx").isNotNull() & F.col("ry").isNotNull())
    got = ranked.groupBy("pair").agg(*pair_moments(F.col("rx"), F.col("ry"), "s_")).select(
        "pair", pair_correlation("s_").alias("correlation"), F.col("s_n").alias("n"))
    return _with_pair_names(df, got, pairs)


def cross_dataset_correlation(long_obs: DataFrame, panel: DataFrame,
                              obs_keys: Sequence[str] = ("area_code", "year"),
                              panel_keys: Sequence[str] = ("commune_code", "year"),
                              code: str = "indicator_code", value: str = "value",
                              measures: Sequence[str] | None = None) -> DataFrame:
    """Correlate long indicator values with panel measures of the same key.

    An inner equi-join on the keys (null keys never match; repeats multiply),
    then per indicator and measure the Pearson coefficient over pairs where
    both values are present.
    """
    ms = list(measures) if measures else double_columns(panel, exclude=panel_keys)
    left = long_obs.select(*[col(k).alias(f"_k{i}") for i, k in enumerate(obs_keys)],
                           col(code).alias("_code"),
                           nan_to_null(col(value).cast("double")).alias("_v"))
    right = panel.select(*[col(k).alias(f"_k{i}") for i, k in enumerate(panel_keys)],
                         *[nan_to_null(col(m).cast("double")).alias(f"_m{j}")
                           for j, m in enumerate(ms)])
    keys = [f"_k{i}" for i in range(len(obs_keys))]
    joined = left.join(right, keys, "inner")
    aggs = []
    for j in range(len(ms)):
        aggs += pair_moments(F.col("_v"), F.col(f"_m{j}"), f"c{j}_")
    moments = joined.groupBy("_code").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"),
                              pair_correlation(f"c{j}_").alias("correlation"),
                              F.col(f"c{j}_n").alias("n")) for j, m in enumerate(ms)])
    return moments.select(F.col("_code").alias(code), F.inline(rows))


def strong_correlations(matrix: DataFrame, threshold: float | None = None) -> DataFrame:
    """Pairs with |r| >= threshold (0.7 unless given; 0 keeps all), labelled
    strong from 0.8, rounded to 3 places after the test, ranked by |r|."""
    t = STRONG_THRESHOLD if threshold is None else threshold
    r = F.col("correlation")
    kept = matrix.where(r.isNotNull() & (F.abs(r) >= F.lit(t)))
    # The pair list has k(k-1)/2 rows for k measures, so one ordered window is fine.
    w = F.row_number().over(Window.orderBy(F.desc(F.abs(r)), "variable_1", "variable_2"))
    return kept.select(
        w.alias("rank"), "variable_1", "variable_2",
        (F.rint(r * 1000.0) / 1000.0).alias("correlation"),
        F.when(F.abs(r) >= STRONG_LEVEL, "strong").otherwise("moderate").alias("strength"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the matrices above return, used by tests.

def _pair_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y})"
    return f"""
SELECT '{x}' AS variable_1, '{y}' AS variable_2,
       CASE WHEN count(*) >= 2 AND min({x}) < max({x}) AND min({y}) < max({y})
            THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END
         AS correlation,
       count(*) AS n
FROM commune_panel WHERE {both}"""


PEARSON_MATRIX_SQL = " UNION ALL ".join(_pair_sql(a, b) for a, b in measure_pairs(_q.PANEL_MEASURES))


def _spearman_pair_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y})"
    return f"""
SELECT '{x}' AS variable_1, '{y}' AS variable_2,
       CASE WHEN count(*) >= 2 AND min(rx) < max(rx) AND min(ry) < max(ry)
            THEN regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)) END AS correlation,
       count(*) AS n
FROM (SELECT (rank() OVER (ORDER BY {x}) + count(*) OVER (PARTITION BY {x}) / 2.0 - 0.5) AS rx,
             (rank() OVER (ORDER BY {y}) + count(*) OVER (PARTITION BY {y}) / 2.0 - 0.5) AS ry
      FROM commune_panel WHERE {both})"""


SPEARMAN_MATRIX_SQL = " UNION ALL ".join(_spearman_pair_sql(a, b)
                                         for a, b in measure_pairs(_q.PANEL_MEASURES))

CROSS_DATASET_CORRELATION_SQL = " UNION ALL ".join(f"""
SELECT indicator_code, '{m}' AS measure,
       CASE WHEN count(CASE WHEN v IS NOT NULL AND {m} IS NOT NULL THEN 1 END) >= 2
             AND min(CASE WHEN {m} IS NOT NULL THEN v END) < max(CASE WHEN {m} IS NOT NULL THEN v END)
             AND min(CASE WHEN v IS NOT NULL THEN {m} END) < max(CASE WHEN v IS NOT NULL THEN {m} END)
            THEN regr_sxy({m}, v) / sqrt(regr_sxx({m}, v) * regr_syy({m}, v)) END AS correlation,
       count(CASE WHEN v IS NOT NULL AND {m} IS NOT NULL THEN 1 END) AS n
FROM (SELECT o.indicator_code, CASE WHEN NOT isnan(o.value) THEN o.value END AS v, p.*
      FROM observations o JOIN commune_panel p ON o.area_code = p.commune_code AND o.year = p.year)
GROUP BY indicator_code""" for m in _q.PANEL_MEASURES)
