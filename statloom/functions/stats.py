"""Shared statistics plans: wide aggregates stacked to long rows, quartile
fences, and the Pearson formula that stays null for constant inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import col, nan_to_null
from statloom.functions.ranks import exact_quantiles


def stacked(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
            stats: dict[str, Callable[[Column], Column]],
            variable: str = "variable") -> DataFrame:
    """Aggregate every measure with every statistic in one pass, then stack.

    ``stats`` maps an output column to a function of the measure's column.
    The aggregate is a single wide ``agg`` (one partial and one final step for
    all measures), and the result is turned into one row per key and measure
    with ``inline``, so the input is scanned and shuffled once however many
    measures there are.
    """
    aggs = []
    for i, m in enumerate(measures):
        for name, fn in stats.items():
            aggs.append(fn(col(m)).alias(f"m{i}__{name}"))
    grouped = df.groupBy(*[col(k) for k in keys]).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(m).alias(variable),
                 *[F.col(f"m{i}__{name}").alias(name) for name in stats])
        for i, m in enumerate(measures)])
    return grouped.select(*[col(k) for k in keys], F.inline(rows))


def long_values(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                variable: str = "variable", value: str = "value",
                drop_null: bool = True) -> DataFrame:
    """One row per key and measure holding the measure's value as a double.

    NaN becomes null; null values are dropped unless ``drop_null`` is false.
    """
    out = df.select(*[col(k) for k in keys], *[nan_to_null(col(m).cast("double")).alias(m)
                                               for m in measures])
    out = out.unpivot(list(keys), list(measures), variable, value)
    return out.where(F.col(value).isNotNull()) if drop_null else out


def sample_std(c) -> Column:
    """Sample standard deviation (n - 1) of an aggregate group; null under two
    values and exactly 0 when every value is equal.

    Partial moments merged from several tasks leave residues near 1e-14 for a
    constant group, and the merge order decides them; testing min = max makes
    the zero exact however the rows are partitioned, so ratios over the std
    (such as a coefficient of variation) stay null for constant groups.
    """
    return F.when(F.min(c) == F.max(c), F.when(F.count(c) >= 2, F.lit(0.0))) \
        .otherwise(F.stddev_samp(c))


def pearson(sxy: Column, sxx: Column, syy: Column, n: Column, x_const: Column,
            y_const: Column) -> Column:
    """Pearson coefficient from co-moments; null for n < 2 or a constant side.

    A constant side is detected by min = max rather than by a zero variance,
    since sums of floating values in different orders leave tiny residues.
    """
    return F.when((n >= 2) & ~x_const & ~y_const,
                  sxy / F.sqrt(sxx * syy))


def pair_moments(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregates over rows where both x and y are non-null."""
    both = x.isNotNull() & y.isNotNull()
    return [
        F.count(F.when(both, F.lit(1))).alias(f"{prefix}n"),
        F.regr_sxy(y, x).alias(f"{prefix}sxy"),
        F.regr_sxx(y, x).alias(f"{prefix}sxx"),
        F.regr_syy(y, x).alias(f"{prefix}syy"),
        (F.min(F.when(both, x)) == F.max(F.when(both, x))).alias(f"{prefix}xc"),
        (F.min(F.when(both, y)) == F.max(F.when(both, y))).alias(f"{prefix}yc"),
    ]


def pair_correlation(prefix: str) -> Column:
    return pearson(F.col(f"{prefix}sxy"), F.col(f"{prefix}sxx"), F.col(f"{prefix}syy"),
                   F.col(f"{prefix}n"), F.col(f"{prefix}xc"), F.col(f"{prefix}yc"))


def iqr_fences(long_df: DataFrame, keys: Sequence[str], value: str = "value",
               multiplier: float = 1.5, min_count: int = 0) -> DataFrame:
    """Exact Q1 and Q3 (linear interpolation) and the fences, per key.

    Keys with fewer than ``min_count`` non-null values give no row.
    """
    q = exact_quantiles(long_df, keys, value, [0.25, 0.75], ["q1", "q3"])
    if min_count:
        q = q.where(F.col("n") >= min_count)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_bound": F.col("q1") - F.lit(multiplier) * iqr,
                          "upper_bound": F.col("q3") + F.lit(multiplier) * iqr})
