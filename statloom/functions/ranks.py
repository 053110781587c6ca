"""Exact order statistics that stay distributed when one group is huge.

``F.percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer, and a window ``partitionBy(group).orderBy(value)`` sorts a
whole group in one task. Both fail when a single key holds a large share of
the data. Ranks here instead

1. draw ``splits`` approximate boundaries per group with ``percentile_approx``
   (a bounded-size sketch, merged map-side),
2. cut every group into value ranges by those boundaries, so a hot group is
   spread over many tasks,
3. collapse repeated values to ``(value, copies)`` before any shuffle, and
4. number the distinct values inside each range with a window keyed by
   ``(group, range)``, adding the range's offset from a small per-range table.

The result is exact: a boundary only decides which task a value goes to, never
its rank. Quantiles need no ranks but those around the wanted positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import new_run_dir
from statloom.sources.tables import rewritten

DEFAULT_SPLITS = 64
# Share of a group's rows on either side of a quantile that are looked at one by one.
MARGIN = 0.002
# Constant group used when a statistic runs over the whole table.
ALL = "__all_rows"


def _keys(group_cols: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in group_cols]


def _values(df: DataFrame, g: Sequence[str], value_col: str, more: Sequence[str] = ()) -> DataFrame:
    return (df.select(*_keys(g), F.col(value_col).cast("double").alias("value"), *more)
              .where(F.col("value").isNotNull() & ~F.isnan("value")))


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                splits: int = DEFAULT_SPLITS, weights: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct non-null value.

    Columns: the group columns, ``value``, ``copies`` (rows holding the value),
    ``below`` (rows of the group with a smaller value), ``n`` (non-null rows of
    the group) and ``range_id``. NaN counts as missing. Each column in ``weights``
    holds whole numbers; it is summed over the rows with the value, and over those
    with smaller ones as ``below_<name>``.

    The small table of boundaries is written, so that Spark knows its size when it
    joins and never sends the values themselves to every task.
    """
    g = list(group_cols)
    if not g:
        df, g = df.withColumn(ALL, F.lit(0)), [ALL]
    vals = _values(df, g, value_col, weights)
    probs = [i / splits for i in range(1, splits)]
    bounds = rewritten(vals.groupBy(*g).agg(F.percentile_approx("value", probs, 10 * splits).alias("bounds")),
        new_run_dir(df.sparkSession, "rank-boundaries"))
    # Two steps read the counts. They share one shuffle as long as they need the same columns and
    # checks: so the range number is known not to be null, and the group's size comes from the ranges.
    range_id = F.coalesce(F.size(F.filter("bounds", lambda b: b < F.col("value"))), F.lit(0))
    counted = (vals.join(bounds, g, "inner").withColumn("range_id", range_id)
               .groupBy(*g, "range_id", "value")
               .agg(F.count(F.lit(1)).alias("copies"), *[F.sum(w).alias(w) for w in weights]))
    below = {"copies": "below"} | {w: f"below_{w}" for w in weights}
    per_range = counted.groupBy(*g, "range_id").agg(*[F.sum(c).alias(f"_{c}") for c in below])
    w_off = Window.partitionBy(*g).orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.select(*_keys(g), "range_id", F.sum("_copies").over(Window.partitionBy(*g)).alias("n"), *[
        F.coalesce(F.sum(f"_{c}").over(w_off), F.lit(0)).alias(f"_{c}") for c in below])
    w_in = Window.partitionBy(*g, "range_id").orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    # The offsets come after the numbering, whose shuffle would carry them along.
    ranked = counted.withColumns({name: F.coalesce(F.sum(c).over(w_in), F.lit(0)) for c, name in below.items()})
    return (ranked.join(offsets, g + ["range_id"], "inner")
            .withColumns({name: F.col(name) + F.col(f"_{c}") for c, name in below.items()})
            .drop(*[f"_{c}" for c in below]))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    margin: float = MARGIN) -> DataFrame:
    """Quantiles by linear interpolation between order statistics.

    Same definition as NumPy's default and SQL ``percentile``/``quantile_cont``:
    position ``p * (n - 1)`` in the sorted non-null values. One row per group
    with a non-null value; columns are the group columns, ``n`` and one column
    per probability (named by ``names``, default ``q<index>``).

    Nothing is ranked but the values around each wanted position: a sketch
    brackets the position by ``margin`` of the group's rows on either side, rows
    below the bracket are only counted, and rows above it are dropped. The small
    table of brackets is written, so that Spark knows its size when it joins.
    """
    g = list(group_cols)
    drop_all = not g
    if drop_all:
        df, g = df.withColumn(ALL, F.lit(0)), [ALL]
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    vals = _values(df, g, value_col)
    edges = [min(1.0, max(0.0, p + side * margin)) for p in probs for side in (-1, 1)]
    sketch = vals.groupBy(*g).agg(F.count("value").alias("n"),
                                  F.percentile_approx("value", edges, int(3 / margin)).alias("edges"))
    # A margin of fewer than three rows could miss a position's neighbour: small groups keep all values.
    wide = F.col("n") * margin >= 3
    sketch = rewritten(sketch.select(*_keys(g), "n", *[
        column for i in range(len(probs)) for column in (
            F.when(wide, F.col("edges")[2 * i]).otherwise(float("-inf")).alias(f"low{i}"),
            F.when(wide, F.col("edges")[2 * i + 1]).otherwise(float("inf")).alias(f"high{i}"))]),
        new_run_dir(df.sparkSession, "quantile-brackets"))
    value = F.col("value")
    near = reduce(or_, [value.between(F.col(f"low{i}"), F.col(f"high{i}")) for i in range(len(probs))])
    # Values outside all brackets only count; those with the same brackets below them lie next to each other.
    passed = reduce(add, [(value > F.col(f"high{i}")).cast("int") for i in range(len(probs))])
    counted = (vals.join(sketch, g).where(passed < len(probs))
               .groupBy(*_keys(g), "n", F.when(near, value).alias("near"), F.when(~near, passed).alias("passed"))
               .agg(F.count(F.lit(1)).alias("copies"), F.min("value").alias("value")))
    upward = Window.partitionBy(*g).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("upto", F.sum("copies").over(upward))

    def at(position: Column) -> Column:
        held = (F.col("upto") - F.col("copies") <= position) & (position < F.col("upto"))
        return F.max(F.when(held, F.col("near")))

    positions = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    found = ranked.groupBy(*g, "n").agg(*[column for i, position in enumerate(positions) for column in (
        at(F.floor(position)).alias(f"lower{i}"), at(F.ceil(position)).alias(f"upper{i}"))])
    missed = F.raise_error(F.lit("a quantile lies outside its bracket; use a larger margin")).cast("double")

    def between(i: int, position: Column) -> Column:
        lower, upper = F.col(f"lower{i}"), F.col(f"upper{i}")
        mixed = lower + (upper - lower) * (position - F.floor(position))
        return F.when(mixed.isNotNull(), mixed).otherwise(missed)

    out = found.select(*_keys(g), "n", *[between(i, position).alias(name)
                                         for i, (position, name) in enumerate(zip(positions, names))])
    return out.drop(ALL) if drop_all else out


def gini_by(df: DataFrame, group_cols: Sequence[str], value_col: str,
            splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Gini coefficient per group over non-null values sorted ascending.

    gini = 2 * sum(i * x_i) / (n * sum(x)) - (n + 1) / n with i = 1..n. Tied
    values share their ranks' sum, so ties never change the result. Null for a
    group whose values sum to 0. Columns: group columns, ``gini``, ``n``.
    """
    g = list(group_cols)
    drop_all = not g
    if drop_all:
        df, g = df.withColumn(ALL, F.lit(0)), [ALL]
    ranked = value_ranks(df, g, value_col, splits)
    # Ranks below+1 .. below+copies hold the same value: their rank sum is
    # copies * below + copies * (copies + 1) / 2.
    rank_sum = (F.col("copies") * F.col("below")
                + F.col("copies") * (F.col("copies") + 1) / 2)
    agg = ranked.groupBy(*g).agg(
        F.sum(F.col("value") * rank_sum).alias("wsum"),
        F.sum(F.col("value") * F.col("copies")).alias("total"),
        F.first("n").alias("n"))
    gini = (F.lit(2.0) * F.col("wsum") / (F.col("n") * F.nullif(F.col("total"), F.lit(0.0)))
            - (F.col("n") + 1) / F.col("n"))
    out = agg.select(*_keys(g), gini.alias("gini"), F.col("n").cast("long").alias("n"))
    return out.drop(ALL) if drop_all else out
