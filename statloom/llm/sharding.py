"""Shards cut from a Hilbert curve through several metadata columns.

Rows that are close on the curve are close in every column, so each shard covers
a small range of each and a reader can skip files by any of them. All of it is
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.staging import staged

# Bits per column: a column is cut into 2^BITS ranges of about equal row counts.
BITS = 4
# Parts of one curve cell, sorted separately, so that a crowded cell is not one task's work.
PARTS = 64
# Types whose values are placed by their rank; others are numbers.
ORDERED_TYPES = ("string", "date", "timestamp", "timestamp_ntz", "boolean")


def _gray(i: int) -> int:
    return i ^ (i >> 1)


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Digit and next state for each state and corner of a cell.

    A state is the entry corner and the main direction of the curve in a cell,
    as corner * dims + direction. Entry and direction of the i-th subcell follow
    from the Gray code, which visits the corners of a cell along its edges.
    """
    size, full = 1 << dims, (1 << dims) - 1

    def turn(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & full

    def trailing_ones(i: int) -> int:
        return ((~i & (i + 1)).bit_length() - 1) % dims

    rank = {_gray(i): i for i in range(size)}
    digits, states = [], []
    for state in range(size * dims):
        entry, direction = divmod(state, dims)
        for corner in range(size):
            i = rank[turn(corner ^ entry, -(direction + 1))]
            enter = _gray(2 * ((i - 1) // 2)) if i else 0
            along = 0 if i == 0 else trailing_ones(i - 1) if i % 2 == 0 else trailing_ones(i)
            digits.append(i)
            states.append((entry ^ turn(enter, direction + 1)) * dims + (direction + along + 1) % dims)
    return digits, states


def hilbert_index(coordinates: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell given by whole coordinates below 2^bits."""
    dims = len(coordinates)
    digits, states = curve_steps(dims)
    digit, following = F.array(*map(F.lit, digits)), F.array(*map(F.lit, states))
    corners = F.array(*[sum((F.shiftright(c, level).bitwiseAND(1) * (1 << d)
                             for d, c in enumerate(coordinates)), F.lit(0)).cast("int")
                        for level in reversed(range(bits))])
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))

    def step(at: Column, corner: Column) -> Column:
        place = at["state"] * (1 << dims) + corner
        return F.struct(F.get(following, place).alias("state"),
                        (at["index"] * (1 << dims) + F.get(digit, place)).alias("index"))

    return F.aggregate(corners, start, step, lambda at: at["index"])


def _text_cuts(df: DataFrame, name: str, ranges: int) -> list:
    """The last value of each of ``ranges`` ranges of about equal row counts, in the column's order.

    Distinct values are sorted in range partitions, so that no task sees all of them.
    """
    counted = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("v")).agg(F.count("*").alias("n"))
    sorted_values = staged(counted.repartitionByRange("v").withColumn("part", F.spark_partition_id()), "sorted-values")
    parts = sorted_values.groupBy("part").agg(F.sum("n").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("skip"),
                           F.sum("rows").over(Window.partitionBy()).alias("total"))
    upto = F.col("skip") + F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    placed = sorted_values.join(offsets, "part").select("v", F.floor(upto * ranges / F.col("total")).alias("range"))
    return [r.v for r in placed.groupBy("range").agg(F.max("v").alias("v")).collect()]


def cut_shards(df: DataFrame, dims: Sequence[str], order: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows are put in the order of the curve through ``dims`` and cut into runs
    whose row counts differ by at most one; ``order`` breaks ties, so results
    repeat where it tells rows apart. Null and non-numeric values come first.
    Columns named ``shard`` or ``slot`` are replaced. ``df`` is written to the
    shared checkpoint folder once.
    """
    rows = staged(df.drop("shard", "slot"), "to-shard")
    ranges, types = 1 << BITS, dict(rows.dtypes)
    numbers = {d: F.coalesce(F.nanvl(F.col(d).cast("double"), F.lit(None)), F.lit(float("-inf")))
               for d in dims if types[d] not in ORDERED_TYPES}
    shares = [i / ranges for i in range(1, ranges)]
    found = rows.agg(F.count("*"), *[F.percentile_approx(m, shares, 1000) for m in numbers.values()]).first()
    cuts = dict(zip(numbers, found[1:])) | {d: _text_cuts(rows, d, ranges) for d in dims if d not in numbers}
    coordinates = [sum((F.when(numbers.get(d, F.col(d)) > F.lit(c), 1).otherwise(0)
                        for c in sorted(set(cuts[d] or []))[:ranges - 1]), F.lit(0)) for d in dims]
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")
    placed = staged(rows.withColumns({"_cell": hilbert_index(coordinates), "_part": part}), "on-curve")

    # Rows before each part: one row per cell for the whole curve, then within each cell.
    parts = placed.groupBy("_cell", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = parts.groupBy("_cell").agg(F.sum("_n").alias("_all")).select(
        "_cell", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_skip", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(cells, "_cell")

    total = placed.count()
    small, larger = divmod(total, shards)
    own = Window.partitionBy("_cell", "_part").orderBy(*order)
    place = F.col("_base") + F.col("_skip") + F.row_number().over(own) - 1
    # The first shards take one row more where the rows do not divide evenly.
    edge = larger * (small + 1)
    shard = F.when(F.col("_place") < edge, F.floor(F.col("_place") / (small + 1))).otherwise(
        larger + F.floor((F.col("_place") - edge) / max(1, small)))
    slot = F.when(F.col("_place") < edge, F.col("_place") % (small + 1)).otherwise(
        (F.col("_place") - edge) % max(1, small))
    return (placed.join(offsets, ["_cell", "_part"]).withColumn("_place", place)
            .withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")})
            .select(*rows.columns, "shard", "slot"))
