"""Cleaning rules that are learnt from one table and applied to others.

``fit`` decides names, dropped columns, types and fences once, in the order of the
general cleaning sequence. The rules are a small table: one row per column. They
are saved, loaded and applied row by row without any further look at the data, so
they also clean a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import NUMBER_PATTERN, clean_str, col
from statloom.operators.cleaning import (SPARSE_SHARE, infer_column_types, outlier_fences, parse_iso,
                                         standardize_table_headers)

SCHEMA = ("position int, source_column string, column_name string, null_share double, dropped boolean, "
          "inferred_type string, lower_bound double, upper_bound double")


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


@dataclass(frozen=True)
class CleaningRules:
    """What to do with each column; ``rules`` holds a row of ``SCHEMA`` per column."""

    rules: tuple

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> CleaningRules:
        """Learn from the text columns ``columns`` of ``df``; only a row per column reaches the driver.

        Text is trimmed, blank text being missing. Columns missing in more than 0.7
        of the rows are dropped. Types are those of ``infer_column_types``, and columns
        of at least 10 numbers get interquartile fences.
        """
        spark = df.sparkSession
        cells = df.select(*[clean_str(col(c)).alias(f"c{i}") for i, c in enumerate(columns)]).unpivot(
            [], [f"c{i}" for i in range(len(columns))], "column", "value")
        types = infer_column_types(cells, ["column"])
        missing = cells.groupBy("column").agg(F.count_if(F.col("value").isNull()).alias("missing"))
        fences = outlier_fences(cells.select("column", _number(F.col("value")).alias("value")), "value", ["column"]).select(
            "column", "lower_bound", "upper_bound")
        labels = spark.createDataFrame([(0, i, c) for i, c in enumerate(columns)], "file int, position int, label string")
        names = standardize_table_headers(labels, ["file"], "position", "label")
        share = F.coalesce(F.col("missing") / F.col("n"), F.lit(0.0))
        numeric = F.col("inferred_type") == "numeric"
        learnt = (names.withColumn("column", F.concat(F.lit("c"), "position")).join(types, "column", "left")
                  .join(missing, "column", "left").join(fences, "column", "left"))
        rows = learnt.select(
            "position", F.col("label").alias("source_column"), "column_name", share.alias("null_share"),
            (share > SPARSE_SHARE).alias("dropped"), F.coalesce("inferred_type", F.lit("text")).alias("inferred_type"),
            F.when(numeric, F.col("lower_bound")).alias("lower_bound"),
            F.when(numeric, F.col("upper_bound")).alias("upper_bound"))
        return cls(tuple(sorted(rows.collect())))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(list(self.rules), SCHEMA).coalesce(1).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CleaningRules:
        return cls(tuple(sorted(spark.read.schema(SCHEMA).json(path).collect())))

    def _cleaned(self, rule) -> tuple[Column, Column]:
        """The clean value of a column, and whether a number was masked as an outlier."""
        text = clean_str(col(rule.source_column))
        if rule.inferred_type == "numeric":
            number = _number(text)
            outside = F.coalesce((number < rule.lower_bound) | (number > rule.upper_bound), F.lit(False)) if (
                rule.lower_bound is not None) else F.lit(False)
            return F.when(~outside, number), outside
        return F.when(parse_iso(text).isNotNull(), text) if rule.inferred_type == "datetime" else text, F.lit(False)

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with its learnt columns renamed, typed and masked, and the dropped ones left out."""
        learnt = {r.source_column: r for r in self.rules}
        out = []
        for c in df.columns:
            if c not in learnt:
                out.append(col(c))
            elif not learnt[c].dropped:
                value, _ = self._cleaned(learnt[c])
                value = parse_iso(value).cast("timestamp_ntz") if learnt[c].inferred_type == "datetime" else value
                out.append(value.alias(learnt[c].column_name))
        return df.select(*out)

    def transform_cells(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """One row per row of ``df`` and kept column: its text or its number, and whether that was masked."""
        cells = []
        for rule in self.rules:
            if not rule.dropped:
                value, masked = self._cleaned(rule)
                numeric, none = rule.inferred_type == "numeric", F.lit(None)
                cells.append(F.struct(
                    F.lit(rule.column_name).alias("column_name"), F.lit(rule.inferred_type).alias("inferred_type"),
                    (none if numeric else value).cast("string").alias("text"),
                    (value if numeric else none).cast("double").alias("number"), masked.alias("masked")))
        empty = F.array().cast("array<struct<column_name:string,inferred_type:string,text:string,number:double,"
                               "masked:boolean>>")
        return df.select(*keys, F.inline(F.array(*cells) if cells else empty))

    def report(self, cells: DataFrame) -> DataFrame:
        """Per learnt column: whether it was dropped, what it became and how many of ``cells`` were masked."""
        rules = cells.sparkSession.createDataFrame(list(self.rules), SCHEMA)
        masked = cells.groupBy("column_name").agg(F.count_if("masked").alias("masked_cells"))
        return rules.join(masked, "column_name", "left").select(
            "source_column", "column_name", "null_share", "dropped", "inferred_type",
            F.coalesce("masked_cells", F.lit(0)).alias("masked_cells"))
