"""Cleaning steps: names, duplicates, text, sparse columns, types, outliers and
validity filters, and the standard cleaning sequence with its report.

Steps whose output schema depends on the data (dropping sparse columns,
inferring types) run one aggregate job to collect column statistics, never
data rows, and return the decisions so a later batch can reuse them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions import sqltext as _q
from statloom.functions.columns import (ISO_DATETIME_PATTERN, MAX_FILTER_YEAR, MIN_YEAR,
                                        NUMBER_PATTERN, clean_str, col, double_columns,
                                        first_match, is_temporal_type, nan_to_null, trim_ws)
from statloom.functions.stats import iqr_fences, long_values
from statloom.session import new_run_dir
from statloom.sources.tables import rewritten

SPARSE_SHARE = 0.7
NUMERIC_SHARE = 0.8
OUTLIER_MIN_VALUES = 10
# Column of a table of distinct rows that tells how often each row came.
COPIES = "_copies"

# Name fragments that give a column a role, in rule order.
TEMPORAL_WORDS = ("year", "année", "date", "time")
SPATIAL_WORDS = ("région", "region", "département", "department", "commune", "ville", "city",
                 "localité", "locality", "latitude", "longitude", "admin")


# ---------------------------------------------------------------- names


def standard_name_expr(c):
    """Lower-case, drop punctuation, white space runs to ``_``, collapse and strip ``_``."""
    s = F.lower(c)
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}\p{M}_\s]", "")
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def standardize_table_headers(headers: DataFrame, table_keys=("page_id", "table_index"),
                              position: str = "column_index", label: str = "header") -> DataFrame:
    """Standard column names for header cells, unique within each table."""
    keys = list(table_keys)
    standard = F.coalesce(standard_name_expr(col(label)), F.lit(""))
    name = F.when(standard == "", F.concat(F.lit("col_"), F.col(position).cast("string"))).otherwise(standard)
    tables = headers.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        F.col(position), F.col(label), name.alias("_n")))).alias("_h"))

    def next_name(used, own):
        """The name itself, or with the first suffix from _2 that the table does not have yet."""
        suffixed = F.transform(F.sequence(F.lit(2), F.size(used) + 2),
                               lambda k: F.concat(own, F.lit("_"), k.cast("string")))
        free = F.filter(F.concat(F.array(own), suffixed), lambda c: ~F.array_contains(used, c))
        return F.array_append(used, F.get(free, F.lit(0)))

    names = F.aggregate("_h._n", F.array().cast("array<string>"), next_name)
    rows = F.transform("_h", lambda h, i: F.struct(
        h[position].alias(position), h[label].alias(label), F.get("_names", i).alias("column_name")))
    return tables.withColumn("_names", names).withColumn("_rows", rows).select(*keys, F.inline("_rows"))


# ---------------------------------------------------------------- rows and text

def drop_duplicate_rows(df: DataFrame, with_copies: bool = False) -> DataFrame:
    """Distinct rows, nulls equal to nulls; optionally with their copy counts."""
    if not with_copies:
        return df.distinct()
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def counted_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their number in ``_copies``, for jobs that need both more than once."""
    return drop_duplicate_rows(df, with_copies=True).withColumnRenamed("copies", COPIES)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_text(df: DataFrame, remove_empty: bool = True) -> DataFrame:
    """Trim white space (no-break space included) from every text column; blank
    text becomes null unless ``remove_empty`` is false."""
    strs = set(string_columns(df))
    fn = clean_str if remove_empty else trim_ws
    return df.select(*[fn(col(c)).alias(c) if c in strs else col(c) for c in df.columns])


def null_shares(df: DataFrame) -> DataFrame:
    """Per column: its share of null cells (NaN is a value) and whether it is
    above the sparse threshold. Null share is null for an empty table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    share = [F.struct(F.lit(c).alias("column_name"),
                      F.when(F.col("_rows") > 0, F.col(f"_n{i}") / F.col("_rows"))
                      .alias("null_share")) for i, c in enumerate(cols)]
    return (agg.select(F.inline(F.array(*share)))
            .withColumn("dropped", F.coalesce(F.col("null_share") > SPARSE_SHARE, F.lit(False))))


def drop_sparse_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop columns whose null share is strictly above 0.7; returns the dropped names."""
    shares = null_shares(df).where("dropped").select("column_name").collect()
    dropped = [r.column_name for r in shares]
    return df.drop(*dropped), dropped


# ---------------------------------------------------------------- types

def parse_iso(text):
    """An ISO date or date-time, with or without zone, as a timestamp; null if it is none."""
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp"))


def infer_column_types(cells: DataFrame, keys: Sequence[str], value: str = "value"
                       ) -> DataFrame:
    """Per column of text cells: numeric, datetime or text.

    Numeric when strictly more than 80% of the column's cells (nulls counted)
    state a decimal number; else datetime when more than 80% are ISO dates or
    date-times; else text. ``parsed`` counts the chosen type's successes.
    """
    t = trim_ws(col(value))
    agg = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t.rlike(NUMBER_PATTERN)).alias("_num"),
        F.count_if(parse_iso(t).isNotNull()).alias("_dt"))
    is_num = F.col("_num") > F.lit(NUMERIC_SHARE) * F.col("n")
    is_dt = F.col("_dt") > F.lit(NUMERIC_SHARE) * F.col("n")
    kind = F.when(is_num, "numeric").when(is_dt, "datetime").otherwise("text")
    parsed = F.when(~is_num & is_dt, F.col("_dt")).otherwise(F.col("_num"))
    return agg.select(*keys, "n", parsed.alias("parsed"), kind.alias("inferred_type"))


def infer_types(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Convert text columns that are mostly numbers or dates; others stay text."""
    strs = string_columns(df)
    if not strs:
        return df, {}
    cells = long_values(df.select(*[col(c) for c in strs]), [], strs, "column", "value",
                        drop_null=False)
    kinds = {r.column: r.inferred_type for r in
             infer_column_types(cells, ["column"]).collect()}
    out = []
    for c in df.columns:
        k = kinds.get(c)
        t = trim_ws(col(c))
        if k == "numeric":
            out.append(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")).alias(c))
        elif k == "datetime":
            out.append(parse_iso(t).cast("timestamp_ntz").alias(c))
        else:
            out.append(col(c))
    return df.select(*out), {c: k for c, k in kinds.items() if k != "text"}


# ---------------------------------------------------------------- outliers

def outlier_fences(df: DataFrame, value: str, by: Sequence[str] = (),
                   min_count: int = OUTLIER_MIN_VALUES) -> DataFrame:
    """Per group: exact quartiles and 1.5 IQR fences of a column's non-null values."""
    vals = df.select(*[col(b) for b in by], nan_to_null(col(value).cast("double")).alias("value"))
    vals = vals.where(F.col("value").isNotNull())
    return iqr_fences(vals, list(by), "value", min_count=min_count)


def mask_outliers(df: DataFrame, value: str = "value", by: Sequence[str] = ("indicator_code",),
                  min_count: int = OUTLIER_MIN_VALUES, flag: str | None = "masked") -> DataFrame:
    """Null the values strictly outside their group's fences; rows stay.

    NaN becomes null without counting as masked. Groups with fewer than
    ``min_count`` values are left alone. The fences, one row per group, are
    written, so that Spark knows their size when it joins and leaves the rows
    of the table where they are.
    """
    by = list(by)
    fences = rewritten(outlier_fences(df, value, by, min_count).select(
        *[F.col(b).alias(f"_f_{i}") for i, b in enumerate(by)], "lower_bound", "upper_bound"),
        new_run_dir(df.sparkSession, "outlier-fences"))
    cond = [col(b).eqNullSafe(F.col(f"_f_{i}")) for i, b in enumerate(by)]
    joined = df.join(fences, cond, "left") if by else df.join(fences, how="left", on=F.lit(True))
    v = nan_to_null(col(value).cast("double"))
    out_of = v.isNotNull() & ((v < F.col("lower_bound")) | (v > F.col("upper_bound")))
    out_of = F.coalesce(out_of, F.lit(False))
    cols = [F.when(~out_of, v).alias(value) if c == value else col(c) for c in df.columns]
    if flag:
        cols.append(out_of.alias(flag))
    return joined.select(*cols)


def mask_columns(df: DataFrame, columns: Sequence[str], min_count: int = OUTLIER_MIN_VALUES
                 ) -> tuple[DataFrame, DataFrame]:
    """Null the outliers of several columns against each column's own fences.

    Returns the masked table and a per-column count of masked cells. The
    fences are one row per column; they are widened to a single row and
    joined back by broadcast.
    """
    cols = list(columns)
    longv = long_values(df, [], cols, "variable", "value")
    fences = iqr_fences(longv, ["variable"], min_count=min_count)
    wide = fences.agg(*[a for i, c in enumerate(cols) for a in (
        F.max(F.when(F.col("variable") == c, F.col("lower_bound"))).alias(f"_lo{i}"),
        F.max(F.when(F.col("variable") == c, F.col("upper_bound"))).alias(f"_hi{i}"))])
    joined = df.join(F.broadcast(wide), how="left", on=F.lit(True))
    flags = {}
    out = []
    for c in df.columns:
        if c in cols:
            i = cols.index(c)
            v = nan_to_null(col(c))
            hit = F.coalesce(v.isNotNull() & ((v < F.col(f"_lo{i}")) | (v > F.col(f"_hi{i}"))),
                             F.lit(False))
            flags[c] = hit
            out.append(F.when(~hit, v).alias(c))
        else:
            out.append(col(c))
    masked = joined.select(*out, *[h.alias(f"_m{i}") for i, h in enumerate(flags.values())])
    counts = masked.agg(F.array(*[F.struct(F.lit(c).alias("column"),
                                           F.count_if(F.col(f"_m{i}")).alias("masked_cells"))
                                  for i, c in enumerate(flags)]).alias("_a")).select(
        F.inline("_a"))
    return masked.drop(*[f"_m{i}" for i in range(len(flags))]), counts


def masked_cell_counts(before: DataFrame, after: DataFrame, columns: Sequence[str]
                       ) -> DataFrame:
    """Cells that masking nulled, per column, from a table before and after it.

    Masking keeps every row and only turns values (and NaN) into null, so the
    masked cells of a column are its values present before (not null, not
    NaN) minus those present after. One aggregate over each table.
    """
    cols = list(columns)
    if not cols:
        return before.sparkSession.createDataFrame([], "column string, masked_cells bigint")

    def present(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(*[F.count(nan_to_null(col(c))).alias(f"{prefix}{i}")
                        for i, c in enumerate(cols)])

    both = present(before, "_b").join(present(after, "_a"), how="inner", on=F.lit(True))
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 (F.col(f"_b{i}") - F.col(f"_a{i}")).alias("masked_cells"))
        for i, c in enumerate(cols)])))


# ---------------------------------------------------------------- filters

def filter_indicator_rows(df: DataFrame, value: str = "value", year: str = "year",
                          min_year: int = MIN_YEAR, max_year: int = MAX_FILTER_YEAR
                          ) -> DataFrame:
    """Rows with a usable non-negative value and a plausible year."""
    v, y = col(value), col(year)
    return df.where(v.isNotNull() & ~F.isnan(v) & (v >= 0)
                    & y.isNotNull() & y.between(min_year, max_year))


def filter_geo_rows(df: DataFrame, name: str = "name", lat: str = "latitude",
                    lon: str = "longitude") -> DataFrame:
    """Named places with both coordinates inside the valid ranges (0 is valid)."""
    cond = clean_str(col(name)).isNotNull()
    if lat in df.columns and lon in df.columns:
        cond = cond & col(lat).between(-90.0, 90.0) & col(lon).between(-180.0, 180.0)
    return df.where(cond)


# A URL with a scheme and a non-empty authority.
URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]+"


def filter_valid_urls(df: DataFrame, url: str = "url") -> DataFrame:
    return df.where(F.coalesce(col(url).rlike(URL_PATTERN), F.lit(False)))


# ---------------------------------------------------------------- roles and compaction

def column_roles(df: DataFrame) -> list[tuple[str, str]]:
    """(column, role) with role temporal, spatial or other, from name and type."""
    out = []
    for f in df.schema.fields:
        low = f.name.lower()
        if any(w in low for w in TEMPORAL_WORDS) or is_temporal_type(f.dataType):
            out.append((f.name, "temporal"))
        elif any(w in low for w in SPATIAL_WORDS):
            out.append((f.name, "spatial"))
        else:
            out.append((f.name, "other"))
    return out


def select_by_role(df: DataFrame, role: str) -> DataFrame:
    return df.select(*[col(c) for c, r in column_roles(df) if r == role])


def compact_table(df: DataFrame, sort_keys: Sequence[str] = ("year", "region", "department")
                  ) -> tuple[DataFrame, dict[str, str]]:
    """Narrow a table for a BI tool.

    Drops all-null columns, turns null-free whole-number doubles into int (or
    long when out of int range), marks text with few distinct values as
    categorical (Parquet dictionary-encodes it; the decision is returned),
    and sorts by whichever sort keys exist, nulls last. One aggregate job
    collects the statistics.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs.append(F.count(c).alias(f"nn{i}"))
        if isinstance(f.dataType, T.DoubleType):
            aggs += [F.bool_and(F.coalesce(c == F.floor(c), F.lit(False))).alias(f"w{i}"),
                     F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.approx_count_distinct(c, 0.01).alias(f"d{i}"))
    st = df.agg(*aggs).collect()[0]
    rows = st["_rows"]
    decisions: dict[str, str] = {}
    out = []
    for i, f in enumerate(fields):
        if st[f"nn{i}"] == 0:
            decisions[f.name] = "dropped"
            continue
        c = col(f.name)
        if isinstance(f.dataType, T.DoubleType) and st[f"nn{i}"] == rows and st[f"w{i}"]:
            if -2**31 <= st[f"mn{i}"] and st[f"mx{i}"] < 2**31:
                decisions[f.name] = "int"
                c = c.cast("int")
            elif -2**63 <= st[f"mn{i}"] and st[f"mx{i}"] < 2**63:
                decisions[f.name] = "bigint"
                c = c.cast("long")
        elif isinstance(f.dataType, T.StringType) and st[f"d{i}"] < 0.5 * rows:
            decisions[f.name] = "category"
        out.append(c.alias(f.name))
    narrowed = df.select(*out)
    keys = [k for k in sort_keys if k in narrowed.columns]
    if keys:
        narrowed = narrowed.orderBy(*[F.asc_nulls_last(k) for k in keys])
    return narrowed, decisions


# ---------------------------------------------------------------- cleaning sequence


def dedupe_text(df: DataFrame) -> DataFrame:
    """Exact repeated rows once, then text trimmed (blank becomes null).

    Rows that ``counted_rows`` has counted are distinct already and keep their ``_copies``.
    """
    return clean_text(df if COPIES in df.columns else df.distinct())


def flag_observations(trimmed: DataFrame, by: Sequence[str] = ("indicator_code",)
                      ) -> DataFrame:
    """Mask outliers per indicator and flag the rows that keep a valid value and year.

    Adds ``_masked`` (the value was nulled as an outlier) and ``_kept`` (the
    row passes the value and year rule); ``cleaned_rows`` drops them. Jobs
    pass a written ``dedupe_text`` table, so the fences and the masking read
    it instead of repeating the full-table ``distinct``.
    """
    masked = mask_outliers(trimmed, "value", by, flag="_masked")
    v, y = F.col("value"), F.col("year")
    keep = (v.isNotNull() & (v >= 0) & y.isNotNull() & y.between(MIN_YEAR, MAX_FILTER_YEAR))
    return masked.withColumn("_kept", F.coalesce(keep, F.lit(False)))


def clean_observations(obs: DataFrame, by: Sequence[str] = ("indicator_code",)) -> DataFrame:
    """Dedupe, trim text, mask outliers per indicator, keep valid values and years.

    Returns the cleaned rows plus the ``_masked`` and ``_kept`` flags of
    ``flag_observations``. The distinct rows are written with their copies, so that the
    fences and whatever reads the result don't each find them again.
    """
    distinct = rewritten(dedupe_text(counted_rows(obs)), new_run_dir(obs.sparkSession, "distinct-rows"))
    return flag_observations(distinct, by)


def cleaned_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where("_kept").drop("_masked", "_kept", COPIES)


def cleaning_summary(raw: DataFrame, flagged: DataFrame, by: str = "source") -> DataFrame:
    """Per source: rows before and after, duplicates, masked cells and filtered rows.

    The source is compared after trimming, as the cleaned table holds it. All rows
    without a source count as duplicates. Flagged rows that know their copies say how
    many rows there were before, and ``raw`` isn't read.
    """
    known = F.col(by).isNotNull()
    counts = [F.count_if(known).alias("_distinct"), F.count_if(known & F.col("_masked")).alias("masked_cells"),
              F.count_if(known & ~F.col("_kept")).alias("rows_filtered"),
              F.count_if(known & F.col("_kept")).alias("rows_after")]
    if COPIES in flagged.columns:
        j = flagged.groupBy(by).agg(F.sum(COPIES).alias("rows_before"), *counts)
    else:
        before = raw.groupBy(clean_str(col(by)).alias(by)).agg(F.count(F.lit(1)).alias("rows_before"))
        j = before.join(flagged.groupBy(by).agg(*counts), by, "left").fillna(
            0, ["_distinct", "masked_cells", "rows_filtered", "rows_after"])
    removed = F.col("rows_before") - F.col("rows_after")
    return j.select(by, "rows_before", "rows_after", removed.alias("removed"),
                    F.when(F.col("rows_before") > 0, F.lit(100.0) * removed / F.col("rows_before"))
                    .otherwise(F.lit(0.0)).alias("removal_pct"),
                    (F.col("rows_before") - F.col("_distinct")).alias("duplicates"),
                    "masked_cells", "rows_filtered")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the steps above return, used by tests.

PLACE_COLUMNS = ("osm_id", "name", "latitude", "longitude", "data_type", "source", "place_type",
                 "population", "admin_level", "wikidata", "country_code")
PLACE_TEXT = ("name", "data_type", "source", "place_type", "admin_level", "wikidata",
              "country_code")

DROP_DUPLICATE_ROWS_SQL = (f"SELECT {', '.join(PLACE_COLUMNS)}, count(*) AS copies "
                           f"FROM places GROUP BY ALL")
CLEAN_TEXT_SQL = "SELECT " + ", ".join(
    _q.clean(c) + f" AS {c}" if c in PLACE_TEXT else c for c in PLACE_COLUMNS) + " FROM places"
FILTER_INDICATOR_ROWS_SQL = """
SELECT obs_id, source, indicator_code, country_code, area_code, year, value, collected_at
FROM observations
WHERE value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND year BETWEEN 1900 AND 2026
"""
FILTER_GEO_ROWS_SQL = f"""
SELECT osm_id, name, latitude, longitude, data_type, place_type, population, country_code
FROM places WHERE {_q.clean('name')} IS NOT NULL AND latitude BETWEEN -90 AND 90
 AND longitude BETWEEN -180 AND 180
"""
MASK_OUTLIERS_SQL = """
WITH v AS (SELECT obs_id, indicator_code, CASE WHEN NOT isnan(value) THEN value END AS value
           FROM observations),
f AS (SELECT indicator_code, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
m AS (SELECT v.*, coalesce(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1), false)
        AS masked FROM v LEFT JOIN f ON v.indicator_code IS NOT DISTINCT FROM f.indicator_code)
SELECT obs_id, indicator_code, CASE WHEN NOT masked THEN value END AS value, masked FROM m
"""
DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name,
       CASE WHEN count(*) > 0 THEN (count(*) - count("{c}")) / count(*) END AS null_share,
       coalesce((count(*) - count("{c}")) / nullif(count(*), 0) > 0.7, false) AS dropped
FROM commune_panel""" for c in ("country_code", "year", "region", "department", "commune",
                               "commune_code", *_q.PANEL_MEASURES))
FILTER_VALID_URLS_SQL = """
SELECT page_id, url FROM web_pages WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#\\s]+')
"""
SELECT_BY_ROLE_SQL = """
SELECT column_name,
       CASE WHEN regexp_matches(lower(column_name), 'year|année|date|time') THEN 'temporal'
            WHEN regexp_matches(lower(column_name),
              'région|region|département|department|commune|ville|city|localité|locality|latitude|longitude|admin')
              THEN 'spatial' ELSE 'other' END AS role
FROM (DESCRIBE commune_panel)
"""
