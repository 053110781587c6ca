"""Indicator series in long form: country-code harmonisation, the current-value
store with restatements, growth and breaks along each series, completeness,
theme tables, unions and the wide country-by-year panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions import sqltext as _q
from statloom.functions.columns import (MAX_FILTER_YEAR, MIN_YEAR, col, nan_to_null, parse_number, pct_change,
                                        trim_ws)
from statloom.operators.cleaning import filter_indicator_rows

# Themes of indicator rows by source.
THEME_SOURCES = {"economic": ("wb_api", "imf_api"), "health": ("who_api",)}
SERIES = ("indicator_code", "iso3", "area_code")
SERIES_KEYS = (*SERIES, "year")
STORE_COLUMNS = [*SERIES_KEYS, "value", "obs_id", "collected_at", "revisions"]
BREAK_PCT = 50.0


def code_lookup(countries: DataFrame) -> DataFrame:
    """(code, iso3, country_name) with both the three- and two-letter codes as
    ``code``. One row per code of a small, fixed lookup table."""
    c3 = countries.select(F.upper(trim_ws(col("iso3"))).alias("code"), col("iso3"),
                          col("country_name"))
    c2 = countries.select(F.upper(trim_ws(col("iso2"))).alias("code"), col("iso3"),
                          col("country_name"))
    return c3.unionByName(c2)


# Order of the columns of a wide indicator panel; other codes follow by name.
INDICATOR_ORDER = """
DM.POP.TOTL DM.POP.GROW DM.POP.0014 DM.POP.65UP DM.DEN.KM2 DM.URB.SHR DM.FRT.RATE EC.GDP.CUR
EC.GDP.PCAP EC.GDP.GROW EC.CPI.INFL EC.POV.HCR EC.INC.GINI EC.DEBT.GDP EC.EXP.GDP ED.ENR.PRIM
ED.ENR.SECD ED.LIT.ADLT ED.PTR.PRIM ED.EXP.GDP HL.LIFE.EXP HL.MRT.INF HL.MRT.U5 HL.HOSP.BED
HL.IMM.MEAS HL.HIV.PREV IN.ELC.ACCS IN.WAT.ACCS IN.ROAD.PAV IN.NET.USER IN.MOB.SUBS GV.HDI.IDX
GV.GOV.EFF EN.FOR.AREA EN.CO2.PCAP AG.LND.ARBL
""".split()


def in_column_order(codes: Sequence[str]) -> list[str]:
    """Indicator codes in the order of their columns, whatever order they come in."""
    known = [c for c in INDICATOR_ORDER if c in codes]
    return known + sorted(set(codes) - set(known))


def harmonize_country_codes(df: DataFrame, countries: DataFrame, code_col: str = "country_code"
                            ) -> DataFrame:
    """Add ``iso3`` and ``lookup_name`` for codes given as iso2 or iso3 in any case
    or padding; unknown codes get null. Every input row is kept."""
    key = F.upper(trim_ws(col(code_col)))
    lookup = code_lookup(countries).select(F.col("code").alias("_code"),
                                           F.col("iso3").alias("_iso3"),
                                           F.col("country_name").alias("_cname"))
    joined = df.join(lookup, (key == F.col("_code"))
                     & (F.length(key).isin(2, 3)), "left")
    return joined.drop("_code").withColumnsRenamed({"_iso3": "iso3", "_cname": "lookup_name"})


def store_state(obs: DataFrame, countries: DataFrame) -> DataFrame:
    """``current_values`` with what merging later batches needs.

    ``latest_ids`` are the obs_ids that share the winner's collected_at;
    ``first_at`` and ``first_ids`` are the earliest collected_at and its obs_ids.
    Copies collapse to one row per series-year and obs_id before the winner is
    picked. The narrow rows are hashed once by series-year, which serves both
    aggregates; a series-year holds only its restatements and copies.
    """
    h = harmonize_country_codes(obs, countries)
    rows = h.where(F.col("iso3").isNotNull() & F.col("year").isNotNull()).select(
        *[col(k) for k in SERIES_KEYS], nan_to_null(col("value")).alias("value"),
        "obs_id", "collected_at")
    per_id = rows.repartition(*SERIES_KEYS).groupBy(*SERIES_KEYS, "obs_id").agg(
        F.max_by(F.struct("collected_at", "value"), "collected_at").alias("_c"))
    seen = F.array_sort(F.collect_list(F.struct("_c.collected_at", "obs_id", "_c.value")))

    def ids_at(time):
        return F.transform(F.filter("_seen", lambda s: s["collected_at"] == time), lambda s: s["obs_id"])

    last, first = F.element_at("_seen", -1), F.element_at("_seen", 1)
    return per_id.groupBy(*SERIES_KEYS).agg(seen.alias("_seen")).select(
        *SERIES_KEYS, last["value"].alias("value"), last["obs_id"].alias("obs_id"),
        last["collected_at"].alias("collected_at"), (F.size("_seen") - 1).cast("long").alias("revisions"),
        ids_at(last["collected_at"]).alias("latest_ids"), first["collected_at"].alias("first_at"),
        ids_at(first["collected_at"]).alias("first_ids"))


def current_values(obs: DataFrame, countries: DataFrame) -> DataFrame:
    """One current value per series-year; the latest collected row wins, a tie
    going to the largest obs_id. ``revisions`` counts the other obs_ids."""
    return store_state(obs, countries).select(*STORE_COLUMNS)


def merge_store(store: DataFrame, batch: DataFrame, countries: DataFrame) -> DataFrame:
    """Merge a batch of observations, collected no earlier, into a ``store_state``.

    Copies of one obs_id can fall into two batches only if they share the
    collected_at at which the first batch ended; those are counted once.
    """
    both = store.withColumn("_new", F.lit(False)).unionByName(
        store_state(batch, countries).withColumn("_new", F.lit(True)))
    part = F.struct("collected_at", "obs_id", "value", "revisions", "latest_ids", "first_at", "first_ids")
    merged = both.groupBy(*SERIES_KEYS).agg(F.max(F.when(~F.col("_new"), part)).alias("o"),
                                            F.max(F.when(F.col("_new"), part)).alias("n"))
    twice = F.when(F.col("o.collected_at") == F.col("n.first_at"),
                   F.size(F.array_intersect("o.latest_ids", "n.first_ids"))).otherwise(0)
    latest = (F.when(F.col("o.collected_at") == F.col("n.collected_at"),
                     F.array_union("o.latest_ids", "n.latest_ids"))
              .otherwise(F.col("w.latest_ids")))
    ids = F.coalesce(F.col("o.revisions") + 1, F.lit(0)) + F.coalesce(F.col("n.revisions") + 1, F.lit(0))
    return merged.withColumn("w", F.greatest("o", "n")).select(
        *SERIES_KEYS, "w.value", "w.obs_id", "w.collected_at",
        (ids - F.coalesce(twice, F.lit(0)) - 1).cast("long").alias("revisions"), latest.alias("latest_ids"),
        F.coalesce("o.first_at", "n.first_at").alias("first_at"),
        F.coalesce("o.first_ids", "n.first_ids").alias("first_ids"))


def series_breaks(store: DataFrame, threshold: float = BREAK_PCT) -> DataFrame:
    """Years where a series changes by more than ``threshold`` percent from the
    preceding year present."""
    s = store.where(F.col("value").isNotNull())
    w = Window.partitionBy("indicator_code", "iso3", "area_code").orderBy("year")
    prev_v, prev_y = F.lag("value").over(w), F.lag("year").over(w)
    out = s.select("indicator_code", "iso3", "area_code", "year",
                   prev_y.alias("previous_year"), "value", prev_v.alias("previous_value"))
    out = out.withColumn("change", pct_change(F.col("value"), F.col("previous_value")))
    return out.where(F.abs(F.col("change")) > threshold)


def fill_gaps(store: DataFrame, first_year: int = MIN_YEAR, last_year: int = MAX_FILTER_YEAR) -> DataFrame:
    """The missing years inside every series, with values on a straight line between their neighbours.

    ``store`` has one current value per series and year; rows without a usable
    value or a plausible year count as missing. ``gap_first`` and ``gap_last`` are
    the first and last year of the run that a missing year belongs to.
    """
    value = nan_to_null(F.col("value"))
    known = store.where(value.isNotNull() & F.col("year").between(first_year, last_year))
    following = Window.partitionBy(*SERIES).orderBy("year")
    after = known.select(*SERIES, "year", "value", F.lead("year").over(following).alias("next_year"),
                         F.lead("value").over(following).alias("next_value")).where("next_year > year + 1")
    slope = (F.col("next_value") - F.col("value")) / (F.col("next_year") - F.col("year"))
    missing = F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1))
    return after.select("*", missing.alias("missing")).select(
        *SERIES, F.col("missing").alias("year"), (F.col("year") + 1).alias("gap_first"),
        (F.col("next_year") - 1).alias("gap_last"),
        (F.col("value") + slope * (F.col("missing") - F.col("year"))).alias("value"))


def growth_rates(obs: DataFrame) -> DataFrame:
    """Row-to-row percent change of each series and its compound annual growth.

    A series is (indicator_code, country code trimmed and upper-cased,
    area_code), rows ordered by year, collected_at and obs_id. ``cagr`` counts
    rows, not years, and is null unless both ends are positive.
    """
    # The series key is added before the distinct: as a function of
    # country_code it leaves the distinct rows unchanged, and hashing by the
    # series once then serves both the distinct and the window.
    keys = ["indicator_code", "_series_cc", "area_code"]
    rows = (filter_indicator_rows(obs)
            .withColumn("_series_cc", F.upper(trim_ws(col("country_code"))))
            .repartition(*keys).distinct()
            .drop("country_code").withColumnRenamed("_series_cc", "country_code"))
    keys = ["indicator_code", "country_code", "area_code"]
    w = Window.partitionBy(*keys).orderBy("year", "collected_at", "obs_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, last, n = F.first("value").over(whole), F.last("value").over(whole), F.count(
        F.lit(1)).over(whole)
    cagr = F.when((n >= 2) & (first > 0) & (last > 0),
                  F.lit(100.0) * (F.pow(last / first, F.lit(1.0) / (n - 1)) - 1))
    return rows.select("obs_id", *keys, "year", "value",
                       pct_change(F.col("value"), F.lag("value").over(w)).alias("growth"),
                       cagr.alias("cagr"))


def series_completeness(obs: DataFrame, countries: DataFrame, catalog: DataFrame,
                        first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Share of expected national indicator-years that have a value.

    Expected cells cross the country and indicator dimension tables (both
    small, fixed lookups) with the year range; observed cells come from the
    valid national rows.
    """
    years = last_year - first_year + 1
    national = harmonize_country_codes(filter_indicator_rows(obs), countries).where(
        col("area_code").isNull() & F.col("iso3").isNotNull()
        & col("year").between(first_year, last_year))
    observed = (national.select("iso3", "indicator_code", "year").distinct()
                .groupBy("iso3", "indicator_code").agg(F.count(F.lit(1)).alias("observed")))
    expected = countries.select("iso3").distinct().join(
        catalog.select("indicator_code").distinct(), how="cross")
    return (expected.join(observed, ["iso3", "indicator_code"], "left")
            .select("iso3", "indicator_code", F.lit(years).cast("long").alias("expected"),
                    F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"))
            .withColumn("completeness",
                        F.lit(100.0) * F.col("observed") / F.col("expected")))


def consolidate_themes(obs: DataFrame, themes: Mapping[str, Sequence[str]] = THEME_SOURCES,
                       source_col: str = "source") -> DataFrame:
    """Tag rows with a theme by source and copy the source to ``data_source``."""
    theme = None
    for name, sources in themes.items():
        cond = col(source_col).isin(list(sources))
        theme = F.when(cond, F.lit(name)) if theme is None else theme.when(cond, F.lit(name))
    t = theme.alias("theme")
    return obs.select(t, F.when(t.isNotNull(), col(source_col)).alias("data_source"), "*")


def union_sources(tables: Mapping[str, DataFrame], tag: str = "table_name") -> DataFrame:
    """Union by column name; columns missing from a table are null there.

    Columns that share a name but not a type are cast to text on every side
    first, so the union never fails on a type clash.
    """
    types: dict[str, set] = {}
    for df in tables.values():
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    clash = {n for n, ts in types.items() if len(ts) > 1}
    frames = []
    for name, df in tables.items():
        frames.append(df.select(F.lit(name).alias(tag), *[
            col(c).cast("string").alias(c) if c in clash else col(c) for c in df.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def indicator_column(code: str) -> str:
    """Column name of an indicator code: lower case, dots to underscores."""
    return code.lower().replace(".", "_")


def latest_responses(rows: DataFrame, payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """One national value per indicator, country and year from parsed responses.

    The response that was fetched last wins, then the one with the largest
    payload_id, then its largest value. Rows of unknown countries are left out.
    """
    fetched = payloads.select(col("payload_id"), "fetched_at")
    known = harmonize_country_codes(rows, countries).where("iso3 IS NOT NULL").join(fetched, "payload_id")
    return (known.groupBy("indicator_code", "iso3", "year")
            .agg(F.max(F.struct("fetched_at", "payload_id", "value")).alias("last"))
            .select("indicator_code", "iso3", "year", F.lit(None).cast("string").alias("area_code"), "last.value"))


def pivot_indicators(store: DataFrame, codes: Sequence[str], keys=("iso3", "year"),
                     min_year: int = 1900, max_year: int = 2026) -> DataFrame:
    """National current values as a wide panel, one column per indicator code.

    The code list fixes the output columns, so no job is needed to discover
    them; codes outside the list are left out.
    """
    national = store.where(col("area_code").isNull() & col("year").between(min_year, max_year))
    return national.groupBy(*keys).agg(*[
        F.max(F.when(col("indicator_code") == c, col("value"))).cast("double")
        .alias(indicator_column(c)) for c in codes])


def source_agreement(obs: DataFrame, countries: DataFrame) -> DataFrame:
    """How far apart the sources are that state a value for the same series-year.

    A source states its latest value (by ``collected_at``, then ``obs_id``).
    Series-years that one source states give no row. ``gap_pct`` is the gap in
    percent of the larger absolute value, 0 where both are 0.
    """
    rows = harmonize_country_codes(obs, countries).where(
        "iso3 IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
    stated = rows.groupBy(*SERIES_KEYS, "source").agg(
        F.max(F.struct("collected_at", "obs_id", "value"))["value"].alias("value"))
    larger = F.greatest(F.abs("lowest"), F.abs("highest"))
    return (stated.groupBy(*SERIES_KEYS).agg(
                F.count("source").alias("sources"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
                F.min(F.struct("value", "source"))["source"].alias("lowest_source"),
                F.min(F.struct(-F.col("value"), "source"))["source"].alias("highest_source"))
            .where("sources > 1")
            .withColumn("gap_pct", F.when(larger == 0, 0.0).otherwise(
                100 * (F.col("highest") - F.col("lowest")) / F.nullif(larger, F.lit(0.0)))))


LINE_COLUMNS = ("line_id", "edition", "iso3", "country", "year")


def country_slice(lines: DataFrame, countries: DataFrame, codes: Sequence[str] | None = ("QM",)) -> DataFrame:
    """Chosen countries of a wide indicator file, one row per line and indicator column.

    Without ``codes`` all known countries are chosen. ``codes`` and the file's codes may be two- or three-letter, in any case or
    padding. Cells that state no number give a null value and keep their row.
    """
    wanted = countries.select("iso3") if codes is None else harmonize_country_codes(
        lines.sparkSession.createDataFrame([(c,) for c in codes], "code string"), countries, "code").select("iso3")
    kept = (harmonize_country_codes(lines.withColumnRenamed("iso3", "code"), countries, "code")
            .join(wanted, "iso3", "left_semi"))
    cells = kept.unpivot(["line_id", "edition", "iso3", "year"], [c for c in lines.columns if c not in LINE_COLUMNS],
                         "column", "cell")
    return cells.select("line_id", "edition", F.lit("undp_file").alias("source"), "iso3", "year",
                        F.upper(F.translate("column", "_", ".")).alias("indicator_code"),
                        parse_number(col("cell")).alias("value"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the series operators above return, used by tests.

_LOOKUP = """(SELECT upper(iso3) AS code, iso3, country_name FROM country_codes
  UNION ALL SELECT upper(iso2), iso3, country_name FROM country_codes)"""

HARMONIZE_COUNTRY_CODES_SQL = f"""
SELECT o.obs_id, o.country_code AS code_in, l.iso3, l.country_name
FROM observations o LEFT JOIN {_LOOKUP} l ON upper({_q.trim('o.country_code')}) = l.code
"""

CURRENT_VALUES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM observations),
h AS (SELECT d.*, l.iso3 FROM d JOIN {_LOOKUP} l ON upper({_q.trim('d.country_code')}) = l.code
      WHERE d.year IS NOT NULL)
SELECT indicator_code, iso3, area_code, year,
       arg_max_null(CASE WHEN NOT isnan(value) THEN value END, (collected_at, obs_id)) AS value,
       arg_max(obs_id, (collected_at, obs_id)) AS obs_id,
       max(collected_at) AS collected_at, count(DISTINCT obs_id) - 1 AS revisions
FROM h GROUP BY ALL
"""

SOURCE_AGREEMENT_SQL = f"""
WITH s AS (SELECT indicator_code, iso3, area_code, year, source, arg_max(value, (collected_at, obs_id)) AS value
           FROM observations o JOIN {_LOOKUP} l ON upper({_q.trim('o.country_code')}) = l.code
           WHERE year IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT indicator_code, iso3, area_code, year, count(*) AS sources, min(value) AS lowest, max(value) AS highest,
       arg_min(source, (value, source)) AS lowest_source, arg_min(source, (-value, source)) AS highest_source,
       CASE WHEN greatest(abs(min(value)), abs(max(value))) = 0 THEN 0
            ELSE 100 * (max(value) - min(value)) / greatest(abs(min(value)), abs(max(value))) END AS gap_pct
FROM s GROUP BY ALL HAVING count(*) > 1
"""

COUNTRY_SLICE_SQL = f"""
SELECT line_id, edition, 'undp_file' AS source, l.iso3, year, upper(replace(name, '_', '.')) AS indicator_code,
       TRY_CAST({_q.trim('cell')} AS DOUBLE) AS value
FROM (SELECT * FROM wide_indicator_file UNPIVOT INCLUDE NULLS (cell FOR name IN
      (COLUMNS(* EXCLUDE (line_id, edition, iso3, country, year))))) w
JOIN {_LOOKUP} l ON upper({_q.trim('w.iso3')}) = l.code
WHERE l.iso3 IN (SELECT iso3 FROM country_codes WHERE iso2 = 'QM')
"""

SERIES_BREAKS_SQL = f"""
WITH s AS ({CURRENT_VALUES_SQL}),
l AS (SELECT indicator_code, iso3, area_code, year,
             lag(year) OVER w AS previous_year, value, lag(value) OVER w AS previous_value
      FROM s WHERE value IS NOT NULL
      WINDOW w AS (PARTITION BY indicator_code, iso3, area_code ORDER BY year))
SELECT *, 100 * (value - previous_value) / nullif(previous_value, 0) AS change FROM l
WHERE abs(100 * (value - previous_value) / nullif(previous_value, 0)) > 50
"""

GROWTH_RATES_SQL = f"""
WITH r AS (SELECT DISTINCT * REPLACE (upper({_q.trim('country_code')}) AS country_code)
           FROM (SELECT DISTINCT * FROM observations)
           WHERE value IS NOT NULL AND NOT isnan(value) AND value >= 0
             AND year BETWEEN 1900 AND 2026)
SELECT obs_id, indicator_code, country_code, area_code, year, value,
       100 * (value - lag(value) OVER w) / nullif(lag(value) OVER w, 0) AS growth,
       CASE WHEN count(*) OVER a >= 2 AND first_value(value) OVER a > 0
             AND last_value(value) OVER a > 0
            THEN 100 * (pow(last_value(value) OVER a / first_value(value) OVER a,
                            1.0 / (count(*) OVER a - 1)) - 1) END AS cagr
FROM r WINDOW w AS (PARTITION BY indicator_code, country_code, area_code
                    ORDER BY year, collected_at, obs_id),
  a AS (PARTITION BY indicator_code, country_code, area_code ORDER BY year, collected_at, obs_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

SERIES_COMPLETENESS_SQL = f"""
WITH o AS (
  SELECT DISTINCT l.iso3, indicator_code, year FROM observations ob
  JOIN {_LOOKUP} l ON upper({_q.trim('ob.country_code')}) = l.code
  WHERE area_code IS NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
    AND year BETWEEN 2015 AND 2024),
c AS (SELECT iso3, indicator_code, count(*) AS observed FROM o GROUP BY ALL)
SELECT k.iso3, i.indicator_code, 10 AS expected, coalesce(observed, 0) AS observed,
       100.0 * coalesce(observed, 0) / 10 AS completeness
FROM country_codes k CROSS JOIN indicator_catalog i
LEFT JOIN c ON c.iso3 = k.iso3 AND c.indicator_code = i.indicator_code
"""

CONSOLIDATE_THEMES_SQL = """
SELECT obs_id,
       CASE WHEN source IN ('wb_api', 'imf_api') THEN 'economic'
            WHEN source = 'who_api' THEN 'health' END AS theme,
       CASE WHEN source IN ('wb_api', 'imf_api', 'who_api') THEN source END AS data_source,
       source, indicator_code, country_code, year, value
FROM observations
"""
