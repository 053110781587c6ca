"""Named queries over an input folder of landed tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that must also
persist tables write them under a fresh folder below the session's
checkpoint root and return the table they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import clean_str, col, double_columns, norm_key
from statloom.operators import aggregates as agg
from statloom.operators import cleaning, correlation, forecast, measures, quality, series
from statloom.operators import places as settlements
from statloom.operators.cleaning_rules import CleaningRules
from statloom.plans import findings, star
from statloom.session import new_run_dir
from statloom.sources import payloads as pl
from statloom.sources import files, web
from statloom.sources.tables import (API_PAYLOADS, COMMUNE_PANEL, COUNTRY_CODES,
                                    INDICATOR_CATALOG, LANDED_FILES, OBSERVATIONS, PLACES, RUN_LOG, WEB_PAGES,
                                    WIDE_INDICATOR_FILE,
                                    read_table, write_table)

PROFILE_TABLES = (OBSERVATIONS, PLACES, COMMUNE_PANEL)
ALL_TABLES = (OBSERVATIONS, PLACES, COMMUNE_PANEL, RUN_LOG, API_PAYLOADS, WEB_PAGES)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def panel(spark, base) -> DataFrame:
    return read_table(spark, base, COMMUNE_PANEL)


def observations(spark, base) -> DataFrame:
    return read_table(spark, base, OBSERVATIONS)


def places(spark, base) -> DataFrame:
    return read_table(spark, base, PLACES)


def _tables(spark, base, names):
    return {n: read_table(spark, base, n) for n in names}


def places_by_department(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every settlement with the nearest department of its country; writes totals per department."""
    out = out or new_run_dir(spark, "places_by_department")
    valid = cleaning.filter_geo_rows(places(spark, base)).dropDuplicates(["osm_id"])
    write_table(settlements.nearest_departments(valid), f"{out}/settlements")
    assigned = spark.read.parquet(f"{out}/settlements")
    write_table(settlements.department_totals(assigned), f"{out}/departments")
    return assigned.drop("population")


# ------------------------------------------------------------------ aggregates

def temporal_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return agg.temporal_aggregate(panel(spark, base))


def spatial_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return agg.spatial_aggregate(panel(spark, base))


def rollup_by_choice(spark: SparkSession, base: str, choice: dict[str, str] | None = None) -> DataFrame:
    return agg.rollup_by_choice(panel(spark, base), choice)


def multi_level_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return agg.multi_level_aggregate(panel(spark, base))


def spatial_distribution(spark: SparkSession, base: str) -> DataFrame:
    return agg.spatial_distribution(panel(spark, base))


def disparity_metrics(spark: SparkSession, base: str) -> DataFrame:
    return agg.disparity_metrics(panel(spark, base))


def gini(spark: SparkSession, base: str) -> DataFrame:
    return agg.gini(panel(spark, base))


def regional_disparities(spark: SparkSession, base: str) -> DataFrame:
    return agg.regional_disparities(panel(spark, base))


def key_trends(spark: SparkSession, base: str) -> DataFrame:
    return agg.key_trends(panel(spark, base))


def headline_measures(spark: SparkSession, base: str) -> DataFrame:
    return agg.headline_measures(panel(spark, base))


def temporal_trends(spark: SparkSession, base: str) -> DataFrame:
    return agg.temporal_trends(panel(spark, base))


def trend_band(spark: SparkSession, base: str) -> DataFrame:
    return agg.trend_band(panel(spark, base))


def distribution_summary(spark: SparkSession, base: str) -> DataFrame:
    return agg.distribution_summary(panel(spark, base))


# ------------------------------------------------------------------ correlation

def pearson_matrix(spark: SparkSession, base: str) -> DataFrame:
    return correlation.pearson_matrix(panel(spark, base))


def spearman_matrix(spark: SparkSession, base: str) -> DataFrame:
    return correlation.spearman_matrix(panel(spark, base))


def cross_dataset_correlation(spark: SparkSession, base: str) -> DataFrame:
    return correlation.cross_dataset_correlation(observations(spark, base), panel(spark, base))


def strong_correlations(spark: SparkSession, base: str, threshold: float | None = None
                        ) -> DataFrame:
    return correlation.strong_correlations(correlation.pearson_matrix(panel(spark, base)),
                                           threshold)


# ------------------------------------------------------------------ measures

def yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return measures.yoy_growth(panel(spark, base))


def cumulative_growth(spark: SparkSession, base: str) -> DataFrame:
    return measures.cumulative_growth(panel(spark, base))


def deviation_from_national(spark: SparkSession, base: str) -> DataFrame:
    return measures.deviation_from_national(panel(spark, base))


def regional_rank(spark: SparkSession, base: str) -> DataFrame:
    return measures.regional_rank(panel(spark, base))


def share_of_total(spark: SparkSession, base: str) -> DataFrame:
    return measures.share_of_total(panel(spark, base))


def status_bands(spark: SparkSession, base: str) -> DataFrame:
    p = panel(spark, base)
    return measures.status_bands(measures.yoy_growth(p), agg.regional_disparities(p))


def priority_zones(spark: SparkSession, base: str) -> DataFrame:
    return measures.priority_zones(panel(spark, base))


# ------------------------------------------------------------------ findings

def top_areas(spark: SparkSession, base: str) -> DataFrame:
    return findings.top_areas(agg.spatial_distribution(panel(spark, base)))


def _actions(spark, base, worst_first=False):
    p = panel(spark, base)
    return findings.priority_actions(agg.key_trends(p), agg.regional_disparities(p), worst_first)


def priority_actions(spark: SparkSession, base: str, worst_first: bool = False) -> DataFrame:
    return _actions(spark, base, worst_first).drop("_order")


def trend_digest(spark: SparkSession, base: str) -> DataFrame:
    return findings.trend_digest(agg.key_trends(panel(spark, base)))


def disparity_digest(spark: SparkSession, base: str) -> DataFrame:
    return findings.disparity_digest(agg.regional_disparities(panel(spark, base)))


def actions_by_theme(spark: SparkSession, base: str) -> DataFrame:
    return findings.actions_by_theme(_actions(spark, base))


def priority_regions(spark: SparkSession, base: str) -> DataFrame:
    return findings.priority_regions(agg.regional_disparities(panel(spark, base)))


# ------------------------------------------------------------------ indicators


def forecast_communes(spark: SparkSession, base: str) -> DataFrame:
    """Population and GDP of every commune for the five years after its latest one."""
    return forecast.forecast(panel(spark, base), "commune_code", ["total_population", "gdp"])


COMPOSITE_DEFAULT = {"life_expectancy": 1.0, "access_electricity": 1.0, "gdp": 1.0}


# ------------------------------------------------------------------ cleaning

def drop_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(places(spark, base), with_copies=True)


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_text(places(spark, base))


def drop_sparse_columns(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.null_shares(panel(spark, base))


def mask_outliers(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.mask_outliers(observations(spark, base)).select(
        "obs_id", "indicator_code", "value", "masked")


FILTERED_OBS = ["obs_id", "source", "indicator_code", "country_code", "area_code", "year",
                "value", "collected_at"]


def filter_indicator_rows(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.filter_indicator_rows(observations(spark, base)).select(*FILTERED_OBS)


GEO_OUT = ["osm_id", "name", "latitude", "longitude", "data_type", "place_type", "population",
           "country_code"]


def filter_geo_rows(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.filter_geo_rows(places(spark, base)).select(*GEO_OUT)


def filter_valid_urls(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.filter_valid_urls(read_table(spark, base, WEB_PAGES)).select("page_id", "url")


def select_by_role(spark: SparkSession, base: str) -> DataFrame:
    p = panel(spark, base)
    return spark.createDataFrame(cleaning.column_roles(p), "column_name string, role string")


def compact_table(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.compact_table(panel(spark, base))[0]


def clean_observations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean the long indicator rows; writes the cleaned table and a per-source report.

    The deduplicated, trimmed rows are written first with their copies, so the outlier
    fences, the masking and the report read them rather than each repeating the ``distinct``.
    """
    out = out or new_run_dir(spark, "clean_observations")
    raw = observations(spark, base)
    write_table(cleaning.dedupe_text(cleaning.counted_rows(raw)), f"{out}/_deduped")
    flagged = cleaning.flag_observations(spark.read.parquet(f"{out}/_deduped"))
    write_table(cleaning.cleaned_rows(flagged), f"{out}/observations")
    write_table(cleaning.cleaning_summary(raw, flagged), f"{out}/cleaning_report")
    return spark.read.parquet(f"{out}/observations")


def clean_new_editions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean a file's later editions by the rules of its earlier ones; writes rules, cells and a report.

    The earlier editions are those up to half the largest number.
    """
    out = out or new_run_dir(spark, "clean_new_editions")
    lines = read_table(spark, base, WIDE_INDICATOR_FILE)
    half = (lines.agg(F.max("edition")).first()[0] or 0) / 2
    texts = cleaning.string_columns(lines)
    CleaningRules.fit(lines.where(F.col("edition") <= half), texts).save(spark, f"{out}/rules")
    rules = CleaningRules.load(spark, f"{out}/rules")
    write_table(rules.transform_cells(lines.where(F.col("edition") > half), ["line_id"]), f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    write_table(rules.report(cells), f"{out}/report")
    return cells


def cleaning_summary(spark: SparkSession, base: str) -> DataFrame:
    raw = observations(spark, base)
    return cleaning.cleaning_summary(raw, cleaning.clean_observations(raw))


def clean_commune_panel(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Standard cleaning of the panel; writes the panel and its cleaning report.

    The deduplicated, trimmed panel is written once and every later step
    reads it: the sparse-column shares, the outlier fences and the report
    would otherwise each repeat the full-table ``distinct``. Masked cells are
    counted as values present before masking (not null, not NaN) minus values
    present after it, from two scans, so the fences are computed only once.
    """
    out = out or new_run_dir(spark, "clean_commune_panel")
    p = panel(spark, base)
    write_table(cleaning.clean_text(p.distinct()), f"{out}/_deduped")
    deduped = spark.read.parquet(f"{out}/_deduped")
    kept, dropped = cleaning.drop_sparse_columns(deduped)
    measures = double_columns(kept)
    masked, _ = cleaning.mask_columns(kept, measures)
    write_table(masked, f"{out}/commune_panel")
    cleaned = spark.read.parquet(f"{out}/commune_panel")
    report = cleaning.masked_cell_counts(kept, cleaned, measures).select(
        F.lit("masked_cells").alias("item"), "column", F.col("masked_cells").alias("count"))
    dups = p.agg(F.count(F.lit(1)).alias("_n")).join(
        deduped.agg(F.count(F.lit(1)).alias("_d")), how="inner", on=F.lit(True)).select(
        F.lit("duplicates_removed").alias("item"), F.lit(None).cast("string").alias("column"),
        (F.col("_n") - F.col("_d")).alias("count"))
    drops = spark.createDataFrame([("column_dropped", c, 1) for c in dropped],
                                  "item string, column string, count bigint")
    write_table(dups.unionByName(report).unionByName(drops), f"{out}/cleaning_report")
    return cleaned


# ------------------------------------------------------------------ quality

def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.dataset_summary(_tables(spark, base, ALL_TABLES))


def completeness_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.completeness_summary(_tables(spark, base, ALL_TABLES))


def quality_issues(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_issues(_tables(spark, base, PROFILE_TABLES))


def data_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return quality.data_dictionary(_tables(spark, base, PROFILE_TABLES))


def approx_data_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return quality.data_dictionary(_tables(spark, base, PROFILE_TABLES), approx=True)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.column_profile(panel(spark, base), COMMUNE_PANEL)


def zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return quality.zscore_anomalies(panel(spark, base))


def iqr_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return quality.iqr_anomalies(panel(spark, base))


def outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.outlier_rows(panel(spark, base), ["country_code", "year", "region", "department", "commune",
                                                     "commune_code"])


def inconsistencies(spark: SparkSession, base: str) -> DataFrame:
    return quality.inconsistencies(panel(spark, base), COMMUNE_PANEL)


def anomaly_report(spark: SparkSession, base: str, started: dt.datetime | None = None
                   ) -> DataFrame:
    return quality.anomaly_report(panel(spark, base), COMMUNE_PANEL, started or _now())


def methodology_log(spark: SparkSession, base: str, started: dt.datetime | None = None
                    ) -> DataFrame:
    t = started or _now()
    return quality.methodology_log(quality.anomaly_report(panel(spark, base), COMMUNE_PANEL, t), t)


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    return quality.run_metrics(read_table(spark, base, RUN_LOG))


# ------------------------------------------------------------------ series

def harmonize_country_codes(spark: SparkSession, base: str) -> DataFrame:
    h = series.harmonize_country_codes(observations(spark, base),
                                       read_table(spark, base, COUNTRY_CODES))
    return h.select("obs_id", F.col("country_code").alias("code_in"), "iso3",
                    F.col("lookup_name").alias("country_name"))


def current_values(spark: SparkSession, base: str) -> DataFrame:
    return series.current_values(observations(spark, base), read_table(spark, base, COUNTRY_CODES))


def refresh_indicator_store(spark: SparkSession, base: str, store: str | None = None
                            ) -> DataFrame:
    """Merge the observations into the current-value store and return it.

    ``store`` is a folder that holds one sub-folder per version. Each call reads
    the newest version and writes the next, so batches given in collected_at
    order add up to one call over all of them. Without ``store`` a new one is
    built in the run's own folder.
    """
    countries, obs = read_table(spark, base, COUNTRY_CODES), observations(spark, base)
    store = (store or f"{new_run_dir(spark, 'indicator_store')}/store").rstrip("/")
    try:
        versions = spark.read.parquet(store)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        version, merged = 1, series.store_state(obs, countries)
    else:
        newest = versions.agg(F.max("version")).first()[0]
        version = newest + 1
        merged = series.merge_store(versions.where(F.col("version") == newest).drop("version"), obs, countries)
    target = write_table(merged, f"{store}/version={version}")
    return spark.read.parquet(target).select(*series.STORE_COLUMNS)


def series_breaks(spark: SparkSession, base: str) -> DataFrame:
    return series.series_breaks(current_values(spark, base))


def fill_series_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing years inside every indicator series, filled along a straight line."""
    return series.fill_gaps(current_values(spark, base))


def source_agreement(spark: SparkSession, base: str) -> DataFrame:
    return series.source_agreement(observations(spark, base), read_table(spark, base, COUNTRY_CODES))


def country_slice(spark: SparkSession, base: str, codes: tuple[str, ...] | None = ("QM",)) -> DataFrame:
    return series.country_slice(read_table(spark, base, WIDE_INDICATOR_FILE),
                                read_table(spark, base, COUNTRY_CODES), codes)


def growth_rates(spark: SparkSession, base: str) -> DataFrame:
    return series.growth_rates(observations(spark, base))


def series_completeness(spark: SparkSession, base: str) -> DataFrame:
    return series.series_completeness(observations(spark, base),
                                      read_table(spark, base, COUNTRY_CODES),
                                      read_table(spark, base, INDICATOR_CATALOG))


def consolidate_themes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Theme-tag the indicator rows; writes one table per theme."""
    out = out or new_run_dir(spark, "themes")
    themed = series.consolidate_themes(observations(spark, base))
    themed.where(F.col("theme").isNotNull()).write.mode("overwrite").partitionBy("theme") \
        .parquet(f"{out}/themes")
    return themed.select("obs_id", "theme", "data_source", "source", "indicator_code",
                         "country_code", "year", "value")


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    return series.union_sources({OBSERVATIONS: observations(spark, base),
                                 PLACES: places(spark, base)})


def catalog_codes(spark: SparkSession, base: str) -> list[str]:
    """Indicator codes of the catalog (a small, fixed table) in column order."""
    rows = read_table(spark, base, INDICATOR_CATALOG).select("indicator_code").collect()
    return series.in_column_order([r.indicator_code for r in rows])


def pivot_indicators(spark: SparkSession, base: str) -> DataFrame:
    return series.pivot_indicators(current_values(spark, base), catalog_codes(spark, base))


# ------------------------------------------------------------------ star schema

def fact_table(spark: SparkSession, base: str) -> DataFrame:
    return join_panels(panel(spark, base), pivot_indicators(spark, base))


def join_panels(communes: DataFrame, national: DataFrame) -> DataFrame:
    """The fact table of the commune panel and a wide national panel."""
    return star.fact_table({"commune_panel": communes,
                            "national_indicators": national.withColumnRenamed("iso3", "country_code")})


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    return star.dim_time(fact_table(spark, base))


def dim_geography(spark: SparkSession, base: str) -> DataFrame:
    return star.dim_geography(panel(spark, base))


def dim_indicators(spark: SparkSession, base: str) -> DataFrame:
    return star.dim_indicators(fact_table(spark, base))


def indicator_theme(spark: SparkSession, base: str) -> DataFrame:
    return star.indicator_theme(star.dim_indicators(fact_table(spark, base)))


def star_join(spark: SparkSession, base: str, first_year: int | None = None,
              last_year: int | None = None, geo_id: int | None = None,
              category: str | None = None) -> DataFrame:
    fact = fact_table(spark, base)
    dims = {"time": star.dim_time(fact), "indicators": star.dim_indicators(fact),
            "geo_nodes": star.geo_nodes_with_path(panel(spark, base))}
    return star.star_join(fact, dims, first_year, last_year, geo_id, category)


def fact_coverage(spark: SparkSession, base: str) -> DataFrame:
    return star.fact_coverage(fact_table(spark, base))


# ------------------------------------------------------------------ sources

def classify_payloads(spark: SparkSession, base: str) -> DataFrame:
    return pl.classify_payloads(read_table(spark, base, API_PAYLOADS))


def flatten_json_payloads(spark: SparkSession, base: str) -> DataFrame:
    return pl.flatten_json(read_table(spark, base, API_PAYLOADS))


def _log_rows(spark, rows: DataFrame, sources, started, operation_prefix: str) -> DataFrame:
    """One run-log row per source with the items it produced."""
    names = spark.createDataFrame([(s,) for s in sources], "source string")
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("items"))
    ended = _now()
    return names.join(counts, "source", "left").select(
        F.concat(F.lit(operation_prefix), F.col("source")).alias("operation"),
        F.lit(started).cast("timestamp_ntz").alias("start"),
        F.lit(ended).cast("timestamp_ntz").alias("end"),
        F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items"),
        (F.coalesce(F.col("items"), F.lit(0)) > 0).alias("success"),
        F.when(F.coalesce(F.col("items"), F.lit(0)) == 0, F.lit("no usable payloads"))
        .alias("error"))


def ingest_indicator_payloads(spark: SparkSession, base: str, out: str | None = None
                              ) -> DataFrame:
    """Parse landed indicator responses; writes rows, rejects and run-log rows."""
    started = _now()
    out = out or new_run_dir(spark, "indicator_payloads")
    rows, rejects = pl.parse_indicator_payloads(read_table(spark, base, API_PAYLOADS))
    write_table(rows.select(*pl.INDICATOR_COLUMNS), f"{out}/indicators")
    write_table(rejects, f"{out}/rejects")
    written = spark.read.parquet(f"{out}/indicators")
    write_table(_log_rows(spark, written, pl.INDICATOR_SOURCES, started, "ingest:"),
                f"{out}/run_log", mode="append")
    return written


def ingest_places(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse landed map responses; writes places, one table per admin level, rejects."""
    out = out or new_run_dir(spark, "places")
    rows, rejects = pl.parse_place_payloads(read_table(spark, base, API_PAYLOADS))
    write_table(rows.select(*pl.PLACE_COLUMNS), f"{out}/all_places")
    written = spark.read.parquet(f"{out}/all_places")
    write_table(written.where(F.col("data_type") == "place"), f"{out}/places")
    written.where(F.col("data_type") != "place").write.mode("overwrite") \
        .partitionBy("data_type").parquet(f"{out}/admin_areas")
    write_table(rejects, f"{out}/rejects")
    return written


def scrape_web_tables(spark: SparkSession, base: str, out: str | None = None,
                      started: dt.datetime | None = None) -> DataFrame:
    """Extract page tables as long cells; writes the cells and failed pages."""
    out = out or new_run_dir(spark, "web_tables")
    write_table(web.page_cells(read_table(spark, base, WEB_PAGES)), f"{out}/parsed")
    cells, rejects = web.split_cells(spark.read.parquet(f"{out}/parsed"), started or _now())
    write_table(cells, f"{out}/cells")
    write_table(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/cells")


def read_tabular_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cells of downloaded CSV files and workbooks; writes them and the unusable files.

    The files are parsed once, into a table that both results are read from.
    """
    out = out or new_run_dir(spark, "tabular_files")
    write_table(files.file_cells(read_table(spark, base, LANDED_FILES)), f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_table(parsed.where("reason IS NULL").drop("reason"), f"{out}/cells")
    write_table(parsed.where("reason IS NOT NULL").select("file_id", "url", "reason"), f"{out}/rejects")
    return spark.read.parquet(f"{out}/cells")


def read_mixed_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Values of fetched CSV, workbook and JSON files; writes them and the unusable files."""
    out = out or new_run_dir(spark, "mixed_files")
    write_table(files.file_records(read_table(spark, base, LANDED_FILES)), f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_table(parsed.where("reason IS NULL").drop("reason"), f"{out}/records")
    write_table(parsed.where("reason IS NOT NULL").select("file_id", F.col("source").alias("url"), "reason"),
                f"{out}/rejects")
    return spark.read.parquet(f"{out}/records")


def collect_linked_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cells of the files behind every page's links; writes them and the links without a usable file.

    Only files that a link stands for are parsed, each once.
    """
    out = out or new_run_dir(spark, "linked_files")
    pages, landed = read_table(spark, base, WEB_PAGES), read_table(spark, base, LANDED_FILES)
    write_table(files.fetched_links(web.collect_data_links(pages), pages, landed), f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    write_table(files.file_cells(landed.join(links, "file_id", "left_semi")), f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_table(links.join(parsed.where("reason IS NULL"), "file_id").select(
        "page_id", "source_name", "position", "link", "file_id", "sheet", "row_index", "column_index", "header", "value"),
        f"{out}/cells")
    unusable = parsed.where("reason IS NOT NULL").select("file_id", "reason")
    write_table(links.join(unusable, "file_id", "left").where("file_id IS NULL OR reason IS NOT NULL").select(
        "page_id", "link", F.coalesce("reason", F.lit("never fetched")).alias("reason")), f"{out}/rejects")
    return spark.read.parquet(f"{out}/cells")


def _header_cells(spark, base):
    return web.page_cells(read_table(spark, base, WEB_PAGES)).where(F.col("error").isNull())


def standardize_table_headers(spark: SparkSession, base: str) -> DataFrame:
    heads = _header_cells(spark, base).select("page_id", "table_index", "column_index",
                                              "header").distinct()
    return cleaning.standardize_table_headers(heads)


def infer_scraped_column_types(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.infer_column_types(_header_cells(spark, base),
                                       ["page_id", "table_index", "column_index"])


def collect_data_links(spark: SparkSession, base: str) -> DataFrame:
    return web.collect_data_links(read_table(spark, base, WEB_PAGES))
