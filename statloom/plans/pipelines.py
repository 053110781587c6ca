"""End-to-end jobs: ingest landed sources, analyse the cleaned tables, publish
the star schema, and the streaming refreshes.

Each stage writes its tables under one run folder and later stages read them
back, which cuts lineage at stage boundaries: a lost executor recomputes at
most one stage from files in the shared folder. A failing source is recorded
in the run log and does not stop the others.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import aggregates as agg
from statloom.operators import cleaning, correlation, indicators, quality, series
from statloom.plans import findings, queries, star
from statloom.session import new_run_dir
from statloom.sources import payloads as pl
from statloom.sources import web
from statloom.sources.tables import (API_PAYLOADS, COMMUNE_PANEL, COUNTRY_CODES, OBSERVATIONS, PLACES, RUN_LOG,
                                    WEB_PAGES, export_csv_with_bom, read_table, write_table)
from statloom.streaming import jobs as streams

log = logging.getLogger(__name__)

T = TypeVar("T")
# Independent steps of a job that run side by side.
STEPS_AT_ONCE = 4

INGEST_COLUMNS = ["payload_id", "source", "theme", "data_source", "indicator_code",
                  "indicator_name", "country_code", "country_name", "year", "value"]

# Columns of parsed indicator rows, whatever source they come from.
RAW_SCHEMA = ("payload_id bigint, source string, indicator_code string, indicator_name string, country_code string, "
              "country_name string, year int, value double")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _indicator_rows(payloads: DataFrame, out: str) -> DataFrame:
    rows, rejects = pl.parse_indicator_payloads(payloads)
    write_table(rejects, f"{out}/rejects/indicators", mode="append")
    return rows


def ingest_run(spark: SparkSession, base: str, out: str | None = None,
               own: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Parse all landed sources, validate, clean, filter, summarise and consolidate.

    ``own`` adds parsers by source name, or replaces those of the library. A parser
    turns its source's payloads into rows with the columns of ``RAW_SCHEMA``. Each
    source is written by itself, so one that fails leaves the others' rows in place.
    """
    started = _now()
    out = out or new_run_dir(spark, "ingest")
    payloads = read_table(spark, base, API_PAYLOADS)
    logs = []

    parsers = {s: partial(_indicator_rows, out=out) for s in pl.INDICATOR_SOURCES} | dict(own or {})
    raw = spark.createDataFrame([], RAW_SCHEMA)
    for name, parse in parsers.items():
        t0, path, items, error = _now(), f"{out}/raw/indicators/source={name}", 0, None
        try:
            rows = parse(payloads.where(F.col("source_name") == name)).withColumn("source", F.lit(name))
            write_table(rows.select(*[F.col(f.name).cast(f.dataType) for f in raw.schema]), path)
            rows = spark.read.schema(raw.schema).parquet(path)
            items, raw = rows.count(), raw.union(rows)
            error = None if items else "no usable payloads"
        except Exception as exc:  # one failing source must not stop the run
            log.warning("source %s failed: %s", name, exc)
            error = str(exc)
        logs.append(_log_row(spark, f"ingest:{name}", t0, items, error is None, error))

    def collect(name: str, step: Callable[[], int]) -> DataFrame:
        t0 = _now()
        try:
            return _log_row(spark, f"ingest:{name}", t0, step(), True, None)
        except Exception as exc:  # one failing source must not stop the run
            log.warning("source %s failed: %s", name, exc)
            return _log_row(spark, f"ingest:{name}", t0, 0, False, str(exc))

    logs += _at_once([partial(collect, "places", lambda: _ingest_places(spark, payloads, out)),
                      partial(collect, "web_tables", lambda: _ingest_web(spark, base, out, started))])

    # Repeated rows are found once, for the checks before cleaning, the cleaning itself and its summary.
    write_table(cleaning.counted_rows(raw), f"{out}/_distinct")
    counted = spark.read.parquet(f"{out}/_distinct")
    write_table(quality.quality_issues({"indicators": raw}, checks={"indicators": quality.row_checks(counted)}),
                f"{out}/quality/before")
    flagged = cleaning.flag_observations(cleaning.dedupe_text(counted))
    cleaned = cleaning.cleaned_rows(flagged)
    themed = series.consolidate_themes(cleaned).select(*INGEST_COLUMNS)
    themed.write.mode("overwrite").parquet(f"{out}/clean/indicators")
    result = spark.read.parquet(f"{out}/clean/indicators")
    result.where(F.col("theme").isNotNull()).write.mode("overwrite").partitionBy("theme") \
        .parquet(f"{out}/themes")
    write_table(quality.row_checks(result), f"{out}/_checks")
    checks = {"indicators": spark.read.parquet(f"{out}/_checks")}
    reports = {
        "quality/after": lambda: quality.quality_issues({"indicators": result}, checks=checks),
        "reports/dataset_summary": lambda: quality.dataset_summary({"indicators": result}, checks),
        "reports/cleaning_summary": lambda: cleaning.cleaning_summary(raw, flagged),
        "reports/data_dictionary": lambda: quality.data_dictionary({"indicators": result}),
    }
    _at_once([partial(_write_made, make, out, name) for name, make in reports.items()])
    for frame in logs:
        write_table(frame, f"{out}/run_log", mode="append")
    return result


def _log_row(spark, operation, start, items, success, error):
    return spark.createDataFrame(
        [(operation, start, _now(), int(items), bool(success), error)],
        "operation string, start timestamp_ntz, end timestamp_ntz, items bigint, "
        "success boolean, error string")


def _ingest_places(spark, payloads, out) -> int:
    rows, rejects = pl.parse_place_payloads(payloads)
    write_table(rows.select(*pl.PLACE_COLUMNS), f"{out}/raw/places")
    write_table(rejects, f"{out}/rejects/places")
    placed = spark.read.parquet(f"{out}/raw/places")
    write_table(cleaning.filter_geo_rows(cleaning.clean_text(placed.distinct())),
                f"{out}/clean/places")
    return spark.read.parquet(f"{out}/clean/places").count()


def _ingest_web(spark, base, out, started) -> int:
    write_table(web.page_cells(read_table(spark, base, WEB_PAGES)), f"{out}/raw/web_parsed")
    cells, rejects = web.split_cells(spark.read.parquet(f"{out}/raw/web_parsed"), started)
    write_table(cells, f"{out}/raw/web_tables")
    write_table(rejects, f"{out}/rejects/web_tables")
    return spark.read.parquet(f"{out}/raw/web_tables").count()


def analysis_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Profiles, trends, spatial statistics, correlations, anomalies, derived
    indicators and roll-ups of the cleaned panel and observations.

    Returns one row per written output with its row count.
    """
    started = _now()
    out = out or new_run_dir(spark, "analysis")
    cleaned_panel, cleaned_obs = _at_once([
        lambda: queries.clean_commune_panel(spark, base, f"{out}/clean_panel"),
        lambda: queries.clean_observations(spark, base, f"{out}/clean_observations")])
    # Some steps run jobs of their own before they return a table, so the calls wait for their turn too.
    outputs = {
        "indicator_growth": lambda: series.growth_rates(cleaned_obs),
        "observation_profile": lambda: quality.column_profile(cleaned_obs, OBSERVATIONS),
        "spatial_distribution": lambda: agg.spatial_distribution(cleaned_panel),
        "panel_profile": lambda: quality.column_profile(cleaned_panel, COMMUNE_PANEL),
        "pearson_matrix": lambda: correlation.pearson_matrix(cleaned_panel),
        "anomaly_report": lambda: quality.anomaly_report(cleaned_panel, COMMUNE_PANEL, started),
        "temporal_trends": lambda: agg.temporal_trends(cleaned_panel),
        "inconsistencies": lambda: quality.inconsistencies(cleaned_panel, COMMUNE_PANEL),
        "regional_development_index": lambda: indicators.regional_development_index(cleaned_panel),
        "gdp_growth_rate": lambda: indicators.gdp_growth_rate(cleaned_panel),
        "population_growth_rate": lambda: indicators.population_growth_rate(cleaned_panel),
        "temporal_aggregate": lambda: agg.temporal_aggregate(cleaned_panel),
        "spatial_aggregate": lambda: agg.spatial_aggregate(cleaned_panel),
        "per_capita": lambda: indicators.per_capita(cleaned_panel),
    }
    findings_of = {
        "strong_correlations": lambda: correlation.strong_correlations(spark.read.parquet(f"{out}/pearson_matrix")),
        "methodology_log": lambda: quality.methodology_log(spark.read.parquet(f"{out}/anomaly_report"), started),
    }
    for group in (outputs, findings_of):
        _at_once([partial(_write_made, make, out, name) for name, make in group.items()])
    names = [*outputs, *findings_of]
    counts = [spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("output"), F.lit(f"{out}/{n}").alias("path"), "rows")
              for n in names]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _write_made(make: Callable[[], DataFrame], out: str, name: str) -> str:
    return write_table(make(), f"{out}/{name}")


def _at_once(steps: Sequence[Callable[[], T]]) -> list[T]:
    """Results of independent steps. A few run side by side, so that one's last tasks leave no core idle."""
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def publish_star(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the fact table, its dimensions and findings; write Parquet and
    export every non-empty table as CSV with a byte-order mark."""
    return _publish(queries.fact_table(spark, base), read_table(spark, base, COMMUNE_PANEL),
                    out or new_run_dir(spark, "star"))


def refresh_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Collect, analyse and publish in one run; returns the fact table.

    The national values come from the landed responses that the ingest job has
    just cleaned. A source that fails leaves its values out and stops nothing else.
    """
    out = out or new_run_dir(spark, "refresh")
    rows, _ = _at_once([lambda: ingest_run(spark, base, f"{out}/ingest"),
                        lambda: analysis_run(spark, base, f"{out}/analysis")])
    current = series.latest_responses(rows, read_table(spark, base, API_PAYLOADS),
                                      read_table(spark, base, COUNTRY_CODES))
    national = series.pivot_indicators(current, queries.catalog_codes(spark, base))
    panel = read_table(spark, base, COMMUNE_PANEL)
    return _publish(queries.join_panels(panel, national), panel, f"{out}/star")


def _publish(facts: DataFrame, panel: DataFrame, out: str) -> DataFrame:
    spark = facts.sparkSession
    write_table(facts, f"{out}/fact_table")
    fact = spark.read.parquet(f"{out}/fact_table")
    tables = {
        "dim_time": star.dim_time(fact),
        "dim_geography": star.dim_geography(panel),
        "dim_indicators": star.dim_indicators(fact),
        "key_trends": agg.key_trends(panel),
        "regional_disparities": agg.regional_disparities(panel),
    }
    _at_once([partial(write_table, df, f"{out}/{name}") for name, df in tables.items()])
    trends = spark.read.parquet(f"{out}/key_trends")
    disp = spark.read.parquet(f"{out}/regional_disparities")
    write_table(findings.priority_actions(trends, disp).drop("_order"),
                f"{out}/priority_actions")
    names = ["fact_table", *tables, "priority_actions"]
    written = {n: spark.read.parquet(f"{out}/{n}") for n in names}
    # One job finds the non-empty tables: each contributes at most one row.
    probes = [df.limit(1).select(F.lit(n).alias("name")) for n, df in written.items()]
    probe = probes[0]
    for p in probes[1:]:
        probe = probe.unionByName(p)
    non_empty = {r.name for r in probe.collect()}
    _at_once([partial(export_csv_with_bom, written[name], f"{out}/export/{name}") for name in names
              if name in non_empty])
    return fact


def stream_geo_filter(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_places")
    q = streams.stream_geo_filter(spark, f"{base}/{PLACES}.parquet", f"{out}/places",
                                  f"{out}/_progress")
    streams.await_all(q)
    return spark.read.parquet(f"{out}/places")


def stream_indicator_payloads(spark: SparkSession, base: str, out: str | None = None
                              ) -> DataFrame:
    out = out or new_run_dir(spark, "stream_payloads")
    qs = streams.stream_indicator_payloads(spark, f"{base}/{API_PAYLOADS}.parquet",
                                           f"{out}/indicators", f"{out}/rejects",
                                           f"{out}/_progress")
    streams.await_all(qs)
    return spark.read.parquet(f"{out}/indicators").select(*pl.INDICATOR_COLUMNS)


def stream_run_metrics(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream_metrics")
    q = streams.stream_run_metrics(spark, f"{base}/{RUN_LOG}.parquet", f"{out}/metrics",
                                   f"{out}/_progress")
    streams.await_all(q)
    return spark.read.parquet(f"{out}/metrics")
