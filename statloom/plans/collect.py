"""One run over every landed source and any sources of the caller's own.

A source is a function of the session, the input folder and a working folder that
returns its rows. Each source is parsed, saved and logged by itself, so one that
fails leaves the others as they are.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.plans import queries
from statloom.session import new_run_dir
from statloom.sources import payloads as pl
from statloom.sources.tables import API_PAYLOADS, read_table, stamp_provenance, write_table

log = logging.getLogger(__name__)

Source = Callable[[SparkSession, str, str], DataFrame]
LOG_SCHEMA = ("source string, start timestamp_ntz, end timestamp_ntz, items bigint, success boolean, error string")


def _payloads(spark: SparkSession, base: str, work: str, name: str) -> DataFrame:
    """Rows of one API or map service; its unusable responses go to the working folder."""
    own = read_table(spark, base, API_PAYLOADS).where(F.col("source_name") == name)
    parse = pl.parse_place_payloads if name in pl.PLACE_SOURCES else pl.parse_indicator_payloads
    rows, rejects = parse(own)
    write_table(rejects, f"{work}/rejects")
    return rows


def _countries(spark: SparkSession, base: str, work: str) -> DataFrame:
    return queries.country_slice(spark, base, None)


SOURCES: dict[str, Source] = {
    **{name: partial(_payloads, name=name) for name in (*pl.INDICATOR_SOURCES, *pl.PLACE_SOURCES)},
    "web_tables": queries.scrape_web_tables,
    "linked_files": queries.collect_linked_files,
    "undp_file": _countries,
    "external_files": queries.read_mixed_files,
}


def collect_all_sources(spark: SparkSession, base: str, own: Mapping[str, Source] | None = None,
                        out: str | None = None) -> DataFrame:
    """Parse and save every source; one row per source with its outcome.

    Tables go to ``tables/<source>``, stamped with the time of the run and the
    source's name, what could not be used to ``work/<source>/rejects``, and the
    outcomes to ``run_log``. ``own`` adds sources, or replaces those of the same name.
    Returns ``source``, ``success``, ``rows`` and ``error``.
    """
    out, started = out or new_run_dir(spark, "collected"), dt.datetime.now().replace(microsecond=0)
    outcomes = []
    for name, source in {**SOURCES, **(own or {})}.items():
        begun, path, rows, error = dt.datetime.now(), f"{out}/tables/{name}", 0, None
        try:
            write_table(stamp_provenance(source(spark, base, f"{out}/work/{name}"), name, started), path)
            rows = spark.read.parquet(path).count()
        except Exception as exc:  # Whatever a source raises, the others still run.
            log.warning("source %s failed: %s", name, exc)
            error = str(exc)
        outcomes.append((name, begun, dt.datetime.now(), rows, error is None, error))
    write_table(spark.createDataFrame(outcomes, LOG_SCHEMA), f"{out}/run_log")
    return spark.read.parquet(f"{out}/run_log").select("source", "success", F.col("items").alias("rows"), "error")
