"""Streaming jobs: input arriving in two parts, with a restart in between,
gives the same final result as the batch query over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff
from statloom.operators import cleaning, quality
from statloom.sources import payloads as pl
from statloom.streaming import jobs


def _split(spark, src: str, key: str, folder: str) -> tuple[str, str]:
    """Write the table as two Parquet files: rows below the key's median, then the rest."""
    df = spark.read.parquet(src)
    keys = sorted(r[0] for r in df.select(key).collect())
    cut = keys[len(keys) // 2]
    first = os.path.join(folder, "part_a")
    second = os.path.join(folder, "part_b")
    df.where(F.col(key) < cut).coalesce(1).write.parquet(first)
    df.where(F.col(key) >= cut).coalesce(1).write.parquet(second)
    return first, second


def _land(spark, part: str, inbox: str, name: str) -> None:
    """Move one part's data file into the watched folder under a new name."""
    data = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
    os.makedirs(inbox, exist_ok=True)
    os.replace(os.path.join(part, data), os.path.join(inbox, f"{name}.parquet"))


def _rows(df, cols):
    return sorted(map(str, (tuple(r) for r in df.select(*cols).collect())))


def test_run_metrics_stream_restart(spark, odd_dir, scratch):
    first, second = _split(spark, f"{odd_dir}/run_log.parquet", "log_id", scratch)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "metrics", "ckpt"))
    _land(spark, first, inbox, "a")
    jobs.await_all(jobs.stream_run_metrics(spark, inbox, out, ckpt))
    _land(spark, second, inbox, "b")
    jobs.await_all(jobs.stream_run_metrics(spark, inbox, out, ckpt))
    want = quality.run_metrics(spark.read.parquet(f"{odd_dir}/run_log.parquet"))
    cols = want.columns
    got = spark.read.parquet(out).select(*cols)
    problems = diff(got.toPandas(), want.toPandas())
    assert not problems, "\n".join(problems)


def test_payload_stream_restart(spark, odd_dir, scratch):
    first, second = _split(spark, f"{odd_dir}/api_payloads.parquet", "payload_id", scratch)
    inbox, out, rej, ckpt = (os.path.join(scratch, n)
                             for n in ("inbox", "rows", "rejects", "ckpt"))
    _land(spark, first, inbox, "a")
    jobs.await_all(jobs.stream_indicator_payloads(spark, inbox, out, rej, ckpt))
    _land(spark, second, inbox, "b")
    jobs.await_all(jobs.stream_indicator_payloads(spark, inbox, out, rej, ckpt))
    rows, rejects = pl.parse_indicator_payloads(
        spark.read.parquet(f"{odd_dir}/api_payloads.parquet"))
    assert _rows(spark.read.parquet(out), pl.INDICATOR_COLUMNS) == _rows(
        rows, pl.INDICATOR_COLUMNS)
    assert _rows(spark.read.parquet(rej), pl.REJECT_COLUMNS) == _rows(
        rejects, pl.REJECT_COLUMNS)


def test_geo_stream_restart(spark, odd_dir, scratch):
    first, second = _split(spark, f"{odd_dir}/places.parquet", "osm_id", scratch)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "places", "ckpt"))
    _land(spark, first, inbox, "a")
    jobs.await_all(jobs.stream_geo_filter(spark, inbox, out, ckpt))
    _land(spark, second, inbox, "b")
    jobs.await_all(jobs.stream_geo_filter(spark, inbox, out, ckpt))
    # A rerun with nothing new adds nothing.
    jobs.await_all(jobs.stream_geo_filter(spark, inbox, out, ckpt))
    places = spark.read.parquet(f"{odd_dir}/places.parquet")
    want = cleaning.filter_geo_rows(cleaning.clean_text(places)).select(*jobs.GEO_COLUMNS)
    assert _rows(spark.read.parquet(out), jobs.GEO_COLUMNS) == _rows(want, jobs.GEO_COLUMNS)
