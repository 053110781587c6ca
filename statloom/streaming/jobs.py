"""Structured Streaming jobs over landed tables.

Each job reads its input folder as a file stream and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off: file sinks
commit each micro-batch exactly once, and the metrics job keeps its
per-operation totals in the state store. ``trigger(availableNow=True)``
processes what has landed and stops, which is how a scheduled refresh runs
them; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import col
from statloom.operators.cleaning import clean_text, filter_geo_rows
from statloom.operators.quality import metrics_output
from statloom.sources.payloads import parse_indicator_payloads

GEO_COLUMNS = ["osm_id", "name", "latitude", "longitude", "data_type", "place_type",
               "population", "country_code"]


def _base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _is_single_file(batch: DataFrame, path: str) -> bool:
    """Whether a table path names one file rather than a folder of parts:
    a single file is the only input file and carries the path's own name."""
    files = batch.inputFiles()
    return len(files) == 1 and _base_name(files[0]) == _base_name(path)


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream, with the schema taken from the files.

    A table folder is watched for new files. A table stored as a single file
    is watched through its parent folder, filtered to that file name.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not _is_single_file(batch, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(writer, checkpoint: str, available_now: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def stream_geo_filter(spark: SparkSession, places_path: str, out_path: str, checkpoint: str,
                      available_now: bool = True):
    """Trim text and keep valid places, appending them to a Parquet table."""
    kept = filter_geo_rows(clean_text(read_stream(spark, places_path))).select(*GEO_COLUMNS)
    return _run(kept.writeStream.format("parquet").outputMode("append")
                .option("path", out_path), checkpoint, available_now)


def stream_indicator_payloads(spark: SparkSession, payloads_path: str, out_path: str,
                              rejects_path: str, checkpoint: str, available_now: bool = True):
    """Parse landed indicator payloads as they arrive into rows and rejects.

    Two queries share the source, each with its own checkpoint and file sink,
    so each output is committed exactly once per micro-batch.
    """
    rows, rejects = parse_indicator_payloads(read_stream(spark, payloads_path))
    q1 = _run(rows.writeStream.format("parquet").outputMode("append").option("path", out_path),
              f"{checkpoint}/rows", available_now)
    q2 = _run(rejects.writeStream.format("parquet").outputMode("append")
              .option("path", rejects_path), f"{checkpoint}/rejects", available_now)
    return [q1, q2]


def _duration():
    start_us = F.unix_micros(col("start").cast("timestamp"))
    end_us = F.unix_micros(col("end").cast("timestamp"))
    return F.when(end_us >= start_us, (end_us - start_us) / 1e6)


def run_metric_state(log: DataFrame, by: str = "operation") -> DataFrame:
    """Per-operation running totals, the state the streaming job keeps."""
    d = _duration()
    return log.groupBy(by).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(col("success")).alias("successes"),
        F.count_if(~col("success")).alias("failures"), F.sum(d).alias("total_seconds"),
        F.count(d).alias("timed_runs"), F.sum("items").alias("items"))


def metrics_from_state(state: DataFrame, by: str = "operation") -> DataFrame:
    """Finished metrics, per operation and overall, from per-operation totals."""
    total = state.agg(F.lit(None).cast("string").alias(by), F.sum("runs").alias("runs"),
                      F.sum("successes").alias("successes"), F.sum("failures").alias("failures"),
                      F.sum("total_seconds").alias("total_seconds"),
                      F.sum("timed_runs").alias("timed_runs"), F.sum("items").alias("items"))
    both = state.unionByName(total)
    both = both.select(by, F.col("runs").cast("long").alias("runs"),
                       F.col("successes").cast("long").alias("successes"),
                       F.col("failures").cast("long").alias("failures"), "total_seconds",
                       (F.col("total_seconds") / F.nullif(F.col("timed_runs"), F.lit(0)))
                       .alias("mean_seconds"),
                       F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items"))
    return metrics_output(both, by)


def stream_run_metrics(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                       available_now: bool = True):
    """Keep run metrics current as run-log rows arrive.

    The per-operation totals live in the state store (bounded by the number
    of operations); each micro-batch rewrites the small metrics table from
    the complete state, which makes the write idempotent on replay.
    """
    state = run_metric_state(read_stream(spark, log_path))

    def publish(batch: DataFrame, batch_id: int):
        metrics_from_state(batch).write.mode("overwrite").parquet(out_path)

    return _run(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint,
                available_now)


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
