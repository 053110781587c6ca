"""Shared steps of jobs that run in several stages."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from statloom.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder and read back.

    Later stages then start from files that every executor can read, so losing
    an executor repeats at most one stage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished stages.

    Spark removes a shuffle's files when the driver has garbage collected the
    plan that made them. A job with several large shuffles asks for that between
    stages, so that its disk use is that of the largest stage and not their sum.
    The plan of the very last job is still in use and keeps its files.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
