"""Reading and writing the tables a job works on.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table.
CSV folders, as produced by spreadsheet-style tools, are read into a catalog
of DataFrames keyed by file stem. Outputs are Parquet, CSV or JSON Lines.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import col, nan_to_null

log = logging.getLogger(__name__)

# Tables of the indicator workload, as found in an input folder.
OBSERVATIONS = "observations"
PLACES = "places"
COMMUNE_PANEL = "commune_panel"
RUN_LOG = "run_log"
API_PAYLOADS = "api_payloads"
WEB_PAGES = "web_pages"
LANDED_FILES = "landed_files"
WIDE_INDICATOR_FILE = "wide_indicator_file"
COUNTRY_CODES = "country_codes"
INDICATOR_CATALOG = "indicator_catalog"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


# Texts come back as they were saved: quotes are doubled, line breaks and outer
# white space stay.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def save_layer(tables: Mapping[str, DataFrame], folder: str, collector: str, as_of) -> None:
    """Write each table as a CSV dataset with its collection time and collector.

    Empty text and NaN become null.
    """
    for name, df in tables.items():
        floats = [f.name for f in df.schema if f.dataType.typeName() in ("double", "float")]
        plain = df.withColumns({c: nan_to_null(col(c)) for c in floats})
        (stamp_provenance(plain, collector, as_of).write.options(**CSV_OPTIONS, quoteAll=True, emptyValue="")
         .csv(f"{folder}/{name}.csv"))


def _unusable(lines: DataFrame) -> str | None:
    """Why a dataset can't be loaded, if it can't."""
    found = lines.agg(F.count("value").alias("lines"), F.count_if(~F.is_valid_utf8("value")).alias("bad")).first()
    return "empty" if not found.lines else "not UTF-8 text" if found.bad else None


def load_catalog(spark: SparkSession, folder: str, schemas: Mapping | None = None) -> dict[str, DataFrame]:
    """Every ``*.csv`` dataset of a folder, a file or a folder of part files, by its stem.

    Columns are text unless ``schemas`` has a schema for the stem. Empty datasets and
    those that aren't UTF-8 text are logged and left out. Only names reach the
    driver; the folder may be on any storage that Spark reads.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)).inputFiles()
    names = {unquote(m[1]) for path in listed if (m := re.search(r"/([^/]+)\.csv(/[^/]+)?$", path, re.I))}
    out: dict[str, DataFrame] = {}
    for name in sorted(names):
        path = f"{folder}/{name}.csv"
        if reason := _unusable(spark.read.text(path)):
            log.warning("%s is left out: %s", path, reason)
            continue
        reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
        out[name] = (reader.schema(schemas[name]) if schemas and name in schemas else reader).csv(path)
    return out


def load_layers(spark: SparkSession, layers: Mapping[str, str]) -> dict[str, DataFrame]:
    """``load_catalog`` over several folders, names prefixed by their layer."""
    return {f"{layer}_{name}": df for layer, folder in layers.items()
            for name, df in load_catalog(spark, folder).items()}


def filled_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position, rows and non-null cells, in one pass a table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(col(c)).alias(f"n{i}")
                                                           for i, c in enumerate(df.columns)])
        cells = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"), F.col("rows"),
                          F.col(f"n{i}").alias("non_null")) for i, c in enumerate(df.columns)]
        frames.append(counts.select(F.lit(name).alias("dataset"), F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, frames)


def stamp_provenance(df: DataFrame, collector: str, as_of) -> DataFrame:
    """Add the collection time and collector name to a copy being saved."""
    return df.withColumns({"collection_timestamp": F.lit(as_of).cast("timestamp_ntz"),
                           "collector": F.lit(collector)})


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a table as Parquet, CSV (with header) or JSON Lines."""
    w = df.write.mode(mode)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        w.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def rewritten(df: DataFrame, path: str) -> DataFrame:
    """The rows of ``df`` written as Parquet and read back, so that later steps start from files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BOM = "\ufeff"


def export_csv_with_bom(df: DataFrame, path: str) -> str:
    """CSV export for BI tools that expect a UTF-8 byte-order mark.

    Spark has no ``utf-8-sig`` encoding, so the mark is put in front of the first
    header name; every part file's header line then starts with it.
    """
    cols = df.columns
    renamed = df.toDF(*([BOM + cols[0]] + cols[1:])) if cols else df
    renamed.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path
