"""The indicator store over batches, ingest with failed sources, and the geography numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from statloom.operators import cleaning
from statloom.plans import pipelines, queries, star
from statloom.sources import payloads as pl
from statloom.sources import web


def test_geography_ids_are_gapless_over_a_million_nodes(spark):
    n = 1_000_000
    panel = spark.range(0, n, 1, 16).select(
        (F.col("id") % 7).cast("string").alias("country_code"), (F.col("id") % 77).cast("string").alias("region"),
        (F.col("id") % 7700).cast("string").alias("department"), F.col("id").cast("string").alias("commune"))
    nodes = star.dim_geography(panel)
    total = n + 7700 + 77 + 7
    row = nodes.agg(F.count("*"), F.count_distinct("geo_id"), F.min("geo_id"), F.max("geo_id"),
                    F.count_if(F.col("parent_id") >= F.col("geo_id"))).first()
    assert tuple(row) == (total, total, 1, total, 0)


@pytest.fixture()
def batches(spark, odd_dir, tmp_path):
    """Folders with the observations up to and from each cut; a cut can split equal times."""
    obs = spark.read.parquet(f"{odd_dir}/observations.parquet").cache()
    order = [r.obs_id for r in obs.select("obs_id", "collected_at").orderBy("collected_at", "obs_id").collect()]
    place = {o: i * 3 // len(order) for i, o in enumerate(order)}
    rows = obs.toPandas()
    rows["part"] = [place[o] for o in rows["obs_id"]]
    # A copy of the last row of the first part arrives again with the second.
    again = rows[rows.part == 0].sort_values("collected_at").tail(1).assign(part=1)
    folders = []
    for part in range(3):
        folder = tmp_path / f"batch{part}"
        own = rows[rows.part == part]
        frames = [own, again] if part == 1 else [own]
        for i, frame in enumerate(frames):
            (obs.join(spark.createDataFrame([(int(o),) for o in set(frame.obs_id)], "obs_id long"), "obs_id",
                      "left_semi").select(*obs.columns).write.mode("append").parquet(f"{folder}/observations.parquet"))
        spark.read.parquet(f"{odd_dir}/country_codes.parquet").write.parquet(f"{folder}/country_codes.parquet")
        folders.append(str(folder))
    return folders


def test_batches_add_up_in_one_store(spark, odd_dir, batches, tmp_path):
    store = str(tmp_path / "store")
    for folder in batches:
        merged = queries.refresh_indicator_store(spark, folder, store)
    whole = queries.refresh_indicator_store(spark, odd_dir)
    assert merged.columns == whole.columns
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_an_unreadable_store_is_not_taken_for_a_missing_one(spark, odd_dir, tmp_path):
    (tmp_path / "store").mkdir()
    with pytest.raises(AnalysisException):
        queries.refresh_indicator_store(spark, odd_dir, str(tmp_path / "store"))


PAYLOADS = "payload_id long, url string, source_name string, body string, fetched_at timestamp_ntz"
AT = dt.datetime(2025, 1, 1)
PLACE = '{"elements": [{"id": 1, "lat": 1.5, "lon": 2.5, "tags": {"name": "Aville", "place": "town"}}]}'
ENTRIES = '{"value": [{"IndicatorCode": "X", "SpatialDim": "QMO", "TimeDim": 2020, "NumericValue": 4}]}'


@pytest.mark.parametrize("usable", [False, True])
def test_ingest_goes_on_when_sources_have_nothing_usable(spark, tmp_path, usable):
    rows = [(1, "u", "wb_api", "<html>", AT), (2, "u", "imf_api", None, AT),
            (3, "u", "who_api", ENTRIES if usable else "{", AT), (4, "u", "osm_places", PLACE, AT)]
    spark.createDataFrame(rows, PAYLOADS).write.parquet(f"{tmp_path}/api_payloads.parquet")
    page = "<table><tr><th>a</th><th>b</th></tr><tr><td>1</td><td>2</td></tr></table>"
    spark.createDataFrame([(1, "http://a.b/c", "s", page, AT)],
                          "page_id long, url string, source_name string, html string, fetched_at timestamp_ntz"
                          ).write.parquet(f"{tmp_path}/web_pages.parquet")
    out = str(tmp_path / "out")
    assert pipelines.ingest_run(spark, str(tmp_path), out).count() == usable
    assert spark.read.parquet(f"{out}/clean/places").count() == 1
    assert spark.read.parquet(f"{out}/raw/web_tables").count() == 2
    assert spark.read.parquet(f"{out}/rejects/indicators").count() == 3 - usable
    failed = {r.operation for r in spark.read.parquet(f"{out}/run_log").where("error IS NOT NULL").collect()}
    assert failed == {"ingest:wb_api", "ingest:imf_api"} | (set() if usable else {"ingest:who_api"})


def test_only_whole_bodies_count_as_json(spark):
    bodies = {'{"a":1} xyz': "unknown", "123 abc": "unknown", '"a",1\n"b",2': "csv", '{"a":1,"a":2}': "json",
              '{"a":[1,{"b":null}]}\n': "json", " 12 ": "json", '{"a":1}]': "unknown", '{"a":1}} ': "unknown",
              "1],[2": "unknown", "{'a':1}": "unknown", "null": "json", '{"a":1': "unknown", "": "empty"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.kind for r in df.select("body", pl.content_class(F.col("body")).alias("kind")).collect()} == bodies
    rows = spark.createDataFrame([(1, "u", "who_api", ENTRIES + " x", AT), (2, "u", "who_api", ENTRIES, AT)], PAYLOADS)
    parsed, rejects = pl.parse_indicator_payloads(rows)
    assert [r.payload_id for r in parsed.collect()] == [2]
    assert [(r.payload_id, r.reason) for r in rejects.collect()] == [(1, "not json")]


def test_headers_are_named_and_unique(spark):
    labels = ["Pop", "Pop", "Pop 2", None, " ", "GDP ($ US)", "Année", "pop"]
    df = spark.createDataFrame([(1, 0, i, h) for i, h in enumerate(labels)],
                               "page_id long, table_index int, column_index int, header string")
    rows = cleaning.standardize_table_headers(df).orderBy("column_index").collect()
    assert [r.header for r in rows] == labels
    assert [r.column_name for r in rows] == ["pop", "pop_2", "pop_2_2", "col_3", "col_4", "gdp_us", "année", "pop_3"]


def test_impossible_dates_are_text(spark):
    cells = [("bad", "2020-13-45"), ("good", "2020-12-31"), ("zone", "2020-12-31T10:00:00Z"),
             ("offset", "2020-12-31 10:00:00+02:00"), ("hour", "2020-12-31T25:00"), ("number", "12.5")]
    got = {r.c: r.inferred_type for r in cleaning.infer_column_types(
        spark.createDataFrame(cells, "c string, value string"), ["c"]).collect()}
    assert got == {"bad": "text", "good": "datetime", "zone": "datetime", "offset": "datetime", "hour": "text",
                   "number": "numeric"}


def test_one_malformed_link_leaves_the_others():
    html = '<a href="http://[bad/b.csv">x</a><a href="c.csv">y</a>'
    assert web.data_links(html, "http://a.b/d/") == [("http://[bad/b.csv", "csv"), ("http://a.b/d/c.csv", "csv")]
