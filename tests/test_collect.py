"""Runs over all sources, with failing ones among them."""

from pyspark.sql import functions as F

from statloom.plans import pipelines, queries
from statloom.plans.collect import collect_all_sources
from statloom.sources import payloads as pl
from statloom.sources.tables import read_table


def fails(spark, base, work):
    raise ValueError("no such source")


def breaks_off(spark, base, work):
    return spark.range(100).select(F.when(F.col("id") > 90, F.raise_error(F.lit("broke off"))).otherwise("x").alias("v"))


def test_every_source_is_saved_and_fails_alone(spark, small_dir, scratch):
    own = {"broken": breaks_off, "none": fails, "who_api": fails, "mine": lambda spark, base, work: spark.range(7)}
    found = {r.source: r for r in collect_all_sources(spark, small_dir, own, f"{scratch}/run").collect()}
    indicators = queries.ingest_indicator_payloads(spark, small_dir)
    wanted = {"wb_api": indicators.where("source = 'wb_api'"), "imf_api": indicators.where("source = 'imf_api'"),
              "web_tables": queries.scrape_web_tables(spark, small_dir), "mine": spark.range(7),
              "linked_files": queries.collect_linked_files(spark, small_dir),
              "external_files": queries.read_mixed_files(spark, small_dir)}
    places = queries.ingest_places(spark, small_dir)
    wanted |= {s: places.where(F.col("source") == s) for s in pl.PLACE_SOURCES}
    for name, rows in wanted.items():
        assert (found[name].success, found[name].rows, found[name].error) == (True, rows.count(), None)
        saved = spark.read.parquet(f"{scratch}/run/tables/{name}")
        assert saved.count() == rows.count() and saved.where(F.col("collector") != name).isEmpty()
    assert found.keys() == wanted.keys() | {"undp_file", "broken", "none", "who_api"} and found["undp_file"].success
    assert all((found[n].success, found[n].rows) == (False, 0) and found[n].error for n in ("broken", "none", "who_api"))
    assert spark.read.parquet(f"{scratch}/run/run_log").count() == len(found)


def test_a_parser_of_ones_own_leaves_the_other_sources(spark, small_dir, scratch):
    def broken(payloads):
        return payloads.select(F.raise_error(F.lit("unreadable")).cast("long").alias("payload_id"))

    def mine(payloads):
        return payloads.select("payload_id", F.lit("A.B").alias("indicator_code"), F.lit(None).alias("indicator_name"),
                               F.lit("QMO").alias("country_code"), F.lit(None).alias("country_name"),
                               F.lit(2020).alias("year"), F.col("payload_id").alias("value"))

    pipelines.ingest_run(spark, small_dir, f"{scratch}/run", {"imf_api": broken, "osm_admin": mine})
    log = {r.operation: r for r in spark.read.parquet(f"{scratch}/run/run_log").collect()}
    landed = read_table(spark, small_dir, "api_payloads")
    assert not log["ingest:imf_api"].success and "unreadable" in log["ingest:imf_api"].error
    assert log["ingest:osm_admin"].items == landed.where("source_name = 'osm_admin'").count()
    wanted = queries.ingest_indicator_payloads(spark, small_dir)
    for name in ("wb_api", "who_api"):
        assert log[f"ingest:{name}"].items == wanted.where(F.col("source") == name).count() > 0
