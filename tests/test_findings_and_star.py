"""Findings, labels, distributions, reports and the star join on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from statloom.operators import aggregates, cleaning, measures, quality, series
from statloom.plans import findings, pipelines, star

STARTED = dt.datetime(2025, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def disparities(spark):
    levels = [("A", "gdp", 60.0, "high", "r1"), ("A", "life_expectancy", 55.0, "high", "r2"),
              ("B", "gdp", 60.0, "high", "r3"), ("B", "surface_area_km2", 50.0, "high", "r1"),
              ("C", "gdp", 45.0, "high", None), ("D", "gdp", 40.0, "high", "r9")]
    levels += [("A", f"m{i}", 16.0 + i, "moderate", "r1") for i in range(4)] + [("A", "n", 3.0, "low", "r1"),
                                                                              ("A", "o", None, "low", None)]
    return spark.createDataFrame(levels, "country_code string, indicator string, coefficient_variation double, "
                                         "disparity_level string, worst_region string")


def test_disparity_digest_takes_the_widest_of_each_level(disparities):
    got = {(r.disparity_level, r.position): (r.country_code, r.indicator)
           for r in findings.disparity_digest(disparities).collect()}
    assert got == {("high", 1): ("A", "gdp"), ("high", 2): ("B", "gdp"), ("high", 3): ("A", "life_expectancy"),
                   ("high", 4): ("B", "surface_area_km2"), ("high", 5): ("C", "gdp"), ("moderate", 1): ("A", "m3"),
                   ("moderate", 2): ("A", "m2"), ("moderate", 3): ("A", "m1")}


def test_actions_by_theme_keep_the_order_of_the_list(spark, disparities):
    trends = spark.createDataFrame([("Z", "gdp", -9.0), ("Y", "gdp", -3.0), ("X", "gdp", -2.01), ("W", "gdp", None)],
                                   "country_code string, indicator string, avg_annual_growth double")
    actions = findings.priority_actions(trends, disparities)
    themes = {r.indicator: r.theme for r in actions.collect()}
    got = [(r.position, r.type, r.country_code) for r in findings.actions_by_theme(actions)
           .where(f"theme = '{themes['gdp']}'").orderBy("position").collect()]
    # -2.01 rounds to -2.0, which is no decline.
    assert got == [(1, "trend", "Y"), (2, "trend", "Z"), (3, "disparity", "A")]


def test_status_bands_at_their_borders(spark, disparities):
    growth = [5.01, 5.0, 2.0, -2.0, None]
    yoy = spark.createDataFrame([("A", "gdp", 2000 + i, g) for i, g in enumerate(growth)],
                                "country_code string, variable string, year int, yoy_growth double")
    rows = measures.status_bands(yoy, disparities).collect()
    assert [r.label for r in sorted((r for r in rows if r.kind == "growth"), key=lambda r: r.year)] == [
        "excellent", "good", "stable", "concerning", None]
    labels = {r.subject: r.label for r in rows if r.kind == "disparity" and r.country_code == "A"}
    assert (labels["gdp"], labels["m0"], labels["n"], labels["o"]) == ("high", "moderate", "low", None)


PANEL = "country_code string, region string, year int, total_population double, gdp double"


def test_priority_zones_are_below_the_mean_and_falling(spark):
    rows = [("A", "low", 2020, 10., 1.), ("A", "low", 2020, 10., 1.), ("A", "low", 2023, 15., 3.),
            ("A", "rising", 2020, 1., 1.), ("A", "rising", 2023, 2., 1.), ("A", "large", 2020, 900., 9.),
            ("A", "large", 2023, 800., 9.), ("A", "new", 2023, 1., 1.), ("A", "low", None, 1., 1.),
            ("A", "low", 2400, 1., 1.), ("B", "only", 2020, 9., 9.), ("B", "only", 2023, 8., 8.)]
    got = [tuple(r) for r in measures.priority_zones(spark.createDataFrame(rows, PANEL)).collect()]
    assert got == [("A", "low", "total_population", 15.0, 204.5, 20.0)]


def test_distribution_summary_matches_numpy(spark):
    values = [i / 10 for i in range(11)] + [0.3, 0.7, 0.6, 5.0]
    rows = [("A", "r", 2000, v, None) for v in values] + [("A", "s", 2000, 2.0, None), ("A", "s", 2000, None, None)]
    got = aggregates.distribution_summary(spark.createDataFrame(rows, PANEL)).where("variable = 'total_population'").collect()
    box = next(r for r in got if r.kind == "box" and r.region == "r")
    q1, median, q3 = np.percentile(values, [25, 50, 75])
    inside = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
    assert (box.q1, box.median, box.q3) == pytest.approx((q1, median, q3))
    assert (box.lo, box.hi, box.outliers, box["count"]) == (min(inside), max(inside), 1, len(values))
    bins = sorted((r.bin, r.lo, r.hi, r["count"]) for r in got if r.kind == "bin")
    assert [b[0] for b in bins] == list(range(1, 11)) and (bins[0][1], bins[-1][2]) == (0.0, 5.0)
    for i, lo, hi, count in bins:
        assert count == sum(lo <= v < hi or (i == 10 and v == hi) for v in [*values, 2.0])


def test_values_on_an_edge_fall_in_the_bin_that_starts_there(spark):
    rows = [("A", "r", 2000, 0.1 * i, None) for i in range(11)]
    got = aggregates.distribution_summary(spark.createDataFrame(rows, PANEL)).where("kind = 'bin'").collect()
    for r in got:
        assert r["count"] == sum(r.lo <= v[3] < r.hi or (r.bin == 10 and v[3] == r.hi) for v in rows)


def test_reports_list_each_finding_with_its_rule(spark):
    rows = [("A", "r", 2000, float(i % 5), 1.0) for i in range(40)] + [("A", "r", 2000, 1e6, 1.0)]
    report = quality.anomaly_report(spark.createDataFrame(rows, PANEL), "panel", STARTED)
    found = {(r.variable, r.anomaly_type): (r.dataset, r["count"], r.percentage, r.timestamp) for r in report.collect()}
    assert found == {("total_population", kind): ("panel", 1, 2.44, STARTED) for kind in ("zscore", "iqr")}
    log = quality.methodology_log(report, STARTED).collect()
    steps = [r.step for r in log]
    assert steps.count("anomaly_detection") == 2 and {"derived_indicators", "aggregation"} <= set(steps)
    assert all(r.timestamp == STARTED and r.description for r in log)


def test_compact_table_narrows_without_changing_values(spark):
    rows = [("A", None, 2001, 3.0, 1.5), ("A", None, 2000, 4e9, 2.0), (None, None, None, 5.0, None)]
    table, decisions = cleaning.compact_table(spark.createDataFrame(rows, PANEL))
    types = dict(table.dtypes)
    assert decisions["region"] == "dropped" and "region" not in types
    assert types["total_population"] == "bigint" and types["gdp"] == "double"
    assert [tuple(r) for r in table.collect()] == [("A", 2000, 4_000_000_000, 2.0), ("A", 2001, 3, 1.5),
                                                   (None, None, 5, None)]


def test_pivot_indicators_keeps_national_values_of_listed_codes(spark):
    rows = [("A", 2000, None, "X.ONE", 1.0), ("A", 2000, None, "X.TWO", None), ("A", 2000, "c1", "X.TWO", 9.0),
            ("B", 2001, None, "Z.NOT", 7.0), ("B", 1850, None, "X.ONE", 7.0), ("B", None, None, "X.ONE", 7.0)]
    store = spark.createDataFrame(rows, "iso3 string, year int, area_code string, indicator_code string, value double")
    wide = series.pivot_indicators(store, ["X.TWO", "X.ONE"])
    assert wide.columns == ["iso3", "year", "x_two", "x_one"]
    assert sorted(map(tuple, wide.collect())) == [("A", 2000, None, 1.0), ("B", 2001, None, None)]


def test_star_join_places_every_value(spark):
    rows = [("panel", "A", 2000, "North", "D1", "C1", 5.0, None), ("panel", "A", 2000, "North", "D1", "C1", 5.0, None),
            ("panel", "A", 2001, "South", "D2", "C2", 6.0, 7.0), ("panel", "A", 2001, "South", None, "C3", 8.0, None),
            ("national", "A", 2002, None, None, None, None, 9.0), ("panel", "A", None, "North", "D1", "C1", 1.0, 1.0)]
    fact = spark.createDataFrame(rows, "data_source string, country_code string, year int, region string, "
                                       "department string, commune string, total_population double, gdp double")
    nodes = star.geo_nodes_with_path(fact)
    dims = {"time": star.dim_time(fact), "indicators": star.dim_indicators(fact), "geo_nodes": nodes}
    years = {r.year: r.year_id for r in dims["time"].collect()}
    names = {r.indicator_name: r.indicator_id for r in dims["indicators"].collect()}
    leaf = {r.commune: r.geo_id for r in nodes.where("depth = 4").collect()}
    north, south = sorted(leaf.values())
    people, gdp = names["total_population"], names["gdp"]

    def joined(**slices):
        return sorted(((r.year_id, r.geo_id, r.indicator_id, r.value)
                       for r in star.star_join(fact, dims, **slices).collect()), key=str)

    whole = [(years[2000], north, people, 5.0)] * 2 + [
        (years[2001], south, people, 6.0), (years[2001], south, gdp, 7.0), (years[2001], None, people, 8.0),
        (years[2002], None, gdp, 9.0)]
    assert joined() == sorted(whole, key=str)
    assert joined(first_year=2001, last_year=2001) == sorted(whole[2:5], key=str)
    region = nodes.where("depth = 2").orderBy("geo_id").first().geo_id
    assert joined(geo_id=region) == whole[:2]


def test_analysis_writes_every_output_it_lists(spark, odd_dir, scratch):
    listed = pipelines.analysis_run(spark, odd_dir, scratch).collect()
    assert len(listed) > 10
    folders = {name for _, names, _ in os.walk(scratch) for name in names}
    assert {r[0].rsplit("/", 1)[-1] for r in listed} <= folders


def test_long_texts_are_compared_by_digest(spark):
    long = "x" * 5000
    df = spark.createDataFrame([(1, long), (1, long), (1, long + "y"), (1, None), (1, None), (1, "")], "a int, t string")
    got = quality.dataset_summary({"t": df}).first()
    assert (got["rows"], got.duplicate_rows, got.has_nulls) == (6, 2, True)


def test_the_last_response_wins_and_columns_keep_their_order(spark):
    rows = [(1, "EC.GDP.CUR", "qa", 2020, 5.0), (2, "EC.GDP.CUR", "QAA", 2020, 3.0), (3, "EC.GDP.CUR", "QAA", 2020, 1.0),
            (3, "EC.GDP.CUR", "QAA", 2020, 2.0), (1, "DM.POP.TOTL", "QAA", 2021, 4.0), (3, "EC.GDP.CUR", "??", 2020, 9.0)]
    parsed = spark.createDataFrame(rows, "payload_id long, indicator_code string, country_code string, year int, value double")
    payloads = spark.createDataFrame([(i, STARTED + dt.timedelta(days=d)) for i, d in ((1, 0), (2, 1), (3, 1))],
                                     "payload_id long, fetched_at timestamp_ntz")
    countries = spark.createDataFrame([("QA", "QAA", "Aland")], "iso2 string, iso3 string, country_name string")
    wide = series.pivot_indicators(series.latest_responses(parsed, payloads, countries),
                                   series.in_column_order(["X.NEW", "EC.GDP.CUR", "DM.POP.TOTL"]))
    assert wide.columns == ["iso3", "year", "dm_pop_totl", "ec_gdp_cur", "x_new"]
    assert sorted(map(tuple, wide.collect())) == [("QAA", 2020, None, 2.0, None), ("QAA", 2021, 4.0, None, None)]


def test_refresh_publishes_what_was_collected(spark, odd_dir, scratch):
    fact = pipelines.refresh_run(spark, odd_dir, scratch)
    sources = {r.data_source: r["count"] for r in fact.groupBy("data_source").count().collect()}
    assert sources["commune_panel"] == spark.read.parquet(f"{odd_dir}/commune_panel.parquet").count()
    assert sources["national_indicators"] > 0
    assert {"ingest", "analysis", "star"} <= set(os.listdir(scratch)) and os.path.isdir(f"{scratch}/star/export/fact_table")
