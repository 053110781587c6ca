"""Rules of the operators checked on small tables built here, odd rows included.

Each test states a rule of one operator and checks it on rows whose answer is
known by hand, or against a brute-force computation in pandas.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from statloom.operators import aggregates as agg
from statloom.operators import cleaning, quality, series
from statloom.plans import findings, star
from statloom.sources import payloads as pl
from statloom.sources import web

PANEL_SCHEMA = (
    "country_code string, year int, region string, department string, commune string, "
    "commune_code string, total_population double, population_0_14 double, "
    "population_65_plus double, surface_area_km2 double, gdp double, enrolled_students double, "
    "school_age_population double, total_students double, total_teachers double, "
    "life_expectancy double, access_electricity double")
PANEL_COLUMNS = [c.split()[0] for c in PANEL_SCHEMA.split(", ")]
OBS_SCHEMA = ("obs_id bigint, source string, indicator_code string, indicator_name string, "
              "country_code string, country_name string, area_code string, area_name string, "
              "year int, value double, collected_at timestamp_ntz")
PAYLOAD_SCHEMA = "payload_id bigint, url string, source_name string, body string, " \
                 "fetched_at timestamp_ntz"
PAGE_SCHEMA = "page_id bigint, url string, source_name string, html string, " \
              "fetched_at timestamp_ntz"
T0 = dt.datetime(2025, 1, 1)


def panel(spark, rows):
    """Panel rows from dicts; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in PANEL_COLUMNS) for r in rows],
                                 PANEL_SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


# ------------------------------------------------------------------ statistics

def test_gini_examples(spark):
    rows = [{"country_code": "A", "year": 2020, "commune_code": str(i), "total_population": v}
            for i, v in enumerate([1.0, 2.0, 3.0, 4.0])]
    rows += [{"country_code": "B", "year": 2020, "commune_code": "b", "total_population": 5.0}] * 2
    rows += [{"country_code": "C", "year": 2031, "commune_code": "c", "total_population": 5.0}]
    out = by_key(agg.gini(panel(spark, rows)), "country_code", "year")
    assert out[("A", 2020)]["gini"] == pytest.approx(0.25)
    assert out[("B", 2020)]["gini"] == pytest.approx(0.0)
    assert out[("B", 2020)]["n"] == 2
    assert ("C", 2031) not in out


def test_key_trends_example(spark):
    rows = [{"country_code": "A", "year": y, "commune_code": "x", "gdp": v}
            for y, v in [(2019, 100.0), (2020, 110.0), (2021, 121.0)]]
    out = by_key(agg.key_trends(panel(spark, rows)), "country_code", "indicator")
    r = out[("A", "gdp")]
    assert r["total_growth"] == pytest.approx(21.0)
    assert r["avg_annual_growth"] == pytest.approx(10.5)
    assert r["trend_direction"] == "strong_rise"
    assert r["periods"] == 3


def test_disparity_metrics_example(spark):
    rows = [{"country_code": "X", "year": 2020, "region": reg, "commune_code": "c", "gdp": v}
            for reg, v in [("A", 10.0), ("A", 20.0), ("B", 30.0), ("B", 50.0)]]
    out = by_key(agg.disparity_metrics(panel(spark, rows)), "country_code", "variable")
    r = out[("X", "gdp")]
    assert r["cv"] == pytest.approx(64.28, abs=0.01)
    assert r["max_min_ratio"] == pytest.approx(40.0 / 15.0)
    assert r["regions"] == 2


def test_constant_group_std_is_exact_over_partitions(spark):
    # A value that is not exact in binary, spread over several tasks so the
    # partial moments are merged in some order.
    rows = [{"country_code": "X", "year": 2000 + i, "region": "A", "commune_code": f"c{i}",
             "surface_area_km2": 81.05} for i in range(12)]
    rows.append({"country_code": "X", "year": 2000, "region": "B", "commune_code": "b",
                 "surface_area_km2": 5.0})
    spread_panel = panel(spark, rows).repartition(6)
    out = by_key(agg.spatial_distribution(spread_panel), "country_code", "region", "variable")
    a = out[("X", "a", "surface_area_km2")]
    assert a["std"] == 0.0 and a["cv"] is None and a["count"] == 12
    b = out[("X", "b", "surface_area_km2")]
    assert b["std"] is None and b["cv"] is None


def test_zscore_example(spark):
    rows = [{"country_code": "X", "commune_code": "c", "gdp": 0.0}] * 10
    rows += [{"country_code": "X", "commune_code": "c", "gdp": 11.0}]
    out = by_key(quality.zscore_anomalies(panel(spark, rows)), "variable")
    assert out[("gdp",)]["count"] == 1
    assert out[("gdp",)]["percentage"] == pytest.approx(9.09)
    assert ("total_population",) not in out


def test_regional_disparities_tie_and_levels(spark):
    # Two regions with equal means: best and worst go to the first name.
    rows = [{"country_code": "X", "region": r, "commune_code": "c", "gdp": v}
            for r, v in [("b", 10.0), ("b", 30.0), ("a", 0.0), ("a", 40.0)]]
    out = by_key(agg.regional_disparities(panel(spark, rows)), "country_code", "indicator")
    r = out[("X", "gdp")]
    assert r["best_region"] == "a" and r["worst_region"] == "a"
    assert r["disparity_level"] == "high"


# ------------------------------------------------------------------ indices

def _zscores(values):
    n = len(values)
    mean = sum(values) / n
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
    return [0.0 if std == 0 else (v - mean) / std for v in values]


def _scaled(scores):
    lo, hi = min(scores), max(scores)
    return [None if hi == lo else 100 * (s - lo) / (hi - lo) for s in scores]


# ------------------------------------------------------------------ cleaning

def test_clean_observations_matches_brute_force(spark, odd_dir):
    import numpy as np
    import pandas as pd

    raw = spark.read.parquet(f"{odd_dir}/observations.parquet")
    got = cleaning.cleaned_rows(cleaning.clean_observations(raw)).toPandas()

    pdf = raw.toPandas().drop_duplicates()
    ws = " \t\n\r\f\v "
    for c in ["source", "indicator_code", "indicator_name", "country_code", "country_name",
              "area_code", "area_name"]:
        pdf[c] = pdf[c].map(lambda s: None if s is None else (s.strip(ws) or None))
    pdf["value"] = pdf["value"].astype(float)
    keep = pd.Series(True, index=pdf.index)
    for _, part in pdf.groupby("indicator_code", dropna=False):
        vals = part["value"].dropna().to_numpy()
        if len(vals) < 10:
            continue
        q1, q3 = np.percentile(vals, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        out = part["value"].notna() & ((part["value"] < lo) | (part["value"] > hi))
        keep[part.index[out]] = False
    pdf.loc[~keep, "value"] = np.nan
    want = pdf[pdf["value"].notna() & (pdf["value"] >= 0) & pdf["year"].between(1900, 2026)]
    assert len(got) == len(want)
    assert sorted(got["obs_id"]) == sorted(want["obs_id"])
    assert got["value"].sum() == pytest.approx(want["value"].sum())


def test_standardize_table_headers(spark):
    heads = spark.createDataFrame(
        [(1, 0, 0, "Région"), (1, 0, 1, "Population"), (1, 0, 2, "Population"),
         (1, 0, 3, "%%"), (1, 1, 0, "Population")],
        "page_id bigint, table_index int, column_index int, header string")
    out = by_key(cleaning.standardize_table_headers(heads), "page_id", "table_index",
                 "column_index")
    assert [out[(1, 0, i)]["column_name"] for i in range(4)] == [
        "région", "population", "population_2", "col_3"]
    assert out[(1, 1, 0)]["column_name"] == "population"


def test_filter_valid_urls(spark):
    pages = spark.createDataFrame(
        [(1, "https://stats.example.org/a"), (2, "http://"), (3, "javascript:void(0)"),
         (4, ""), (5, "www.example.org/x"), (6, None)], "page_id bigint, url string")
    kept = {r.page_id for r in cleaning.filter_valid_urls(pages).collect()}
    assert kept == {1}


def test_clean_text_keeps_inner_space(spark):
    df = spark.createDataFrame([(1, "  Saint  Louis  "), (2, "   "), (3, None)],
                               "id bigint, name string")
    out = {r.id: r.name for r in cleaning.clean_text(df).collect()}
    assert out == {1: "Saint  Louis", 2: None, 3: None}


# ------------------------------------------------------------------ payloads

def test_classify_payloads(spark):
    bodies = [None, "  \n", '{"a": 1}', '[1, 2', " <!DOCTYPE x><HTML><body>x</body>",
              "a,b\n1,2\n", "a,b\n1,2,3", "<p>no page tag</p>", "plain"]
    df = spark.createDataFrame([(i, "u", "wb_api", b, T0) for i, b in enumerate(bodies)],
                               PAYLOAD_SCHEMA)
    out = {r.payload_id: r.content_class for r in pl.classify_payloads(df).collect()}
    assert [out[i] for i in range(len(bodies))] == [
        "empty", "empty", "json", "unknown", "html", "csv", "unknown", "unknown", "unknown"]


def test_parse_indicator_payloads(spark):
    wb = ('[{"page": 1}, [{"indicator": {"id": "NY.GDP", "value": "GDP"}, '
          '"country": {"id": "QM", "value": "Qmo"}, "date": "2019", "value": 12.5}, '
          '{"indicator": {"id": "NY.GDP", "value": "GDP"}, "country": {"id": "QM", '
          '"value": "Qmo"}, "date": "2010", "value": 3}, '
          '{"indicator": {"id": "NY.GDP", "value": "GDP"}, "country": {"id": "QM", '
          '"value": "Qmo"}, "date": "2020", "value": "n/a"}]]')
    imf = '{"values": {"PCPI": {"QMO": {"2019": 1.5, "2020": "x"}}}}'
    who = ('{"value": [{"IndicatorCode": "WHOSIS", "SpatialDim": "QMO", "TimeDim": 2018, '
           '"NumericValue": 71.2}, {"IndicatorCode": "WHOSIS", "SpatialDim": "QMO", '
           '"TimeDim": "2019Q1", "NumericValue": 70}]}')
    bad = ['[{"page": 1}, [', "<html>error</html>", None, '{"unexpected": true}']
    rows = [(1, "u1", "wb_api", wb, T0), (2, "u2", "imf_api", imf, T0),
            (3, "u3", "who_api", who, T0)]
    rows += [(10 + i, f"b{i}", "wb_api", b, T0) for i, b in enumerate(bad)]
    parsed, rejects = pl.parse_indicator_payloads(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    got = sorted(((r.payload_id, r.indicator_code, r.country_code, r.year, r.value)
                  for r in parsed.select(*pl.INDICATOR_COLUMNS).collect()), key=str)
    assert got == sorted([
        (1, "NY.GDP", "QM", 2019, 12.5), (1, "NY.GDP", "QM", 2020, None),
        (2, "PCPI", "QMO", 2019, 1.5), (2, "PCPI", "QMO", 2020, None),
        (3, "WHOSIS", "QMO", 2018, 71.2), (3, "WHOSIS", "QMO", None, 70.0)], key=str)
    assert {r.payload_id for r in rejects.collect()} == {10, 11, 12, 13}


def test_parse_place_payloads(spark):
    places = ('{"elements": [{"id": 1, "lat": 0.0, "lon": 2.5, "tags": {"name": " Ville ", '
              '"place": "town", "population": "ca. 1200"}}, {"id": 2, "lat": 95, "lon": 1, '
              '"tags": {"name": "Far"}}, {"id": 3, "lat": 1, "lon": 1}, {"id": 4, '
              '"center": {"lat": 4.5, "lon": 5.5}, "tags": {"name": "Centre", '
              '"population": " 300 "}}]}')
    admin = ('{"elements": [{"id": 7, "center": {"lat": 1, "lon": 2}, "tags": {"name": "R", '
             '"boundary": "administrative", "admin_level": "4"}}, {"id": 8, "lat": 1, '
             '"lon": 2, "tags": {"name": "Park", "boundary": "protected_area"}}]}')
    df = spark.createDataFrame([(1, "p", "osm_places", places, T0),
                                (2, "a", "osm_admin", admin, T0),
                                (3, "x", "osm_places", '{"elements": [', T0)], PAYLOAD_SCHEMA)
    rows, rejects = pl.parse_place_payloads(df)
    got = {r.osm_id: r for r in rows.collect()}
    assert set(got) == {1, 4, 7}
    assert got[1].name == "Ville" and got[1].latitude == 0.0 and got[1].population is None
    assert got[4].latitude == 4.5 and got[4].population == 300.0
    assert got[7].data_type == "admin_4"
    assert [r.payload_id for r in rejects.collect()] == [3]


# ------------------------------------------------------------------ web pages

PAGE = """<html><body>
<table><tr><th> Région </th><th>Population</th><th>Population</th><th>Vide</th></tr>
<tr><td>Nord</td><td>1&nbsp;200</td><td>-</td><td></td></tr>
<tr><td> </td><td></td><td></td><td></td></tr>
<tr><td>Sud &amp; Est</td><td>3,5</td><td>7</td><td></td></tr></table>
<table><tr><th>Only</th></tr><tr><td>1</td></tr></table>
<table><tr><th>A</th><th>B</th></tr><tr><td>x</td><td>y</td></tr></table>
<a href="data/file.csv">a</a> <a href="/x.CSV">b</a> <a href="https://o.example/t.xlsx">c</a>
<a href="f.xlsx?v=1">d</a> <a href="../up.xls">e</a> <a href="g.csv#top">f</a>
<a href="h.csv">g</a> <a href="i.xls">h</a> <a href="j.xlsx">i</a> <a href="k.csv">j</a>
</body></html>"""


def test_scrape_web_tables(spark):
    pages = spark.createDataFrame([(1, "https://stats.example.org/pub/p.html", "nso", PAGE, T0)],
                                  PAGE_SCHEMA)
    cells, _ = web.split_cells(web.page_cells(pages), T0)
    got = {(r.table_index, r.row_index, r.column_index): (r.header, r.value)
           for r in cells.collect()}
    assert got == {
        (0, 0, 0): ("Région", "Nord"), (0, 0, 1): ("Population", "1 200"),
        (0, 0, 2): ("Population", "-"), (0, 1, 0): ("Région", "Sud & Est"),
        (0, 1, 1): ("Population", "3,5"), (0, 1, 2): ("Population", "7"),
        (2, 0, 0): ("A", "x"), (2, 0, 1): ("B", "y")}


def test_collect_data_links(spark):
    pages = spark.createDataFrame([(1, "https://stats.example.org/pub/p.html", "nso", PAGE, T0),
                                   (2, "stats.example.org/p", "nso", PAGE, T0)], PAGE_SCHEMA)
    got = [(r.position, r.link, r.file_type)
           for r in web.collect_data_links(pages).orderBy("page_id", "position").collect()]
    assert got == [
        (0, "https://stats.example.org/pub/data/file.csv", "csv"),
        (1, "https://o.example/t.xlsx", "xlsx"),
        (2, "https://stats.example.org/up.xls", "xls"),
        (3, "https://stats.example.org/pub/h.csv", "csv"),
        (4, "https://stats.example.org/pub/i.xls", "xls")]


# ------------------------------------------------------------------ star schema

def test_dim_time_example(spark):
    fact = spark.createDataFrame([(2021,), (2019,), (None,), (2019,)], "year int")
    got = [tuple(r) for r in star.dim_time(fact).orderBy("year").collect()]
    assert got == [(2019, 0, "historical", 2010), (2021, 1, "recent", 2020)]


def test_dim_geography_example(spark):
    rows = [{"country_code": "X", "region": "R", "department": d, "commune": "C",
             "commune_code": "c"} for d in ("D2", "D1")]
    rows.append({"country_code": "X", "region": None, "department": "Z", "commune": "Q",
                 "commune_code": "q"})
    got = [(r.geo_id, r.level, r.name, r.parent_id)
           for r in star.dim_geography(panel(spark, rows)).orderBy("geo_id").collect()]
    assert got == [(1, "country", "x", None), (2, "region", "r", 1), (3, "department", "d1", 2),
                   (4, "commune", "c", 3), (5, "department", "d2", 2), (6, "commune", "c", 5)]


# ------------------------------------------------------------------ store and findings

def test_store_merge_equals_whole(spark, odd_dir):
    obs = spark.read.parquet(f"{odd_dir}/observations.parquet")
    countries = spark.read.parquet(f"{odd_dir}/country_codes.parquet")
    whole = series.current_values(obs, countries)
    times = sorted(r.collected_at for r in obs.select("collected_at").collect())
    cut = times[len(times) // 2]
    first = series.store_state(obs.where(obs.collected_at <= cut), countries)
    merged = series.merge_store(first, obs.where(obs.collected_at > cut), countries)
    cols = ["indicator_code", "iso3", "area_code", "year", "value", "obs_id", "revisions"]
    a = sorted(map(str, (tuple(r) for r in whole.select(*cols).collect())))
    b = sorted(map(str, (tuple(r) for r in merged.select(*cols).collect())))
    assert a == b


def test_digest_limits(spark, small_dir):
    p = spark.read.parquet(f"{small_dir}/commune_panel.parquet")
    trends = agg.key_trends(p)
    digest = findings.trend_digest(trends).collect()
    for group, cap in (("rising", 5), ("falling", 5), ("stable", 3)):
        rows = [r for r in digest if r.group == group]
        assert len(rows) <= cap
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    actions = findings.priority_actions(trends, agg.regional_disparities(p)).collect()
    assert sum(r.type == "trend" for r in actions) <= 5
    assert sum(r.type == "disparity" for r in actions) <= 5
    assert all(r.priority == "high" for r in actions)


# ------------------------------------------------------------------ exact order statistics

def test_quantiles_and_ranks_are_exact_however_values_are_split(spark, odd_dir):
    from pyspark.sql import functions as F
    from statloom.functions import ranks
    from statloom.functions.stats import long_values

    df = spark.read.parquet(f"{odd_dir}/commune_panel.parquet")
    longv = long_values(agg.with_region_key(df), ["country_code"], ["gdp", "total_population"])
    keys = ["country_code", "variable"]
    probs, names = [0.0, 0.25, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"]
    plain = longv.where("value IS NOT NULL AND NOT isnan(value)").groupBy(*keys).agg(
        F.percentile("value", probs).alias("q"), F.count("value").alias("n"))
    want = by_key(plain, *keys)
    for margin in (0.3, 0.1, 0.02, ranks.MARGIN):
        got = by_key(ranks.exact_quantiles(longv, keys, "value", probs, names, margin=margin), *keys)
        assert got.keys() == want.keys()
        for k, row in want.items():
            assert got[k]["n"] == row["n"]
            assert [got[k][n] for n in names] == pytest.approx(row["q"]), k
    columns = [*keys, "value", "copies", "below", "n"]
    whole = ranks.value_ranks(longv, keys, "value", splits=2).select(*columns).collect()
    split = ranks.value_ranks(longv, keys, "value", splits=9).select(*columns).collect()
    assert sorted(map(str, whole)) == sorted(map(str, split))


def test_quantiles_of_large_groups_with_many_equal_values(spark):
    from pyspark.sql import functions as F
    from statloom.functions import ranks

    rows = spark.range(0, 60_000, 1, 7).select(
        (F.col("id") % 5 == 0).alias("g"), F.when(F.col("id") % 3 == 0, 1.0).otherwise(
            F.pmod(F.xxhash64("id"), F.lit(9000)) / 7).alias("v"))
    probs = [0.001, 0.25, 0.3333, 0.5, 0.9999]
    want = {r.g: r.q for r in rows.groupBy("g").agg(F.percentile("v", probs).alias("q")).collect()}
    got = ranks.exact_quantiles(rows, ["g"], "v", probs).collect()
    assert {r.g: list(r[2:]) for r in got} == {g: pytest.approx(q) for g, q in want.items()}


def test_store_merge_counts_a_resent_winner_once(spark):
    countries = spark.createDataFrame([("QAA", "QA", "Qaland", "zone", "low")],
                                      "iso3 string, iso2 string, country_name string, "
                                      "zone string, income_group string")

    def obs(rows):
        return spark.createDataFrame(
            [(i, "wb_api", "EC.GDP.CUR", None, "qa", None, None, None, 2020, v,
              T0 + dt.timedelta(days=d)) for i, v, d in rows], OBS_SCHEMA)

    store = series.store_state(obs([(1, 10.0, 0), (2, 11.0, 5)]), countries)
    assert [(r.obs_id, r.revisions) for r in store.collect()] == [(2, 1)]
    resent = series.merge_store(store, obs([(2, 11.0, 5)]), countries).collect()
    assert [(r.obs_id, r.value, r.revisions) for r in resent] == [(2, 11.0, 1)]
    later = series.merge_store(store, obs([(3, 12.0, 9), (3, 12.0, 9)]), countries).collect()
    assert [(r.obs_id, r.value, r.revisions) for r in later] == [(3, 12.0, 2)]


def _flatten_by_hand(body):
    """(row_index, dotted column, parsed value) leaves of one JSON body."""
    import json
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return []
    rows = doc if isinstance(doc, list) else [doc]
    out = []

    def walk(i, node, path):
        if isinstance(node, dict):
            for k, v in node.items():
                walk(i, v, k if path is None else f"{path}.{k}")
        elif path is not None or node is not None:
            out.append((i, path, node))
    for i, node in enumerate(rows):
        walk(i, node, None)
    return out


def test_flatten_json_matches_hand_flattening(spark):
    import json
    bodies = [
        '[{"a": 1, "b": {"c": "x", "d": [1, 2]}}, {"a": 2.5, "e": null}]',
        '{"values": {"QAA": {"2020": 3}}, "flag": true, "empty": {}}',
        '7',
        'not json {',
        '',
        None,
    ]
    df = spark.createDataFrame([(i, "src", b) for i, b in enumerate(bodies)],
                               "payload_id bigint, source_name string, body string")
    got = {}
    for r in pl.flatten_json(df).collect():
        got[(r.payload_id, r.row_index, r.column)] = r.value
    want = {(pid, i, c): v for pid, b in enumerate(bodies) for i, c, v in _flatten_by_hand(b)}
    assert set(got) == set(want)
    for key, v in want.items():
        g = got[key]
        if v is None:
            assert g is None, key
        elif isinstance(v, (list, dict)):
            assert json.loads(g) == v, key
        elif isinstance(v, bool):
            assert g == str(v).lower(), key
        elif isinstance(v, (int, float)):
            assert float(g) == v, key
        else:
            assert g == v, key


def test_strong_correlations_threshold_rounding_and_rank(spark):
    from statloom.operators import correlation

    matrix = spark.createDataFrame(
        [("a", "b", 0.69999), ("a", "c", -0.8), ("b", "c", 0.79996), ("a", "d", None),
         ("c", "d", 0.8), ("b", "d", 0.0)],
        "variable_1 string, variable_2 string, correlation double")
    got = [tuple(r) for r in correlation.strong_correlations(matrix).collect()]
    # -0.8 and 0.8 tie on |r|, so names decide; 0.79996 rounds to 0.8 only
    # after the strength test, so it stays moderate.
    assert sorted(got) == [(1, "a", "c", -0.8, "strong"), (2, "c", "d", 0.8, "strong"),
                           (3, "b", "c", 0.8, "moderate")]
    everything = correlation.strong_correlations(matrix, threshold=0.0).collect()
    assert sorted(r.rank for r in everything) == [1, 2, 3, 4, 5]
    assert {r.variable_2 for r in everything if r.rank == 5} == {"d"}


def test_union_sources_aligns_by_name(spark):
    left = spark.createDataFrame([(1, "x", 2.0), (1, "x", 2.0)], "id bigint, code string, v double")
    right = spark.createDataFrame([("y", "9", True)], "code string, v string, flag boolean")
    out = series.union_sources({"left": left, "right": right})
    assert out.columns == ["table_name", "id", "code", "v", "flag"]
    # v is a double on one side and text on the other, so both sides become text.
    assert dict(out.dtypes)["v"] == "string" and dict(out.dtypes)["id"] == "bigint"
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("left", 1, "x", "2.0", None), ("left", 1, "x", "2.0", None),
                    ("right", None, "y", "9", True)]


def test_fact_coverage_counts(spark):
    fact = star.fact_table({
        "panel": spark.createDataFrame([("QAA", 2001, 1.0), ("QAA", None, 2.0)],
                                       "country_code string, `Année` int, gdp double"),
        "national": spark.createDataFrame([("QAA", 1999, 5.0)],
                                          "country_code string, year int, ec_gdp_cur double")})
    assert fact.columns == ["data_source", "country_code", "year", "gdp", "ec_gdp_cur"]
    r = star.fact_coverage(fact).first()
    # year counts among the numeric columns as it does in the fact table.
    assert (r.rows, r.first_year, r.last_year, r.numeric_columns) == (3, 1999, 2001, 3)
