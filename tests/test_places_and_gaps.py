"""Nearest departments, filled gaps, spanned cells, deep JSON and CSV text against plain versions."""

import json
import math
import random

import pytest

from statloom.operators import places, series
from statloom.operators.places import department_totals, nearest_departments
from statloom.plans import queries
from statloom.sources import payloads, web
from statloom.sources.tables import CSV_OPTIONS, export_csv_with_bom, write_table

PLACE = ("osm_id long, country_code string, name string, latitude double, longitude double, population double, "
         "data_type string")


def km(a, b):
    """Great-circle distance from the angle between two unit vectors."""
    (p, x), (q, y) = [[math.radians(v) for v in point] for point in (a, b)]
    one, other = [(math.cos(u) * math.cos(v), math.cos(u) * math.sin(v), math.sin(u)) for u, v in ((p, x), (q, y))]
    cross = math.hypot(one[1] * other[2] - one[2] * other[1], one[2] * other[0] - one[0] * other[2],
                       one[0] * other[1] - one[1] * other[0])
    return 6371 * math.atan2(cross, sum(u * v for u, v in zip(one, other)))


def test_settlements_go_to_the_nearest_centre(spark):
    draw, rows = random.Random(2), []
    for i in range(400):
        country = draw.choice(["AAA", "AAA", "AAA", "BBB", "NIL"])
        kind = "admin_4" if country != "NIL" and i % 8 == 0 else "place"
        spot = [(draw.uniform(-90, 90), draw.uniform(-180, 180)), (draw.uniform(4, 5), draw.uniform(7, 8))][i % 2]
        rows.append((i, country, f" Place {i} ", *spot, draw.choice([None, -1.0, 10.0]), kind))
    # On both sides of the date line, on the line itself, at a pole, and two centres equally far.
    rows += [(1000, "DAT", "East", 10.0, 179.0, None, "admin_4"), (1001, "DAT", "West", 10.0, -178.0, None, "admin_4"),
             (1002, "DAT", "a", 10.0, -180.0, 5.0, "place"), (1003, "DAT", "b", 10.0, 180.0, 6.0, "place"),
             (1004, "DAT", "c", 90.0, 0.0, None, "place"), (1011, "TIE", "Twin", 1.0, 20.0, None, "admin_4"),
             (1010, "TIE", "Twin", -1.0, 20.0, None, "admin_4"), (1012, "TIE", "d", 0.0, 20.0, 7.0, "place"),
             (1013, "TIE", "e", 0.0, -160.0, -1.0, "place"), (1014, "TIE", "f", 0.0, 1.0, None, "admin_6")]
    found = nearest_departments(spark.createDataFrame(rows, PLACE))
    centres = [r for r in rows if r[6] == "admin_4"]
    settlements = {r[0]: r for r in rows if r[6] == "place"}
    result = {r.osm_id: r for r in found.collect()}
    assert result.keys() == settlements.keys() and found.count() == len(settlements)
    for osm_id, r in result.items():
        away = sorted((round(km(settlements[osm_id][3:5], c[3:5]), 6), c[0], c[2].strip("  "))
                      for c in centres if c[1] == settlements[osm_id][1])
        if not away:
            assert (r.department_id, r.department, r.distance_km) == (None, None, None)
        else:
            assert (r.department_id, r.department) == away[0][1:] and math.isclose(r.distance_km, away[0][0], abs_tol=1e-3)
    totals = {r.department_id: r for r in department_totals(found).collect()}
    assert sum(r.settlements for r in totals.values()) == sum(r.department_id is not None for r in result.values())
    assert (totals[1010].settlements, totals[1010].population) == (2, 7.0)


def test_settlements_without_any_department(spark):
    rows = [(1, "AAA", "x", 1.0, 1.0, None, "place")]
    assert nearest_departments(spark.createDataFrame(rows, PLACE)).first()[:4] == (1, "AAA", None, None)
    assert nearest_departments(spark.createDataFrame([], PLACE)).isEmpty()


@pytest.mark.parametrize("query", [queries.places_by_department, queries.fill_series_gaps])
def test_queries_over_odd_rows(spark, odd_dir, query):
    assert query(spark, odd_dir).columns


def test_gaps_lie_on_a_line(spark):
    known = {("A", "AAA", None): {2000: 1.0, 2003: 7.0, 2004: 8.0, 2010: 2.0}, ("A", "AAA", "AAA-1"): {1990: 5.0},
             ("B", "BBB", None): {2001: 1.0, 2002: float("nan"), 2003: 3.0, 1800: 9.0, 2005: None}}
    rows = [(*key, year, value) for key, values in known.items() for year, value in values.items()]
    found = series.fill_gaps(spark.createDataFrame(
        rows, "indicator_code string, iso3 string, area_code string, year int, value double")).collect()
    wanted = set()
    for key, values in known.items():
        usable = {y: v for y, v in values.items() if v is not None and v == v and 1900 <= y <= 2026}
        for a, b in zip(sorted(usable), sorted(usable)[1:]):
            wanted |= {(*key, y, a + 1, b - 1, round(usable[a] + (usable[b] - usable[a]) * (y - a) / (b - a), 9))
                       for y in range(a + 1, b)}
    assert {(*r[:6], round(r.value, 9)) for r in found} == wanted and len(found) == len(wanted)


SPANS = """<table><thead><tr><th rowspan=2>Area</th><th colspan="2">Value</th></tr><tr><th>a<th>b</tr></thead>
<tbody><tr><td rowspan="2">N<td>1<td>2</tr><tr><td colspan=2>3</tr>
<tr><td>S<td rowspan=9>4<td>5</tr><tr><td colspan=2>6</tr></tbody></table>"""


def test_cells_stand_in_every_place_they_cover():
    """The colspan in the last row meets the 4 from above; that cell also reaches past the table's end."""
    tables, _ = web.parse_page(SPANS)
    assert tables == [[["Area", "Value", "Value"], ["Area", "a", "b"], ["N", "1", "2"], ["N", "3", "3"],
                       ["S", "4", "5"], ["6", "4", "6"]]]
    odd = "<table><tr><td colspan=0>a<td colspan=x>b<td rowspan=0>c<tr><td>d<tr></table>"
    assert web.parse_page(odd)[0] == [[["a", "b", "c"], ["d", None, "c"], [None, None, "c"]]]


def test_json_of_any_depth_and_repeated_keys(spark):
    deep = "1"
    for _ in range(50):
        deep = '{"k": %s}' % deep
    rows = [(1, "s", deep), (2, "s", '{"a": 1, "a": {"b": 2}, "c": [1, {"d": 2}], "e": {}}'), (3, "s", "[1")]
    found = payloads.flatten_json(spark.createDataFrame(rows, "payload_id long, source_name string, body string"))
    assert {(r.payload_id, r.column, r.value) for r in found.collect()} == {
        (1, ".".join("k" * 50), "1"), (2, "a.b", "2"), (2, "c", '[1,{"d":2}]')}


def test_payloads_with_repeated_keys_are_used(spark):
    body = json.dumps({"value": [{"IndicatorCode": "A", "SpatialDim": "AAA", "TimeDim": 2001, "NumericValue": 5}]})
    rows = [(1, "u", "who_api", body.replace('"TimeDim"', '"TimeDim": 1999, "TimeDim"'))]
    parsed, rejects = payloads.parse_indicator_payloads(
        spark.createDataFrame(rows, "payload_id long, url string, source_name string, body string"))
    assert parsed.select("year", "value").collect() == [(2001, 5.0)] and rejects.isEmpty()


def test_exported_text_equals_the_tables(spark, scratch):
    rows = [(1, " Nord "), (2, 'a "b"'), (3, "x\\,y"), (4, "two\nlines"), (5, None)]
    table = spark.createDataFrame(rows, "id int, name string")
    write_table(table, f"{scratch}/plain", "csv")
    export_csv_with_bom(table, f"{scratch}/marked")
    for name in ("plain", "marked"):
        back = spark.read.options(**CSV_OPTIONS, multiLine=True).schema("id int, name string").csv(f"{scratch}/{name}")
        assert sorted(map(tuple, back.collect())) == rows


def test_places_of_a_dense_area_meet_few_departments(spark):
    """Cubes are as small as the departments are close, also if one country has them all in a small area."""
    rows = [(i, "QAA", f"D{i}", 10 + i // 40 * 1e-3, 20 + i % 40 * 1e-3) for i in range(1600)]
    centres = spark.createDataFrame(rows, "osm_id long, country_code string, name string, latitude double, longitude double")
    cubes = places._neighbours(centres, places._first_edge(centres))
    assert cubes.selectExpr("max(size(centres))").first()[0] <= 36
