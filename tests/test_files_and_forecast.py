"""CSV layers, downloaded files and forecasts, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from statloom.operators.forecast import forecast
from statloom.sources.files import file_cells
from statloom.sources.tables import filled_cells, load_catalog, load_layers, save_layer


def test_layers_come_back_as_they_were_saved(spark, scratch):
    texts = ['a "quoted", b', "two\nlines", "old\r\nlines", "back\\slash\\", '\\"', "  outer  ", "é ñ 中", "007",
             "", None, "twice", "twice", "NaN", "#x", "\ttab"]
    rows = [(i, t, float("nan") if i == 2 else i / 4) for i, t in enumerate(texts)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "`b b` int, text string, value double").repartition(3)
    stamp = dt.datetime(2024, 5, 6, 7, 8, 9)
    save_layer({"t": df, "one": df.select("text")}, f"{scratch}/first", "tester", stamp)
    save_layer({"t": df.limit(0)}, f"{scratch}/second", "tester", stamp)
    # Made-up datasets that can't be loaded.
    (open(f"{scratch}/second/blank.csv", "w")).close()
    with open(f"{scratch}/second/latin.csv", "wb") as file:
        file.write("année\n2020\n".encode("latin-1"))
    with open(f"{scratch}/second/single.csv", "w") as file:
        file.write("x,y\n1,\n")
    tables = load_layers(spark, {"a": f"{scratch}/first", "b": f"{scratch}/second"})
    assert {"a_one", "a_t", "b_single"} <= set(tables) <= {"a_one", "a_t", "b_single", "b_t"}
    assert tables["a_t"].columns == ["b b", "text", "value", "collection_timestamp", "collector"]
    got = {(r[0], r[1], r[2]) for r in tables["a_t"].collect()}
    assert got == {(None if i is None else str(i), t or None, None if v is None or v != v else str(v))
                   for i, t, v in rows}
    counts = {(r.dataset, r.column): (r.position, r.rows, r.non_null) for r in filled_cells(tables).collect()}
    assert counts["a_t", "text"] == (1, len(rows), len(rows) - 3)
    assert counts["a_one", "text"] == (0, len(rows), len(rows) - 3)
    assert counts["b_single", "y"] == (1, 1, 0)
    typed = load_catalog(spark, f"{scratch}/second", {"single": "x int, y string"})["single"]
    assert typed.collect() == [(1, None)]


OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _links(*parts) -> str:
    return "<Relationships>" + "".join(f'<Relationship Id="r{i}" Type="{OFFICE}/{kind}" Target="{path}"/>'
                                       for i, (kind, path) in enumerate(parts)) + "</Relationships>"


def _workbook(*sheets: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("_rels/.rels", _links(("officeDocument", "xl/workbook.xml")))
        names = "".join(f'<sheet name="S{i}" r:id="r{i}"/>' for i in range(len(sheets)))
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets>{names}</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", _links(
            *[("worksheet", f"/xl/worksheets/s{i}.xml" if i else "worksheets/s0.xml") for i in range(len(sheets))],
            ("sharedStrings", "sharedStrings.xml")))
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Year</t></si><si><r><t>Nor</t></r><r><t>th '
                                              '</t></r><rPh><t>aid</t></rPh></si></sst>')
        for i, rows in enumerate(sheets):
            book.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_cells_of_workbooks_and_csv_files(spark):
    book = _workbook('<row><c r="B2" t="s"><v>0</v></c></row><row/><row><c r="B4"><v>2020.50</v></c>'
                     '<c r="AA4" t="s"><v>1</v></c></row>',
                     '<row><c t="inlineStr"><is><t>h</t></is></c><c><v> </v></c></row><row><c/><c><v>7</v></c></row>')
    rows = [(1, book), (2, book[:len(book) // 2]), (3, '﻿\n , \nName,"A ""b"""\n,\n x ,"1,\n2",z\n'.encode()),
            (4, b"<html><body>gone</body></html>"), (5, b'{"a": 1}'), (6, b""), (7, None), (8, "é,1".encode("latin-1")),
            (9, b"only a header\n"), (3, b"a,b\n1,2")]
    files = spark.createDataFrame([(i, f"u{i}", bytearray(c) if c is not None else None) for i, c in rows],
                                  "file_id long, url string, content binary")
    cells = file_cells(files).collect()
    assert {r.file_id for r in cells if r.reason} == {2, 4, 5, 6, 7, 8}
    got = sorted(tuple(r)[:-1] for r in cells if not r.reason and r.file_id == 1)
    assert got == [(1, "u1", "S0", 0, 1, "Year", "2020.50"), (1, "u1", "S0", 0, 26, None, "North"),
                   (1, "u1", "S1", 0, 1, None, "7")]
    assert sorted((r.row_index, r.column_index, r.header or "", r.value) for r in cells if r.file_id == 3) == [
        (0, 0, "Name", "x"), (0, 0, "a", "1"), (0, 1, 'A "b"', "1,\n2"), (0, 1, "b", "2"), (0, 2, "", "z")]


def test_forecast_follows_the_trend_past_stray_values(spark):
    rows = [("a", 2000 + i, 100 * 1.1 ** i * (1000 if i in (3, 9) else 1), None) for i in range(12)]
    rows += rows + [("a", 1850, 5.0, 1.0), ("a", None, 5.0, 1.0), ("a", 2012, -3.0, float("nan"))]
    rows += [("b", 2000 + i, 7.0, 1.0) for i in range(4)] + [("c", 2000 + 2 * i, 7.0, float("inf")) for i in range(5)]
    panel = spark.createDataFrame(rows, "code string, year int, people double, gdp double")
    got = {(r.code, r.variable, r.year): r for r in forecast(panel, "code", ["people", "gdp"]).collect()}
    assert set(got) == {("a", "people", 2012 + i) for i in range(5)} | {("c", "people", 2009 + i) for i in range(5)}
    for i in range(5):
        r = got["a", "people", 2012 + i]
        assert r.forecast == pytest.approx(100 * 1.1 ** (12 + i)) and 0 < r.lower <= r.forecast <= r.upper < 2 * r.forecast
        assert got["c", "people", 2009 + i].forecast == pytest.approx(7)
    assert forecast(panel.limit(0), "code", ["people"]).count() == 0
