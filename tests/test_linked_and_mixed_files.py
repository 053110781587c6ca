"""Linked files by time of visit, and files of any format as records, against plain versions."""

import datetime as dt
import json

from statloom.plans import queries
from statloom.sources import files, web
from statloom.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1)


def day(n):
    return T0 + dt.timedelta(days=n)


def test_links_stand_for_the_fetch_that_followed_the_visit(spark):
    pages = [(1, "a", day(3)), (2, "b", day(5)), (3, "a", day(9))]
    links = [(1, 0, "u"), (1, 1, "u"), (2, 0, "u"), (2, 1, "v"), (3, 0, "u"), (3, 1, "w")]
    fetched = [(10, "u", day(1)), (11, "u", day(3)), (12, "u", day(5)), (9, "u", day(5)), (13, "u", day(7)),
               (14, "v", day(4)), (15, "w", day(9)), (16, "w", day(10)), (17, "U", day(9))]
    found = files.fetched_links(
        spark.createDataFrame(links, "page_id long, position int, link string"),
        spark.createDataFrame(pages, "page_id long, source_name string, fetched_at timestamp_ntz"),
        spark.createDataFrame(fetched, "file_id long, url string, fetched_at timestamp_ntz")).collect()
    visits = {p: (s, t) for p, s, t in pages}
    wanted = {(p, visits[p][0], n, link, min(((t, i) for i, u, t in fetched if u == link and t >= visits[p][1]),
                                             default=(None, None))[1]) for p, n, link in links}
    assert {tuple(r) for r in found} == wanted and len(found) == len(links)
    assert {r.file_id for r in found} == {11, 9, None, 15}


def test_linked_cells_are_those_of_the_files(spark, small_dir):
    cells = queries.read_tabular_files(spark, small_dir)
    pages, landed = read_table(spark, small_dir, "web_pages"), read_table(spark, small_dir, "landed_files")
    links = files.fetched_links(web.collect_data_links(pages), pages, landed)
    found = queries.collect_linked_files(spark, small_dir)
    wanted = links.join(cells, "file_id").select(found.columns)
    assert found.count() > 0 and found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


RECORDS = ('﻿[{"a": {"b": {"c": 1.50}}, " d ": " x\\u00a0", "e": [1, {"f": 2.0, "g": "h i"}, null], "": true, "n": null},'
           ' 7, {"a.b": 1, "a": {"b": 1e5}, "k": "old", "k": null, "z": {}}]')


def test_files_of_any_format_become_records(spark):
    deep = "0"
    for _ in range(60):
        deep = json.dumps({"k": 0}).replace("0", deep)
    contents = [RECORDS.encode(), b" x , y\n1,\n,2\n", deep.encode(), b"5", b"", None, b"<html><body></body></html>", b"[]",
                "é,1".encode("latin-1")]
    rows = [(i, f"u{i}", bytearray(c) if c is not None else None) for i, c in enumerate(contents)]
    found = files.file_records(spark.createDataFrame(rows, "file_id long, url string, content binary")).collect()
    assert {tuple(r)[:1] + tuple(r)[2:8] for r in found if r.reason is None} == {
        (0, "json", None, 0, None, "a.b.c", "1.50"), (0, "json", None, 0, None, "d", "x"),
        (0, "json", None, 0, None, "e", '[1,{"f":2.0,"g":"h i"},null]'), (0, "json", None, 0, None, None, "true"),
        (0, "json", None, 2, None, "a.b", "1e5"), (1, "csv", None, 0, 0, "x", "1"), (1, "csv", None, 1, 1, "y", "2"),
        (2, "json", None, 0, None, ".".join("k" * 60), "0")}
    assert {r.file_id for r in found if r.reason is not None} == {3, 4, 5, 6, 8}


def test_mixed_files_hold_all_tabular_cells(spark, small_dir):
    mixed = queries.read_mixed_files(spark, small_dir)
    cells = queries.read_tabular_files(spark, small_dir)
    tabular = mixed.where("format != 'json'").select("file_id", "sheet", "record", "position", "field", "value")
    wanted = cells.select("file_id", "sheet", "row_index", "column_index", "header", "value")
    assert tabular.exceptAll(wanted).isEmpty() and wanted.exceptAll(tabular).isEmpty()
