"""Downloaded CSV files, workbooks and JSON files as long tables.

The content decides the format, never the name. Workbooks are zip archives of
XML, which Python's standard library reads inside ``mapInArrow``.
"""

from __future__ import annotations

import csv
import io
import json
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import WHITESPACE
from statloom.sources.payloads import content_class

CELL_SCHEMA = ("file_id bigint, url string, sheet string, row_index int, column_index int, header string, "
               "value string, reason string")
CELL_ARROW = pa.schema([("file_id", pa.int64()), ("url", pa.string()), ("sheet", pa.string()),
                        ("row_index", pa.int32()), ("column_index", pa.int32()), ("header", pa.string()),
                        ("value", pa.string()), ("reason", pa.string())])
RECORD_SCHEMA = ("file_id bigint, source string, format string, sheet string, record int, position int, "
                 "field string, value string, reason string")
RECORD_ARROW = pa.schema([("file_id", pa.int64()), ("source", pa.string()), ("format", pa.string()),
                          ("sheet", pa.string()), ("record", pa.int32()), ("position", pa.int32()),
                          ("field", pa.string()), ("value", pa.string()), ("reason", pa.string())])
# Cells sent on at once.
CELLS_AT_ONCE = 50_000

Row = dict[int, str]


def _local(tag: str) -> str:
    return tag.rpartition("}")[2]


def _text(node: ElementTree.Element) -> str:
    """Text of a cell or shared string, without its reading aids."""
    return "".join((part.text or "") if _local(part.tag) == "t" else _text(part)
                   for part in node if _local(part.tag) in ("t", "r", "is"))


def _column(reference: str) -> int:
    """Position of a cell such as ``AB12``, column A being 0."""
    position = 0
    for letter in re.match("[A-Za-z]+", reference)[0].upper():
        position = 26 * position + ord(letter) - ord("A") + 1
    return position - 1


def _sheet_rows(data: io.BufferedIOBase, shared: list[str]) -> Iterator[Row]:
    for _, node in ElementTree.iterparse(data):
        if _local(node.tag) != "row":
            continue
        row, position = {}, -1
        for cell in (c for c in node if _local(c.tag) == "c"):
            position = _column(cell.get("r")) if cell.get("r") else position + 1
            stored = next((v.text or "" for v in cell if _local(v.tag) == "v"), None)
            if cell.get("t") == "inlineStr":
                stored = _text(cell)
            elif cell.get("t") == "s" and stored is not None:
                stored = shared[int(stored)]
            row[position] = stored or ""
        yield row
        node.clear()


def workbook_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Row]]]:
    """Name and rows of every worksheet, in the workbook's order."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        def parts_of(name: str) -> dict[str, tuple[str, str]]:
            folder, file = posixpath.split(name)
            links = ElementTree.fromstring(book.read(posixpath.join(folder, "_rels", file + ".rels")))
            return {link.get("Id"): (link.get("Type", "").rpartition("/")[2],
                                     posixpath.normpath(posixpath.join("/" + folder, link.get("Target")))[1:])
                    for link in links}

        main = next(path for kind, path in parts_of("").values() if kind == "officeDocument")
        parts = parts_of(main)
        strings = [path for kind, path in parts.values() if kind == "sharedStrings"]
        shared = [_text(s) for path in strings for s in ElementTree.fromstring(book.read(path))]
        for sheet in ElementTree.fromstring(book.read(main)).iter():
            if _local(sheet.tag) != "sheet":
                continue
            kind, path = parts[next(v for k, v in sheet.items() if _local(k) == "id" and "}" in k)]
            if kind == "worksheet":
                with book.open(path) as data:
                    yield sheet.get("name"), _sheet_rows(data, shared)


def csv_rows(content: bytes) -> Iterator[Row]:
    csv.field_size_limit(2**31 - 1)
    for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")):
        yield dict(enumerate(row))


def _sheet_cells(rows: Iterator[Row]) -> Iterator[tuple[int, int, str | None, str]]:
    """Non-blank cells below the header, which is the first row that has any."""
    header, index = None, 0
    for row in rows:
        cells = {at: text for at, value in row.items() if (text := value.strip(WHITESPACE))}
        if not cells:
            continue
        if header is None:
            header = cells
            continue
        yield from ((index, at, header.get(at), text) for at, text in cells.items())
        index += 1


def _file_cells(kind: str, content: bytes) -> list[tuple]:
    sheets = workbook_sheets(content) if kind == "workbook" else [(None, csv_rows(content))]
    return [(name, *cell) for name, rows in sheets for cell in _sheet_cells(rows)]


class _Number(str):
    """A number as it is written."""


class _Members(list):
    """Keys and values of an object, in order and with repeated keys."""


def _json_text(value) -> str:
    """A value's JSON text without white space between its parts."""
    if isinstance(value, _Members):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json_text(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _json_fields(record: _Members) -> dict[str | None, str]:
    """Text of every value by its dotted name; of equal names the last counts."""
    fields, open_members = {}, [("", iter(record))]
    while open_members:
        path, members = open_members[-1]
        key, value = next(members, (None, None))
        if key is None:
            open_members.pop()
        elif isinstance(value, _Members):
            open_members.append((f"{path}{key}.", iter(value)))
        else:
            text = "" if value is None else value if isinstance(value, str) else _json_text(value)
            fields[f"{path}{key}".strip(WHITESPACE) or None] = text.strip(WHITESPACE)
    return fields


def _json_records(content: bytes) -> Iterator[tuple[int, str | None, str]]:
    """Record, field and text of every value that isn't blank."""
    found = json.loads(content.decode("utf-8-sig"), object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number)
    for record, item in enumerate([found] if isinstance(found, _Members) else found):
        if isinstance(item, _Members):
            yield from ((record, field, text) for field, text in _json_fields(item).items() if text)


def _file_records(kind: str, content: bytes) -> list[tuple]:
    """Format, sheet, record, position, field and value of every cell or JSON value."""
    if kind == "json":
        return [(kind, None, record, None, field, text) for record, field, text in _json_records(content)]
    return [(kind, *cell) for cell in _file_cells(kind, content)]


def _file_batches(batches: Iterator[pa.RecordBatch], read: Callable[[str, bytes], list[tuple]], kinds: tuple[str, ...],
                  schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """What ``read`` finds in the files of the given kinds, and a row with a reason for every other file."""
    for batch in batches:
        for file_id, url, kind, content in zip(*batch.columns):
            source, nothing = (file_id.as_py(), url.as_py()), (None,) * (len(schema) - 3)
            if kind.as_py() not in kinds:
                rows = [(*source, *nothing, kind.as_py())]
            else:
                try:
                    rows = [(*source, *cell, None) for cell in read(kind.as_py(), content.as_py())]
                except Exception as error:  # A damaged file is rejected and the others go on.
                    rows = [(*source, *nothing, repr(error))]
            for at in range(0, len(rows), CELLS_AT_ONCE):
                columns = zip(*rows[at:at + CELLS_AT_ONCE])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _with_kind(files: DataFrame) -> DataFrame:
    """``file_id``, ``url``, ``kind`` and ``content`` of every file; the kind is a format or why there is none."""
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    found = content_class(text)
    found = F.when(found.isin("csv", "unknown"), "csv").when(
        (found == "json") & ~text.rlike(r"^\s*[\[{]"), "a single JSON value").otherwise(found)
    kind = (F.when(F.col("content").isNull(), "empty")
            .when(F.substring("content", 1, 4) == F.lit(b"PK\x03\x04"), "workbook")
            .when(~F.is_valid_utf8(F.col("content").cast("string")), "neither a workbook nor UTF-8 text")
            .otherwise(found))
    return files.select("file_id", "url", kind.alias("kind"), "content")


def file_cells(files: DataFrame) -> DataFrame:
    """Cells of every readable file, and one row with a ``reason`` for every other.

    ``files`` has ``file_id``, ``url`` and ``content``. Files that start like a zip
    archive are read as workbooks; other UTF-8 text that is neither blank, JSON
    nor a web page is read as comma-separated.
    """
    return _with_kind(files).mapInArrow(
        partial(_file_batches, read=_file_cells, kinds=("workbook", "csv"), schema=CELL_ARROW), CELL_SCHEMA)


def file_records(files: DataFrame) -> DataFrame:
    """Values of every readable file, JSON included, and one row with a ``reason`` for every other.

    A cell's ``record`` is its row, its ``position`` its column and its ``field`` the
    header. A JSON object is one record and a list of them has a record each;
    objects within give dotted fields, and a list within is one value, its text.
    """
    return _with_kind(files).mapInArrow(
        partial(_file_batches, read=_file_records, kinds=("workbook", "csv", "json"), schema=RECORD_ARROW), RECORD_SCHEMA)


def fetched_links(links: DataFrame, pages: DataFrame, files: DataFrame) -> DataFrame:
    """Links of pages with the file that stood behind each when its page was visited.

    That is the earliest fetch of exactly this URL that is not older than the
    page's, the smallest ``file_id`` if there are several; ``file_id`` is null for links
    that were never fetched. Each fetch covers the time since the one before it, so
    a link meets one fetch, and a link that most pages share can be split up.
    """
    before = Window.partitionBy("url").orderBy("fetched_at")
    fetches = (files.groupBy("url", "fetched_at").agg(F.min("file_id").alias("file_id"))
               .select(F.col("url").alias("link"), "file_id", F.col("fetched_at").alias("until"),
                       F.lag("fetched_at").over(before).alias("since")))
    visits = links.join(pages.select("page_id", "source_name", "fetched_at"), "page_id")
    current = (visits["link"] == fetches["link"]) & (F.col("fetched_at") <= F.col("until")) & (
        F.col("since").isNull() | (F.col("fetched_at") > F.col("since")))
    return visits.join(fetches, current, "left").select("page_id", "source_name", "position", visits["link"], "file_id")
