"""Data tables and file links of landed web pages.

HTML cannot be parsed with Spark expressions, so pages go through Python's
standard ``html.parser`` inside ``mapInArrow``: each task parses its own
pages batch by batch and emits one row per table cell or link. Only the
page id, URL and HTML columns are shipped to Python; everything after the
parse (filters, joins, type inference) is back in Spark.
"""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.cleaning import URL_PATTERN

# Ship this module's parsing code to Python workers with the task itself, so
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

MAX_TABLES = 10
MAX_LINKS = 5
DATA_SUFFIXES = (".csv", ".xls", ".xlsx")
# Tags whose text is not visible.
_HIDDEN = {"script", "style", "template", "noscript"}
# Most columns and rows that one cell may span, as browsers have it.
MAX_COLUMNS, MAX_ROWS = 1000, 65534


def _span(attrs: list[tuple[str, str | None]], name: str, most: int) -> int:
    """How many columns or rows a cell spans; 1 if it says nothing usable. No rows at all means all that follow."""
    stated = re.match(r"\s*\+?(\d+)", dict(reversed(attrs)).get(name) or "")
    size = min(int(stated[1][:9]), most) if stated else 1
    return size or (most if name == "rowspan" else 1)


class _PageParser(HTMLParser):
    """Collects tables (as rows of cell texts) and anchor hrefs in document order.

    Tables may nest; a cell's text belongs to the innermost open table. A cell that
    spans columns or rows stands in every place it covers, inside its section of the
    table; cells that come later take the next free places.
    Unclosed ``tr``, ``td`` and ``th`` elements are closed by the next row,
    cell or the end of their table.
    """

    def __init__(self, max_tables: int):
        super().__init__(convert_charrefs=True)
        self.max_tables = max_tables
        self.tables: list[list[list[str | None]]] = []
        self.stack: list[dict] = []
        self.links: list[str] = []
        self.hidden = 0

    def _cur(self):
        return self.stack[-1] if self.stack else None

    def _close_cell(self, t):
        if t["cell"] is not None:
            text = "".join(t["cell"]).strip() or None
            columns, rows = t["span"]
            at = 0
            for _ in range(columns):
                while at in t["row"]:
                    at += 1
                t["row"][at] = text
                if rows > 1:
                    t["below"][at] = (text, rows - 1)
            t["cell"] = None

    def _open_row(self, t):
        """A new row starts with the cells that reach down into it."""
        t["row"] = {at: text for at, (text, _) in t["below"].items()}
        t["below"] = {at: (text, rows - 1) for at, (text, rows) in t["below"].items() if rows > 1}

    def _close_row(self, t):
        self._close_cell(t)
        if t["row"] is not None:
            t["rows"].append([t["row"].get(at) for at in range(max(t["row"], default=-1) + 1)])
            t["row"] = None

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN:
            self.hidden += 1
            return
        if tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.links.append(v)
                    break
        if tag == "table":
            idx = len(self.tables)
            rows: list = []
            self.tables.append(rows)
            self.stack.append({"rows": rows, "row": None, "cell": None, "span": (1, 1), "below": {}, "index": idx})
            return
        t = self._cur()
        if t is None:
            return
        if tag == "tr":
            self._close_row(t)
            self._open_row(t)
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row(t)
            t["below"] = {}
        elif tag in ("td", "th"):
            self._close_cell(t)
            if t["row"] is None:
                self._open_row(t)
            t["cell"], t["span"] = [], (_span(attrs, "colspan", MAX_COLUMNS), _span(attrs, "rowspan", MAX_ROWS))
        elif tag == "br" and t["cell"] is not None:
            t["cell"].append(" ")

    def handle_endtag(self, tag):
        if tag in _HIDDEN:
            self.hidden = max(0, self.hidden - 1)
            return
        t = self._cur()
        if t is None:
            return
        if tag == "table":
            self._close_row(t)
            self.stack.pop()
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)

    def handle_data(self, data):
        if self.hidden:
            return
        t = self._cur()
        if t is not None and t["cell"] is not None:
            t["cell"].append(data)

    def finish(self):
        self.close()
        while self.stack:
            self._close_row(self.stack.pop())


def parse_page(html: str, max_tables: int = MAX_TABLES):
    p = _PageParser(max_tables)
    p.feed(html or "")
    p.finish()
    return p.tables[:max_tables], p.links


def table_cells(rows):
    """Header and kept cells of one table, or None when the table is skipped.

    Row 0 is the header. A table without data rows or with fewer than two
    columns is skipped. Then data rows whose cells are all empty and columns
    whose data cells are all empty are dropped, and the rest renumbered.
    """
    if len(rows) < 2:
        return None
    width = max(len(r) for r in rows)
    if width < 2:
        return None
    header = list(rows[0]) + [None] * (width - len(rows[0]))
    data = [list(r) + [None] * (width - len(r)) for r in rows[1:]]
    data = [r for r in data if any(c is not None for c in r)]
    keep = [j for j in range(width) if any(r[j] is not None for r in data)]
    if not data or not keep:
        return None
    out = []
    for i, r in enumerate(data):
        for jj, j in enumerate(keep):
            out.append((i, jj, header[j], r[j]))
    return out


CELL_SCHEMA = ("page_id bigint, url string, source_name string, table_index int, row_index int, "
               "column_index int, header string, value string, error string")
_CELL_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("source_name", pa.string()),
                         ("table_index", pa.int32()), ("row_index", pa.int32()),
                         ("column_index", pa.int32()), ("header", pa.string()),
                         ("value", pa.string()), ("error", pa.string())])


def _page_rows(page: tuple, html: str) -> list[tuple]:
    try:
        tables, _ = parse_page(html)
    except Exception as exc:  # a page the parser cannot read goes to rejects
        return [(*page, None, None, None, None, None, repr(exc))]
    return [(*page, ti, ri, ci, head.strip() if head is not None else None, val, None)
            for ti, rows in enumerate(tables) for ri, ci, head, val in table_cells(rows) or ()]


def _cells_batches(batches):
    for b in batches:
        rows = [row for *page, html in zip(*(c.to_pylist() for c in b.columns))
                for row in _page_rows(tuple(page), html)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CELL_ARROW)],
                                             schema=_CELL_ARROW)


def page_cells(pages: DataFrame) -> DataFrame:
    """Raw cell rows of every page, plus one error row per page that fails."""
    return pages.select("page_id", "url", "source_name", "html").mapInArrow(_cells_batches, CELL_SCHEMA)


def split_cells(cells: DataFrame, extraction_date: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Cells of the readable pages, and the pages that failed, from ``page_cells``.

    A job that needs both writes the parsed cells first, so that pages are parsed once.
    """
    good = cells.where(F.col("error").isNull()).select(
        "page_id", "url", "source_name", "table_index", "row_index", "column_index", "header", "value",
        F.lit(extraction_date).cast("timestamp_ntz").alias("extraction_date"))
    rejects = cells.where(F.col("error").isNotNull()).select("page_id", F.col("error").alias("reason"))
    return good, rejects


LINK_SCHEMA = "page_id bigint, position int, link string, file_type string"
_LINK_ARROW = pa.schema([("page_id", pa.int64()), ("position", pa.int32()),
                         ("link", pa.string()), ("file_type", pa.string())])


def data_links(html: str, base: str, limit: int = MAX_LINKS):
    """The first ``limit`` hrefs ending exactly in a data-file suffix, resolved."""
    _, links = parse_page(html, max_tables=0)
    out = []
    for href in links:
        for suf in DATA_SUFFIXES:
            if href.endswith(suf):
                try:
                    link = urljoin(base, href)
                except ValueError:  # no valid reference: kept as it is written
                    link = href
                out.append((link, suf[1:]))
                break
        if len(out) == limit:
            break
    return out


def _links_batches(batches):
    for b in batches:
        cols = b.to_pydict()
        out = {k: [] for k in ("page_id", "position", "link", "file_type")}
        for pid, url, html in zip(cols["page_id"], cols["url"], cols["html"]):
            try:
                found = data_links(html, url)
            except Exception:  # an unreadable page has no links
                found = []
            for pos, (link, kind) in enumerate(found):
                out["page_id"].append(pid)
                out["position"].append(pos)
                out["link"].append(link)
                out["file_type"].append(kind)
        yield pa.RecordBatch.from_pydict(out, schema=_LINK_ARROW)


def collect_data_links(pages: DataFrame) -> DataFrame:
    """First five data-file links per page with a valid URL, as absolute URLs."""
    valid = pages.where(F.coalesce(F.col("url").rlike(URL_PATTERN), F.lit(False)))
    return valid.select("page_id", "url", "html").mapInArrow(_links_batches, LINK_SCHEMA)
