"""Removal of passages that an earlier document already has, by prefix doubling.

Every position of a text has a name: a 64-bit number standing for the string of
some length that starts there. A name of double length is made from the pair of
names at the position and at an offset, so names grow from one byte to any
length in a few steps. Spark sorts positions by name; positions whose name
starts in one document only are done, the others go on with longer names until
they reach the wanted length.

Only positions chosen by content are sorted first: of the short names inside
every window of the wanted length, the smallest. Equal windows choose equal
names, so a window whose chosen name is unique cannot repeat either.
Consecutive windows that choose the same name form runs, each short enough that
its first and last window together cover all of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.staging import release_shuffles, staged

# Odd constants that mix the two names of a pair.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)
# Rows that a task hands to Spark at once.
ROWS = 200_000

RUN_SCHEMA = "name long, run long, doc_id long, start int, windows int"


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * MIX_B + (second ^ (second >> np.uint64(29))) * MIX_A
    return mixed ^ (mixed >> np.uint64(32))


def _longer(names: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Names of ``wanted`` bytes from names of ``length``, pairing them at growing offsets."""
    while length < wanted:
        offset = min(length, wanted - length)
        names = _pair(names[:-offset], names[offset:])
        length += offset
    return names


def position_names(text: bytes, short: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of both lengths at each position of a text that is long enough."""
    single = np.frombuffer(text, np.uint8).astype(np.uint64)
    first = _longer(_pair(single, single), 1, short)
    return first, _longer(first, short, wanted)


def runs(text: bytes, short: int, wanted: int) -> tuple[np.ndarray, ...]:
    """Chosen name, name of the whole run, first window and number of windows, per run."""
    first, full = position_names(text, short, wanted)
    least, length, span = first, 1, wanted - short + 1
    while length < span:
        offset = min(length, span - length)
        least = np.minimum(least[:-offset], least[offset:])
        length += offset
    start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    # Where text repeats itself, one name can stay the smallest for longer than two windows reach.
    pieces = -(-np.diff(np.append(start, len(least))) // wanted)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + nth * wanted
    windows = np.diff(np.append(start, len(least)))
    whole = _pair(full[start], full[start + windows - 1]) + windows.astype(np.uint64)
    return least[start], whole, start, windows


def _batch(columns: list[list[np.ndarray]], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [np.concatenate(c) if c else np.empty(0) for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(a.view(np.int64) if a.dtype == np.uint64 else a).cast(f.type)
         for a, f in zip(arrays, schema)], schema=schema)


RUN_ARROW = pa.schema([("name", pa.int64()), ("run", pa.int64()), ("doc_id", pa.int64()),
                       ("start", pa.int32()), ("windows", pa.int32())])
WINDOW_ARROW = pa.schema([("name", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32())])


def _run_batches(batches: Iterator[pa.RecordBatch], short: int, wanted: int
                 ) -> Iterator[pa.RecordBatch]:
    out, rows = [[] for _ in RUN_ARROW], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            name, run, start, windows = runs(text.as_py(), short, wanted)
            for column, values in zip(out, (name, run, np.full(len(name), doc_id), start, windows)):
                column.append(values)
            rows += len(name)
            if rows >= ROWS:
                yield _batch(out, RUN_ARROW)
                out, rows = [[] for _ in RUN_ARROW], 0
    yield _batch(out, RUN_ARROW)


def _window_batches(batches: Iterator[pa.RecordBatch], short: int, wanted: int
                    ) -> Iterator[pa.RecordBatch]:
    out, rows = [[] for _ in WINDOW_ARROW], 0
    for batch in batches:
        for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1),
                                       batch.column(2).to_pylist()):
            _, full = position_names(text.as_py(), short, wanted)
            start = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in found])
            start = start[start < len(full)]
            for column, values in zip(out, (full[start], np.full(len(start), doc_id), start)):
                column.append(values)
            rows += len(start)
            if rows >= ROWS:
                yield _batch(out, WINDOW_ARROW)
                out, rows = [[] for _ in WINDOW_ARROW], 0
    yield _batch(out, WINDOW_ARROW)


def repeated_windows(docs: DataFrame, length: int = 50, short: int = 24) -> DataFrame:
    """Runs of windows (``doc_id``, ``start``, ``windows``) that a smaller doc_id also has.

    A window is a string of ``length`` bytes, named by its first byte's position.
    ``docs`` has ``doc_id`` and a binary ``text``.
    """
    long_enough = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    named = long_enough.mapInArrow(partial(_run_batches, short=short, wanted=length), RUN_SCHEMA)
    same_run = Window.partitionBy("name", "run").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_name = Window.partitionBy("name")
    shared = (named.repartition("name")
              .withColumn("first_doc", F.first("doc_id").over(same_run))
              .withColumns({"least": F.min("doc_id").over(same_name),
                            "most": F.max("doc_id").over(same_name),
                            "differs": F.min("run").over(same_name) != F.max("run").over(same_name)})
              .withColumn("whole", F.col("doc_id") > F.col("first_doc"))
              .where("least < most AND (whole OR differs)")
              .select("doc_id", "start", "windows", "whole"))
    shared = staged(shared, "shared-runs")

    # Runs that share a chosen name but are not alike: compare their windows one by one.
    unlike = staged(shared.where("NOT whole").groupBy("doc_id")
                    .agg(F.collect_list(F.struct("start", "windows")).alias("found")), "unlike-runs")
    release_shuffles(docs.sparkSession)
    windows = (long_enough.join(unlike, "doc_id").select("doc_id", "text", "found")
               .mapInArrow(partial(_window_batches, short=short, wanted=length),
                           "name long, doc_id long, start int"))
    same_window = Window.partitionBy("name").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    single = (windows.withColumn("first_doc", F.first("doc_id").over(same_window))
              .where("doc_id > first_doc")
              .select("doc_id", "start", F.lit(1).alias("windows")))
    single = staged(single, "shared-windows")
    return shared.where("whole").select("doc_id", "start", "windows").union(single)


def cut(text: bytes, found: list[dict], length: int) -> tuple[bytes, int, int]:
    """The bytes outside all found windows, the number removed and of removed stretches."""
    size = len(text)
    edges = np.zeros(size + 1, np.int64)
    start = np.array([r["start"] for r in found])
    stop = start + np.array([r["windows"] for r in found]) - 1 + length
    np.add.at(edges, np.minimum(start, size), 1)
    np.add.at(edges, np.minimum(stop, size), -1)
    removed = np.cumsum(edges[:-1]) > 0
    spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1])) if size else 0
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), spans


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int, as_text: bool
                 ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1).to_pylist()):
            text = text.as_py()
            rest, n, pieces = cut(text, found, length) if found else (text, 0, 0)
            # A cut can fall inside a character; text leaves out what remains of it.
            kept.append(rest.decode("utf-8", "ignore") if as_text and rest is not None else rest)
            removed.append(n)
            spans.append(pieces)
        columns = [*batch.columns[:-2], pa.array(kept, pa.string() if as_text else pa.binary()),
                   pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        names = [*batch.schema.names[:-2], "kept", "n_removed", "n_spans"]
        yield pa.RecordBatch.from_arrays(columns, names)


def remove_repeats(docs: DataFrame, length: int = 50, short: int = 24, as_text: bool = False
                   ) -> DataFrame:
    """Drop from each text every byte inside a ``length``-byte string of an earlier document.

    Earlier means a smaller doc_id; strings are compared as they stand in the
    input, never across documents. Returns the columns of ``docs`` other than
    ``text``, then ``kept`` (the remaining bytes, or whole characters of them if
    ``as_text``), ``n_removed`` and ``n_spans`` (maximal removed stretches). A
    null text stays null. Rows without doc_id are returned unchanged and remove
    nothing. Repeated rows of one doc_id do not remove each other.
    """
    text = F.col("text").cast("binary").alias("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    found = staged(repeated_windows(rows, length, short).groupBy(F.col("doc_id").alias("_found_in"))
                   .agg(F.collect_list(F.struct("start", "windows")).alias("found")), "repeats")
    release_shuffles(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]
    joined = docs.join(found, docs.doc_id == found._found_in, "left").select(
        *[docs[c] for c in others], text, "found")
    schema = (docs.select(*others).schema.add("kept", "string" if as_text else "binary")
              .add("n_removed", "long").add("n_spans", "long"))
    return joined.mapInArrow(partial(_cut_batches, length=length, as_text=as_text), schema)
