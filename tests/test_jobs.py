"""Jobs that write tables, run over the odd-rows tables into a scratch folder.

The panel cleaning job is checked against a brute-force version in plain
Python (repeated rows, padded names, nulls and outliers; None and NaN stay
distinct, as they do in Spark), the observation cleaning job against the same
steps as one plan, and the publish job by its exported files.
"""

from __future__ import annotations

import glob
import math
import os
import threading
from collections import Counter

import numpy as np
import pytest

from statloom.functions.columns import WHITESPACE
from statloom.operators import cleaning
from statloom.operators.cleaning import OUTLIER_MIN_VALUES, SPARSE_SHARE
from statloom.plans import pipelines
from statloom.plans import queries as q


def _is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)


def _brute_force(rows, columns, types):
    # 1. exact repeats once, NaN equal to NaN as in a grouping
    seen, deduped = set(), []
    for r in rows:
        key = tuple("NaN" if _is_nan(v) else v for v in r)
        if key not in seen:
            seen.add(key)
            deduped.append(list(r))
    # 2. trim text, blank to null
    for r in deduped:
        for i, c in enumerate(columns):
            if types[c] == "string" and r[i] is not None:
                r[i] = r[i].strip(WHITESPACE) or None
    # 3. drop columns more than 70% null (NaN is a value)
    n = len(deduped)
    dropped = [c for i, c in enumerate(columns)
               if n and sum(r[i] is None for r in deduped) / n > SPARSE_SHARE]
    keep = [i for i, c in enumerate(columns) if c not in dropped]
    # 4. fences per double column over all rows; NaN becomes null
    masked = {}
    for i in keep:
        c = columns[i]
        if types[c] != "double":
            continue
        vals = [r[i] for r in deduped if r[i] is not None and not _is_nan(r[i])]
        lo = hi = None
        if len(vals) >= OUTLIER_MIN_VALUES:
            q1, q3 = np.percentile(vals, [25, 75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        hits = 0
        for r in deduped:
            v = r[i]
            if v is None or _is_nan(v):
                r[i] = None
            elif lo is not None and (v < lo or v > hi):
                r[i] = None
                hits += 1
        masked[c] = hits
    cleaned = [tuple(r[i] for i in keep) for r in deduped]
    return cleaned, [columns[i] for i in keep], len(rows) - n, dropped, masked


def test_clean_commune_panel_matches_brute_force(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/commune_panel.parquet")
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    want_rows, want_cols, dups, dropped, masked = _brute_force(
        [tuple(r) for r in raw.collect()], raw.columns, types)

    got = q.clean_commune_panel(spark, odd_dir, scratch)
    assert got.columns == want_cols
    assert Counter(tuple(r) for r in got.collect()) == Counter(want_rows)

    report = spark.read.parquet(f"{scratch}/cleaning_report").collect()
    items = {(r.item, r.column): r["count"] for r in report}
    assert items[("duplicates_removed", None)] == dups
    assert {c for (i, c) in items if i == "column_dropped"} == set(dropped)
    assert {c: n for (i, c), n in items.items() if i == "masked_cells"} == masked
    assert dups > 0 and sum(masked.values()) > 0


def test_clean_observations_job_equals_one_plan(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/observations.parquet")
    flagged = cleaning.clean_observations(raw)
    want = Counter(tuple(r) for r in cleaning.cleaned_rows(flagged).collect())
    got = q.clean_observations(spark, odd_dir, scratch)
    assert Counter(tuple(r) for r in got.collect()) == want
    report = spark.read.parquet(f"{scratch}/cleaning_report")
    assert Counter(tuple(r) for r in report.collect()) == Counter(
        tuple(r) for r in cleaning.cleaning_summary(raw, flagged).collect())


def test_publish_star_exports_non_empty_tables(spark, odd_dir, scratch):
    fact = pipelines.publish_star(spark, odd_dir, scratch)
    written = {n: spark.read.parquet(f"{scratch}/{n}").count()
               for n in ("fact_table", "dim_time", "dim_geography", "dim_indicators",
                         "key_trends", "regional_disparities", "priority_actions")}
    assert written["fact_table"] == fact.count() > 0
    assert set(os.listdir(f"{scratch}/export")) == {n for n, rows in written.items() if rows}
    for name, rows in written.items():
        if not rows:
            continue
        parts = sorted(glob.glob(f"{scratch}/export/{name}/part-*.csv"))
        with open(parts[0], encoding="utf-8") as fh:
            assert fh.read(1) == "\ufeff"
        back = spark.read.option("header", True).option("multiLine", True) \
            .csv(f"{scratch}/export/{name}")
        assert back.count() == rows


def test_collecting_and_analysing_run_side_by_side(spark, monkeypatch):
    """Neither job waits for the other's end: each goes on only once both have begun."""
    both = threading.Barrier(2, timeout=20)

    class Met(Exception):
        pass

    def ingest(*_):
        both.wait()
        raise Met

    monkeypatch.setattr(pipelines, "ingest_run", ingest)
    monkeypatch.setattr(pipelines, "analysis_run", lambda *_: both.wait())
    with pytest.raises(Met):
        pipelines.refresh_run(spark, "unread", "unwritten")
