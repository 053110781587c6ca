"""Column profiles checked against a brute-force profile in plain Python.

The tables are built here with nulls, NaN, repeated rows, an all-null column,
a boolean column and an empty table, and the exact profile must match it
cell for cell; the approximate profile must stay within its stated error.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from statloom.functions.ranks import gini_by, value_ranks
from statloom.operators import cleaning, correlation, quality
from statloom.plans import star

SCHEMA = "name string, year int, amount double, flag boolean, empty double"
ROWS = [
    ("a", 2001, 1.5, True, None),
    ("a", 2001, 1.5, True, None),
    (" b", 2002, float("nan"), False, None),
    (None, None, None, None, None),
    ("c", 2002, -4.0, True, None),
    ("d", 2010, 10.25, None, None),
    ("e", 1999, 3.0, False, None),
]
OTHER_SCHEMA = "code string, value double"
OTHER_ROWS = [("x", 2.0), ("y", 2.0), ("z", 8.0), ("x", None)]


def _expected(name: str, columns: dict[str, list], types: dict[str, str], places: int,
              with_std: bool) -> dict:
    out = {}
    rows = len(next(iter(columns.values())))
    for c, s in columns.items():
        # Spark counts NaN as a value, not a null: only None is null here.
        nulls = int(sum(v is None for v in s))
        non_null = [v for v in s if v is not None]
        numeric = types[c] in ("int", "double", "boolean")
        nums = [float(v) for v in non_null
                if numeric and not (isinstance(v, float) and math.isnan(v))]
        rec = {"data_type": types[c], "non_null": rows - nulls, "nulls": nulls,
               "null_pct": 100.0 * nulls / rows if rows else None,
               "distinct": len({("nan" if isinstance(v, float) and math.isnan(v) else v)
                                for v in non_null}),
               "min": min(nums) if numeric and nums else None,
               "max": max(nums) if numeric and nums else None,
               "mean": round(float(np.mean(nums)), places) if numeric and nums else None,
               "median": float(np.median(nums)) if numeric and nums else None}
        if with_std:
            rec["std"] = (round(float(np.std(nums, ddof=1)), places)
                          if numeric and len(nums) > 1 else None)
        out[(name, c)] = rec
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _frame(rows, schema):
    """Column name to its list of values, None kept as None."""
    cols = [c.split()[0] for c in schema.split(", ")]
    return {c: [r[i] for r in rows] for i, c in enumerate(cols)}


def _types(schema):
    return {c.split()[0]: c.split()[1] for c in schema.split(", ")}


@pytest.fixture()
def tables(spark):
    return {"facts": spark.createDataFrame(ROWS, SCHEMA),
            "codes": spark.createDataFrame(OTHER_ROWS, OTHER_SCHEMA)}


def test_data_dictionary_matches_pandas(tables):
    got = {(r.dataset, r.column): r.asDict() for r in quality.data_dictionary(tables).collect()}
    want = _expected("facts", _frame(ROWS, SCHEMA), _types(SCHEMA), 2, False)
    want.update(_expected("codes", _frame(OTHER_ROWS, OTHER_SCHEMA), _types(OTHER_SCHEMA), 2,
                          False))
    assert set(got) == set(want)
    for key, rec in want.items():
        for field, value in rec.items():
            assert _same(got[key][field], value), (key, field, got[key][field], value)


def test_column_profile_adds_std_and_type_counts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.column: r.asDict() for r in quality.column_profile(df, "facts").collect()}
    want = _expected("facts", _frame(ROWS, SCHEMA), _types(SCHEMA), 3, True)
    for (_, c), rec in want.items():
        for field, value in rec.items():
            assert _same(got[c][field], value), (c, field, got[c][field], value)
    assert got["amount"]["type_count"] == 2 and got["name"]["type_count"] == 1


def test_approximate_dictionary_within_bounds(tables):
    exact = {(r.dataset, r.column): r for r in quality.data_dictionary(tables).collect()}
    approx = {(r.dataset, r.column): r
              for r in quality.data_dictionary(tables, approx=True).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert (a.non_null, a.nulls, a.min, a.max, a.mean) == (e.non_null, e.nulls, e.min,
                                                                e.max, e.mean)
        assert abs(a.distinct - e.distinct) <= max(1, 0.05 * e.distinct)
        assert (a.median is None) == (e.median is None)


def test_empty_table_profile(spark):
    empty = spark.createDataFrame([], "v double, t string")
    rows = quality.data_dictionary({"none": empty}).collect()
    assert {r.column for r in rows} == {"v", "t"}
    assert all(r.non_null == 0 and r.null_pct is None and r.median is None for r in rows)


def _row_key(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


def test_dataset_summary_and_issues_match_brute_force(spark):
    years = [("a", 1850, 1.0), ("a", 1850, 1.0), ("b", None, None), ("c", 2031, float("nan")),
             ("c", 2031, float("nan")), (None, 2000, None), ("d", 2010, None)]
    schema = "name string, year int, amount double"
    tables = {"facts": spark.createDataFrame(ROWS, SCHEMA),
              "years": spark.createDataFrame(years, schema),
              "none": spark.createDataFrame([], schema)}
    raw = {"facts": ROWS, "years": years, "none": []}
    summary = {r.dataset: r for r in quality.dataset_summary(tables).collect()}
    assert set(summary) == {"facts", "years"}
    issues = {(r.dataset, r.issue, r.column): r["count"]
              for r in quality.quality_issues(tables).collect()}
    want_issues = {}
    for name, rows in raw.items():
        ncols = len(tables[name].columns)
        nulls = sum(v is None for r in rows for v in r)
        dups = len(rows) - len({_row_key(r) for r in rows})
        if rows:
            s = summary[name]
            assert (s.rows, s.columns, s.has_nulls, s.duplicate_rows) == (
                len(rows), ncols, nulls > 0, dups)
            assert s.null_pct == pytest.approx(100.0 * nulls / (len(rows) * ncols))
        if dups:
            want_issues[(name, "duplicate_rows", None)] = dups
        for i, c in enumerate(tables[name].columns):
            n = sum(r[i] is None for r in rows)
            if rows and n > 0.5 * len(rows):
                want_issues[(name, "high_nulls", c)] = n
        if "year" in tables[name].columns:
            i = tables[name].columns.index("year")
            bad = sum(r[i] is not None and not 1900 <= r[i] <= 2025 for r in rows)
            if bad:
                want_issues[(name, "year_out_of_range", "year")] = bad
    assert issues == want_issues
    assert summary["facts"].numeric_columns == 3 and summary["facts"].date_columns == 0


def test_completeness_and_inconsistencies_match_brute_force(spark, odd_dir):
    panel = spark.read.parquet(f"{odd_dir}/commune_panel.parquet")
    rows = [tuple(r) for r in panel.collect()]
    cols = panel.columns
    tables = {"commune_panel": panel, "none": spark.createDataFrame([], "v double")}
    got = {r.dataset: r for r in quality.completeness_summary(tables).collect()}
    nulls = sum(v is None for r in rows for v in r)
    c = got["commune_panel"]
    assert (c.rows, c.columns, c.null_cells) == (len(rows), len(cols), nulls)
    assert c.completeness == pytest.approx(100.0 * (1 - nulls / (len(rows) * len(cols))))
    assert got["none"].rows == 0 and got["none"].completeness is None

    found = {(r.variable, r.issue): r["count"]
             for r in quality.inconsistencies(panel, "commune_panel").collect()}
    want = {}
    numeric = {f.name for f in panel.schema.fields if f.dataType.simpleString() in
               ("int", "bigint", "double")}
    for i, name in enumerate(cols):
        low = name.lower()
        if name not in numeric:
            continue
        if any(w in low for w in ("population", "count", "nombre", "effectif")):
            n = sum(r[i] is not None and r[i] < 0 for r in rows)
            if n:
                want[(name, "negative_values")] = n
        if any(w in low for w in ("year", "année")):
            n = sum(r[i] is not None and not 1900 <= r[i] <= 2025 for r in rows)
            if n:
                want[(name, "invalid_years")] = n
    assert found == want and want


def test_ranks_send_only_small_tables_to_every_task(spark):
    """The boundaries between ranges go to the values, never the values to the boundaries."""
    df = spark.range(2000).selectExpr("double(id % 37) AS a", "double(id % 11) AS b", "id % 3 AS g")
    for out in (correlation.spearman_matrix(df), gini_by(df, ["g"], "a")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "BuildLeft" not in plan and "BuildRight" in plan


def test_ranks_count_values_once(spark):
    """The sizes of the ranges and the ranks within them come from one shuffle of the counted values."""
    df = spark.range(2000).selectExpr("id % 3 AS g", "IF(id % 10 = 0, NULL, double(id % 37)) AS a", "int(id % 2) AS w")
    ranks = value_ranks(df, ["g"], "a", splits=4, weights=["w"])
    rows = ranks.collect()
    final = ranks._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(g#\w+, range_id#\w+, value#", final)) == 1
    values = [(i % 3, i % 37, i % 2) for i in range(2000) if i % 10]
    assert len(rows) == 3 * 37
    for r in rows:
        lower = [w for g, a, w in values if g == r.g and a < r.value]
        assert (r.below, r.below_w) == (len(lower), sum(lower))
        assert r.n == sum(g == r.g for g, _, _ in values)


def test_profiles_and_masking_move_no_whole_rows(spark):
    """Each value is counted apart from its row's other columns, and fences go to the rows they mask."""
    df = spark.range(400).selectExpr("string(id % 3) AS indicator_code", "double(id % 50) AS value", "string(id % 7) AS name")
    profile = quality.column_profile(df)
    assert "count(distinct" not in profile._jdf.queryExecution().analyzed().toString()
    assert {r.column: r.distinct for r in profile.collect()} == {"indicator_code": 3, "value": 50, "name": 7}
    masked = cleaning.mask_outliers(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in masked and "hashpartitioning" not in masked


def test_counted_rows_serve_checks_cleaning_and_summary(spark):
    """Rows that were counted once stand for the raw rows in every later step, nulls and repeats included."""
    raw = spark.createDataFrame(
        [("a", "x", 2000, 1.0)] * 3 + [(None, "x", 1850, -2.0), (" a ", "x", 2001, float("nan")), (" ", None, None, None)] * 2
        + [("b", "x", 2002, 1e9), *[("b", "x", 2003, float(i)) for i in range(12)]],
        "source string, indicator_code string, year int, value double")
    counted = cleaning.counted_rows(raw)

    def rows(df):
        return sorted(map(str, df.collect()))

    want = rows(cleaning.cleaning_summary(raw, cleaning.flag_observations(cleaning.dedupe_text(raw))))
    assert rows(cleaning.cleaning_summary(None, cleaning.flag_observations(cleaning.dedupe_text(counted)))) == want
    assert len(want) == 3
    checks = {"t": quality.row_checks(counted)}
    assert rows(quality.quality_issues({"t": raw}, checks=checks)) == rows(quality.quality_issues({"t": raw})) != []
    assert rows(quality.dataset_summary({"t": raw}, checks)) == rows(quality.dataset_summary({"t": raw})) != []


def test_area_levels_do_not_each_read_the_panel(spark, scratch):
    areas = [("x", "R", "D1", "C"), ("x", "R", "D2", "C"), ("x", None, "D", "C"), ("x", "R", "D1", "C")]
    spark.createDataFrame(areas, "country_code string, region string, department string, commune string").write.parquet(f"{scratch}/panel")
    nodes = star.dim_geography(spark.read.parquet(f"{scratch}/panel"))
    assert f"{scratch}/panel" not in nodes._jdf.queryExecution().toString()
    assert "Broadcast" not in nodes._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in nodes.select("geo_id", "name").orderBy("geo_id").collect()] == [
        (1, "x"), (2, "r"), (3, "d1"), (4, "c"), (5, "d2"), (6, "c")]


def test_cleaning_summary_finds_repeated_rows_once(spark):
    """The summary starts from written distinct rows instead of comparing whole rows again."""
    raw = spark.range(60).selectExpr("id % 40 AS obs_id", "string(id % 2) AS source", "'x' AS indicator_code",
                                     "2000 AS year", "double(id % 40) AS value")
    summary = cleaning.cleaning_summary(raw, cleaning.clean_observations(raw))
    assert "Range" not in summary._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.source, r.rows_before, r.duplicates, r.rows_after) for r in summary.collect()} == {
        ("0", 30, 10, 20), ("1", 30, 10, 20)}
