"""Rules learnt on one table and applied to another, against a plain version."""

import re

import numpy as np
from pyspark.sql import functions as F

from statloom.functions.columns import NUMBER_PATTERN, WHITESPACE
from statloom.operators.cleaning_rules import CleaningRules
from statloom.plans import queries
from statloom.sources.tables import read_table

SCHEMA = "id int, `Área (km²)` string, day string, mostly string, few string"


def table(spark):
    rows = [(i, f" {i} ", f"2020-01-{i % 28 + 1:02}", None if i % 10 else "1", "7" if i % 2 else "a") for i in range(40)]
    return spark.createDataFrame(rows, SCHEMA)


def test_rules_apply_without_looking_at_new_rows(spark, scratch):
    CleaningRules.fit(table(spark), table(spark).columns[1:]).save(spark, f"{scratch}/rules")
    rules = CleaningRules.load(spark, f"{scratch}/rules")
    new = spark.createDataFrame([(1, "100", "soon", "1", "b"), (2, " 5 ", "2021-02-03", None, " "), (3, "x", None, "", "7")],
                                SCHEMA)
    found = rules.transform(new)
    assert found.columns == ["id", "área_km²", "day", "few"]
    assert [(r[1], r[2] and str(r[2].date()), r[3]) for r in found.orderBy("id").collect()] == [
        (None, None, "b"), (5.0, "2021-02-03", None), (None, None, "7")]
    cells = rules.transform_cells(new, ["id"])
    alone = [r for i in (1, 2, 3) for r in rules.transform_cells(new.where(F.col("id") == i), ["id"]).collect()]
    assert sorted(map(str, cells.collect())) == sorted(map(str, alone))
    assert {(r.source_column, r.dropped, r.masked_cells) for r in rules.report(cells).collect()} == {
        ("Área (km²)", False, 1), ("day", False, 0), ("mostly", True, 0), ("few", False, 0)}


def test_rules_clean_a_stream(spark, scratch):
    rules = CleaningRules.fit(table(spark), table(spark).columns[1:])
    table(spark).write.parquet(f"{scratch}/landed")
    stream = rules.transform(spark.readStream.schema(table(spark).schema).parquet(f"{scratch}/landed"))
    stream.writeStream.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start(
        f"{scratch}/clean", "parquet").awaitTermination()
    assert spark.read.parquet(f"{scratch}/clean").exceptAll(rules.transform(table(spark))).isEmpty()


def test_no_rows_to_learn_from(spark):
    rules = CleaningRules.fit(table(spark).limit(0), ["day", "few"])
    assert {r.inferred_type for r in rules.rules} == {"text"}
    assert rules.transform(table(spark)).count() == 40


def test_later_editions_equal_a_plain_cleaning(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = read_table(spark, folder, "wide_indicator_file").toPandas()
    texts = [c for c in lines.columns if c not in ("line_id", "edition", "year")]
    clean = lines[texts].map(lambda v: (v or "").strip(WHITESPACE) or None)
    old = lines.edition <= lines.edition.max() / 2
    wanted = {}
    for c in texts:
        known, new = clean[old][c], clean[~old][c]
        if known.isna().mean() > 0.7:
            continue
        stated = known.map(lambda v: v is not None and bool(re.match(NUMBER_PATTERN, v)))
        if stated.mean() <= 0.8:
            wanted |= {(i, c): ("text", v, None, False) for i, v in zip(lines[~old].line_id, new)}
            continue
        low, high = np.percentile(known[stated].astype(float), [25, 75])
        for i, v in zip(lines[~old].line_id, new):
            number = float(v) if v is not None and re.match(NUMBER_PATTERN, v) else None
            out = number is not None and not low - 1.5 * (high - low) <= number <= high + 1.5 * (high - low)
            wanted[i, c] = ("numeric", None, None if out else number, out)
    found = {(r.line_id, r.column_name): tuple(r[2:]) for r in queries.clean_new_editions(spark, folder).collect()}
    assert found == wanted and any(v[3] for v in found.values())
