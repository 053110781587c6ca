"""Sharding, url verdicts and nearest neighbours against brute-force versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm.neighbours import search
from statloom.llm.sharding import cut_shards, hilbert_index
from statloom.llm.url_rules import host_of, judge, path_of

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(spark, dims, bits):
    cells = list(product(range(1 << bits), repeat=dims))
    names = [f"c{i}" for i in range(dims)]
    df = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names))
    rows = df.withColumn("i", hilbert_index([F.col(n) for n in names], bits)).orderBy("i").collect()
    assert [r.i for r in rows] == list(range(len(cells)))
    assert all(sum(abs(a[n] - b[n]) for n in names) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", float("nan") if i % 11 == 0 else i % 50 * 1.5, 1)
            for i in range(1003)] + [(5, "s1", 1.0, 1)] * 40
    df = spark.createDataFrame(rows, "id long, source string, size double, slot int")
    got = cut_shards(df, ["source", "size"], ["id"], 10).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(rows) and set(counts) == set(range(10))
    assert max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    few = cut_shards(df.limit(4), ["source", "size"], ["id"], 10).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(i, 0) for i in range(4)]
    assert cut_shards(df.limit(0), ["source", "size"], ["id"], 10).count() == 0


def test_shards_cover_narrow_ranges(spark):
    df = spark.range(4000).select("id", (F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"))
    spans = (cut_shards(df, ["x", "y"], ["id"], 16).groupBy("shard")
             .agg((F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y")).collect())
    assert sum(r.x for r in spans) / 16 < 32 and sum(r.y for r in spans) / 16 < 32


def test_url_parts(spark):
    urls = {"HTTP://A.Example.net/en/1?x#y": ("a.example.net", "/en/1"), "x://h?://b/c": ("h", ""),
            "//no.scheme/a": ("", ""), None: ("", ""), "": ("", ""), "a://É.Com#t/": ("É.com", ""),
            "s://h/a\nb/c?d": ("h", "/a\nb/c"), "a/b://c/d": ("c", "/d")}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select("url", host_of(F.col("url")).alias("h"), path_of(F.col("url")).alias("p")).collect()
    assert {r.url: (r.h, r.p) for r in got} == urls


def test_rules_decide_and_mined_combinations_fill_in(spark):
    urls = [f"http://a{i % 5}.example.net/de/{i}" for i in range(60)]
    urls += [f"http://a{i % 5}.example.net/en/{i}" for i in range(60)]
    urls += [f"http://shop.example.com/de/{i}" for i in range(30)]
    more = {"http://x.org/de/7": "block", "http://x.org/en/7": "allow", "http://x.org/": "allow",
            "http://net/": "block", "http://net": "allow", None: "allow", "nonsense": "allow"}
    rows = [(i, u, "z") for i, u in enumerate([*urls, *more, "http://x.org/de/7"])]
    got = judge(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert len(got) == len(rows)
    by = defaultdict(set)
    for r in got:
        by[r.url].add((r.rule, r.verdict))
    assert by[urls[0]] == {("net/", "block")} and by[urls[60]] == {("example.net/en/", "allow")}
    assert by[urls[120]] == {("example.com/de/", "block")}
    assert {u: next(iter(by[u]))[1] for u in more} == more
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge(empty, RULES).count() == 0


def plain_nearest(rows, k):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q, v in good.items():
        near = sorted((float(np.sqrt(((w - v) ** 2).sum())), i) for i, w in good.items() if i != q)[:k]
        out[q] = [i for _, i in near]
    return out


def test_factor_one_finds_exactly_the_nearest(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + .2 * draw.normal(size=8)).round(1).tolist()) for i in range(900)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] + [1.0] * 7),
             (1004, [float("inf")] * 8), (1005, rows[0][1]), (1006, rows[0][1]), (1006, rows[0][1])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    want = plain_nearest(rows, 5)
    found = defaultdict(list)
    for r in search(df, df, k=5, shard_rows=200).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert found == want
    loose = defaultdict(set)
    for r in search(df, df, k=5, factor=2.0, shard_rows=200).collect():
        loose[r.query_id].add(r.vec_id)
    assert sum(len(loose[q] & set(ids)) for q, ids in want.items()) >= .9 * sum(map(len, want.values()))
    assert search(df.limit(3), df.limit(3), k=5).count() == 6
    assert search(df.limit(0), df.limit(0), k=5).count() == 0


def test_texts_that_begin_alike_lie_in_few_shards(spark):
    """Twenty sources with a long common beginning; each shard should hold few of them."""
    rows = [(i, f"https://www.example.org/library/part-{i * 7 % 20:02}" if i % 50 else None) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    found = cut_shards(docs, ["source"], ["doc_id"], 16).collect()
    assert len(found) == len(rows)
    held = [{r.source for r in found if r.shard == shard} for shard in range(16)]
    assert max(map(len, held)) <= 4 and sum(map(len, held)) <= 45
