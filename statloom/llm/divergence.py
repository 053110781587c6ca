"""How far the sources of a language differ in the words they use.

Terms are counted by 64-bit digests, so that no text is shuffled for them. Only
terms that enough documents have get their text back, in a second reading: the
smallest and the largest text of each digest. Where the two differ, several
terms share the digest, and these few are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.staging import staged
from statloom.llm.text_arrays import Words, byte_kinds, chunks, ended, slices

# Terms are runs of ASCII letters and characters beyond ASCII.
KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalpha()), b"\n")
# Shares of a group's terms are counted in billionths, with five occurrences added to each term.
SCALE, ADDED = 1_000_000_000, 5
# Cells of a table of terms by sources that are compared at once.
CELLS = 1_000_000
COUNTS = "lang string, source string, digest long, term binary, docs long, n long"
SUMS = "lang string, a int, b int, value long"


def _terms(words: Words, with_text: bool) -> tuple[np.ndarray, np.ndarray, pa.Array | None]:
    """Digest of each distinct term, the term of each word, and the terms' text if asked for."""
    if not with_text:
        return *np.unique(words.digest, return_inverse=True), None
    coded = slices(words.data, words.start, words.length).dictionary_encode()
    digests, term = np.zeros(len(coded.dictionary), np.uint64), coded.indices.to_numpy()
    digests[term] = words.digest
    return digests, term, coded.dictionary


def _count_batches(batches: Iterator[pa.RecordBatch], with_text: bool, bits: int) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: the documents of a chunk that have it, and its occurrences."""
    for chunk in chunks(batches, 2):
        words = Words(chunk.column(2), KINDS)
        if not len(words):
            continue
        digests, term, texts = _terms(words, with_text)
        langs, sources = (c.dictionary_encode() for c in chunk.columns[:2])
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        in_row, times = np.unique(words.row * len(digests) + term, return_counts=True)
        found, at = np.unique(group[in_row // len(digests)] * len(digests) + in_row % len(digests),
                              return_inverse=True)
        group, term = np.divmod(found, len(digests))
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(group // len(sources.dictionary))),
             sources.dictionary.take(pa.array(group % len(sources.dictionary))),
             pa.array((digests[term] >> np.uint64(64 - bits)).view(np.int64)),
             texts.take(pa.array(term)) if with_text else pa.nulls(len(term), pa.binary()),
             pa.array(np.bincount(at)), pa.array(np.bincount(at, times).astype(np.int64))],
            ["lang", "source", "digest", "term", "docs", "n"])


def _counted(texts: DataFrame, with_text: bool, bits: int) -> DataFrame:
    return texts.select("lang", "source", "text").mapInArrow(
        partial(_count_batches, with_text=with_text, bits=bits), COUNTS)


def _frequent(counts: DataFrame, least_docs: int) -> DataFrame:
    """Terms that enough documents of a language have, with their occurrences in each source."""
    return (counts.groupBy("lang", "source", "digest", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
            .groupBy("lang", "digest", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
            .where(F.col("docs") >= least_docs).select("lang", "digest", "term", "found"))


def frequent_terms(texts: DataFrame, least_docs: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Frequent terms per language by digest, and the text of every such digest.

    A term has its text at once only where its digest, of ``bits`` bits, stands for several terms.
    """
    kept = staged(_frequent(_counted(texts, False, bits), least_docs), "frequent-terms")
    everywhere = texts.withColumns({"lang": F.lit(""), "source": F.lit("")})
    named = staged(_counted(everywhere, True, bits).join(kept.select("digest").distinct(), "digest", "left_semi")
                   .groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last")), "term-texts")
    shared = named.where("text != last").select("digest")
    if not shared.isEmpty():
        split = _frequent(_counted(texts, True, bits).join(shared, "digest", "left_semi"), least_docs)
        kept = staged(kept.join(shared, "digest", "left_anti").select(*kept.columns).union(split), "split-terms")
    return kept, named.select("digest", "text")


def _share(n: Column, size: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + ADDED) / (size + ADDED * terms)), in whole numbers of up to 38 digits."""
    return F.call_function("div", (n + ADDED).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                           (size + ADDED * terms).cast("decimal(19,0)")) + 1


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of absolute differences between all sources of a language, over a task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            own = batch.filter(pa.array(langs == lang))
            base = np.array(own.column(1)[0].as_py())
            total = sums.setdefault(lang, np.zeros((len(base), len(base)), np.int64))
            step = max(1, CELLS // len(base))
            for part in (own.slice(i, step) for i in range(0, own.num_rows, step)):
                shares = np.tile(base, (part.num_rows, 1))
                found = part.column(2).flatten()
                row = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                shares[row, found.field("place").to_numpy()] = found.field("share").to_numpy()
                for source in range(len(base)):
                    total[source] += np.abs(shares - shares[:, source:source + 1]).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a)), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                          pa.array(total[a, b])], ["lang", "a", "b", "value"])


def audit(docs: DataFrame, least_docs: int = 30, top: int = 50, bits: int = 64) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Reads ``text``, ``lang`` and ``source``, null being empty; other columns don't
    matter, and repeated rows count each. A language's terms are those that at
    least ``least_docs`` of its documents have. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``. In part ``pair``, item is another source and
    value the sum of the differences of the terms' shares in billionths. In part
    ``term``, item is one of the ``top`` terms that the source uses more than its
    language does, and value by how much. Equal values rank by item. An empty table
    gives no rows; a language without frequent terms gives pairs of value 0.
    """
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                        ended("text").alias("text"))
    kept, named = frequent_terms(texts, least_docs, bits)

    sizes = kept.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(
                  "source", F.coalesce("size", F.lit(0)).alias("size")))).alias("sources"))
              .join(vocabulary, "lang", "left"))
    groups = staged(groups, "sources-of-languages")

    place = F.transform("found", lambda f: F.struct(
        (F.array_position("sources.source", f["source"]) - 1).cast("int").alias("place"), f["n"].alias("n")))
    total = F.aggregate("found", F.lit(0).cast("long"), lambda n, f: n + f["n"])
    size = F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + s["size"])
    shares = kept.join(groups, "lang").select(
        "lang", "digest", "term", "sources", "terms", _share(total, size, F.col("terms")).alias("common"),
        F.transform(place, lambda f: F.struct(f["place"].alias("place"), _share(
            f["n"], F.get("sources", f["place"])["size"], F.col("terms")).alias("share"))).alias("found"))

    base = F.transform("sources", lambda s: _share(F.lit(0), s["size"], F.col("terms")))
    sums = (shares.select("lang", base.alias("base"), "found").mapInArrow(_compare_batches, SUMS)
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "sources", F.posexplode("sources.source").alias("a", "source"))
             .select("lang", "a", "source", F.posexplode("sources.source").alias("b", "item")).where("a != b")
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))

    def ranked(rows: DataFrame, order: list[Column], how: Column) -> DataFrame:
        return rows.withColumn("rank", how.over(Window.partitionBy("lang", "source").orderBy(*order)))

    above = shares.select("lang", "sources", "digest", "term", "common", F.inline("found")).select(
        "lang", F.get("sources.source", F.col("place")).alias("source"), "digest", "term",
        (F.col("share") - F.col("common")).alias("value")).where("value > 0")
    # Terms tied at the border all get their text, which then decides between them.
    leading = ranked(above, [F.desc("value")], F.rank()).where(F.col("rank") <= top)
    terms = leading.join(named, "digest").select(
        "lang", "source", F.lit("term").alias("part"), F.coalesce("term", "text").cast("string").alias("item"), "value")
    order = [F.desc("value"), F.asc("item")]
    return ranked(pairs, order, F.row_number()).union(
        ranked(terms, order, F.row_number()).where(F.col("rank") <= top))
