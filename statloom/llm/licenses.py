"""The licence of every file, from its own notice or from its nearest directory.

Every line of a file, and the file as a whole, is compared with licence
templates by the cosine of their TF-IDF vectors. A licence found in a licence
file (LICENSE, COPYING and the like) holds for its directory and all below it,
unless a nearer one says otherwise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.staging import staged

# Notices by which files commonly name their licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
WORD = re.compile(r"\w+(?:\.\w+)*")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _blocks(text: str | None) -> list[str]:
    lines = [line for line in (text or "").split("\n") if line]
    return lines if len(lines) < 2 else [*lines, text]


def _count_batches(batches: Iterator[pa.RecordBatch], known: frozenset[str]) -> Iterator[pa.RecordBatch]:
    """Blocks that have each template word; the empty word counts all blocks."""
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for block in _blocks(text):
                found[""] += 1
                found.update(known.intersection(words(block)))
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                      pa.array(list(found.values()), pa.int64())], ["word", "n"])


class Templates:
    """TF-IDF vectors of the templates; a word that none of them has weighs as the rarest."""

    def __init__(self, templates: Mapping[str, str], found: Mapping[str, int]):
        total = found.get("", 0)
        self.rarest = log(total + 1) + 1
        tokens = {name: Counter(words(text)) for name, text in templates.items()}
        self.weight = {w: log((total + 1) / (found.get(w, 0) + 1)) + 1 for t in tokens.values() for w in t}
        self.names = sorted(tokens)
        vectors = np.array([[tokens[n][w] * self.weight[w] for w in self.weight] for n in self.names], float)
        vectors = vectors.reshape(len(self.names), len(self.weight))
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        self.place = {w: i for i, w in enumerate(self.weight)}

    def best(self, text: str, least: float) -> tuple[str, float] | None:
        """The template with the largest cosine, if that is at least ``least``."""
        count = Counter(words(text))
        shared = self.place.keys() & count.keys()
        inside = sum((count[w] * self.weight[w]) ** 2 for w in shared)
        norm = sqrt(inside + self.rarest ** 2 * (sum(n * n for n in count.values())
                                                 - sum(count[w] ** 2 for w in shared)))
        # The shared words' part of the norm bounds the cosine with any template.
        if not shared or sqrt(inside) < least * norm:
            return None
        vector = np.zeros(len(self.place))
        for w in shared:
            vector[self.place[w]] = count[w] * self.weight[w]
        cosines = self.vectors @ vector / norm
        top = int(np.argmax(cosines))
        return (self.names[top], float(cosines[top])) if cosines[top] >= least else None


def _match_batches(batches: Iterator[pa.RecordBatch], templates: Templates, least: float
                   ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = []
        for text in batch.column(1).to_pylist():
            found = [m for m in (templates.best(b, least) for b in _blocks(text)) if m]
            best.append(max(found, key=lambda m: (m[1], m[0]), default=(None, None)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([b[0] for b in best], pa.string()),
             pa.array([b[1] for b in best], pa.float64())], ["path", "own_license", "similarity"])


def find_licenses(files: DataFrame, templates: Mapping[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """The licence of every file of ``files`` (``path``, ``text``).

    Returns ``path``, ``license``, ``similarity`` (of the file's own notice, at
    least ``least``) and ``inherited_from``, the directory whose licence file
    decided where the file has no notice. Where a directory has several licence
    files, the closest match decides, then the first name. Null and empty texts
    have no notice; files without path inherit nothing. Repeated rows are
    answered each. Document frequencies are counted over every line of all files.
    """
    templates = NOTICES if templates is None else templates
    known = frozenset(w for t in templates.values() for w in words(t))
    counts = (files.select("text").mapInArrow(partial(_count_batches, known=known), "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())
    vectors = Templates(templates, {r.word: r.n for r in counts})
    own = staged(files.select(F.col("path").cast("string").alias("path"), "text")
                 .mapInArrow(partial(_match_batches, templates=vectors, least=least),
                             "path string, own_license string, similarity double")
                 .withColumn("directory", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)), "own-licenses")

    declared = (own.where(F.col("own_license").isNotNull() & F.col("path").rlike(LICENCE_FILE))
                .groupBy(F.col("directory").alias("ancestor"))
                .agg(F.max(F.struct("similarity", "own_license")).alias("best"))
                .select("ancestor", F.col("best.own_license").alias("declared")))
    # Each directory meets its ancestors once, however many files it has.
    parts = F.split("directory", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)),
                                                         lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (own.select("directory").where("directory IS NOT NULL").distinct()
               .withColumn("ancestor", F.explode(F.array_distinct(ancestors))).join(declared, "ancestor")
               .groupBy("directory").agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "declared"))
                                         .alias("near")))
    inherits = F.col("own_license").isNull() & F.col("near").isNotNull()
    return own.join(nearest, "directory", "left").select(
        "path", F.coalesce("own_license", "near.declared").alias("license"), "similarity",
        F.when(inherits, F.col("near.ancestor")).alias("inherited_from"))
