"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A tree splits its vectors by their distance to a vantage point. A search leaves
out a side of the split that the triangle inequality shows to be too far. With
a pruning factor above one it leaves out sides sooner, which is faster and may
miss neighbours; factor one finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.staging import staged

SHARD_ROWS = 8192
QUERY_ROWS = 1024
LEAF = 64


class VantageTree:
    """Vectors in tree order; a node is a range of them with its vantage point first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order, self.nodes = np.arange(len(ids)), {}
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start <= leaf:
                continue
            own = order[start:stop]
            away = distances(vectors[own[1:]], vectors[own[0]])
            rank = np.argsort(away, kind="stable")
            own[1:] = own[1:][rank]
            middle = len(rank) // 2
            self.nodes[start, stop] = (start + 1 + middle, float(away[rank[middle - 1]]), float(away[rank[middle]]))
            stack += [(start + 1, start + 1 + middle), (start + 1 + middle, stop)]
        self.ids, self.vectors = ids[order], vectors[order]

    def nearest(self, query_id: int, query: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest other vectors found; ties go to smaller ids."""
        ids, away = np.empty(0, np.int64), np.empty(0)
        stack = [(0.0, 0, len(self.ids))]
        while stack:
            bound, start, stop = stack.pop()
            if len(ids) == k and bound * factor > away[-1]:
                continue
            node = self.nodes.get((start, stop))
            end = stop if node is None else start + 1
            found = distances(self.vectors[start:end], query)
            own = self.ids[start:end] != query_id
            ids, away = np.append(ids, self.ids[start:end][own]), np.append(away, found[own])
            best = np.lexsort((ids, away))[:k]
            ids, away = ids[best], away[best]
            if node is not None:
                middle, inner, outer = node
                # Rounding must not prune: a bound is lowered by more than its error.
                slack = 1e-9 * (1 + found[0])
                sides = [(max(bound, found[0] - inner - slack), start + 1, middle),
                         (max(bound, outer - found[0] - slack), middle, stop)]
                stack += sides if found[0] > (inner + outer) / 2 else sides[::-1]
                stack[-2:] = sorted(stack[-2:], key=lambda s: -s[0])
        return ids, away


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _matrix(column: pa.Array, row: int) -> np.ndarray:
    vectors = column[row].values
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _search_batches(batches: Iterator[pa.RecordBatch], k: int, factor: float) -> Iterator[pa.RecordBatch]:
    shard, tree = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            if batch.column(0)[row].as_py() != shard:
                shard = batch.column(0)[row].as_py()
                tree = VantageTree(batch.column(1)[row].values.to_numpy(), _matrix(batch.column(2), row))
            queries, vectors = batch.column(3)[row].values.to_numpy(), _matrix(batch.column(4), row)
            found = [tree.nearest(i, v, k, factor) for i, v in zip(queries, vectors)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(queries, [len(ids) for ids, _ in found])),
                 pa.array(np.concatenate([ids for ids, _ in found])),
                 pa.array(np.concatenate([away for _, away in found]))], ["query_id", "vec_id", "score"])


def _blocks(df: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors gathered into blocks of about so many rows, dealt by a hash."""
    count = max(1, -(-df.count() // rows))
    return (df.groupBy(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(count)).alias(name))
            .agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("embedding").alias(f"{name}_vectors")))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not null, empty or zero and has only finite numbers."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0,
           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k nearest vectors of every query, from all shards.

    Both tables have ``vec_id`` and ``embedding`` (numbers, of one length).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance. A query is not its own neighbour; ties go to the smaller id. Rows
    that ``usable`` leaves out neither search nor are found. Repeated rows count
    once. Every block of queries visits every shard's tree; a task holds one
    shard and one block.
    """
    indexed = _blocks(staged(usable(vectors).distinct(), "vectors"), shard_rows, "shard")
    asked = _blocks(staged(usable(queries).distinct(), "queries"), QUERY_ROWS, "block")
    pairs = indexed.crossJoin(asked).select("shard", "shard_ids", "shard_vectors", "block_ids", "block_vectors")
    found = pairs.mapInArrow(partial(_search_batches, k=k, factor=factor), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
