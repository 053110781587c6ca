"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.staging import staged


def _join_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _join_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    pairs = F.array(F.struct("a", F.col("least").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
    return links.join(least, "a").select(F.inline(pairs)).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to.

    ``links`` has two long columns ``a`` and ``b`` in any order; nodes without
    links do not appear. Links are turned towards smaller nodes until every node
    points at the smallest of its component. Only grouped minima and joins are
    used, so a node with very many links is never gathered in one row.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)),
                          F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = state
        links = staged(_join_smaller(_join_larger(links)), "links")
