"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. Two fingerprints link when they differ in few bits. Candidate
links come from a covering family of bit masks: for radius r there are
2^(r+1) - 1 masks such that any r bits are missed by at least one of them, so
every pair within the radius agrees under some mask and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.graph import components
from statloom.llm.staging import staged

BITS = 64
SEED = 42
# Codes that one task compares with each other. Larger buckets are split into
# blocks of this size, and each pair of blocks is a group of its own.
BLOCK = 8192


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of the text's shingles of so many words, as an unsigned number.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate((len(t) + 1 for t in tokens)))
    last = max(0, len(tokens) - words)
    starts = [0, *ends[:last]]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                       for a, b in zip(starts, ends[len(tokens) - last - 1:])], dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                          bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))],
                                         ["doc_id", "code"])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint's bits as a signed long, per row of ``docs``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(partial(_fingerprint_batches, words=words), "doc_id long, code long")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks such that any ``radius`` bit positions lie outside at least one mask.

    Position i has a nonzero vector of radius + 1 bits; the mask of a nonzero
    vector v holds the positions whose vectors have an odd overlap with v. Any
    ``radius`` positions leave some v that overlaps all of them evenly.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(bits) if ((i % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def spanning_links(codes: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Positions of linked codes, one link fewer than codes in each connected set.

    Every code reached is compared with the codes not reached yet, so a tight
    cluster costs little more than one pass, and the links connect exactly what
    all pairs within the radius would.
    """
    left, a, b = np.arange(len(codes)), [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(codes[left] ^ codes[x]) <= radius
            if near.any():
                found = left[near].tolist()
                a += [x] * len(found)
                b += found
                reached += found
                left = left[~near]
    return a, b


def _link_batches(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src, dst = [], []
        codes, nodes = batch.column(0), batch.column(1)
        flat_codes = codes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        flat_nodes = nodes.flatten().to_numpy(zero_copy_only=False)
        offset = 0
        for n in codes.value_lengths().to_pylist():
            a, b = spanning_links(flat_codes[offset:offset + n], radius)
            src += [offset + i for i in a]
            dst += [offset + i for i in b]
            offset += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(flat_nodes[np.array(src, int)], pa.int64()),
             pa.array(flat_nodes[np.array(dst, int)], pa.int64())], ["a", "b"])


def code_links(nodes: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose codes differ in at most ``radius`` bits.

    ``nodes`` has one row (``node``, ``code``) per distinct code. Connected
    nodes are connected by the links; not every pair has one. A bucket of codes
    that agree under a mask is compared in blocks, so no task holds more than
    about two blocks however many codes share a bucket.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("mask"),
                                F.col("code").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)
                                                         .cast("long")).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = nodes.select("node", "code", F.inline(tables))
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["mask", "key"]).withColumn(
        "blocks", F.ceil(F.col("n") / block).cast("int"))
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    paired = (shared.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}))
    groups = (paired.groupBy("mask", "key", "i", "j")
              .agg(F.collect_list(F.struct("code", "node")).alias("members"))
              .where(F.size("members") > 1)
              .select(F.col("members.code").alias("codes"), F.col("members.node").alias("nodes")))
    return groups.mapInArrow(partial(_link_batches, radius=radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id that can be reached over links of at most ``radius``
    differing bits. Null and empty texts share fingerprint 0. Repeated rows give
    repeated rows. A row without doc_id joins no group: its component is null.
    Other columns of ``docs`` are ignored.
    """
    codes = staged(fingerprints(docs, words), "fingerprints")
    nodes = staged(codes.where("doc_id IS NOT NULL").groupBy("code")
                   .agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = components(code_links(nodes, radius))
    labelled = nodes.join(groups, "node", "left").select(
        F.col("code").alias("own_code"), F.coalesce("component", "node").alias("component_id"))
    return (codes.join(labelled, codes.code == labelled.own_code, "left")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
