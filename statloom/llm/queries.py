"""Corpus jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import collocations, divergence, neighbours, quality_rules, sharding, url_rules
from statloom.llm.decontamination import find_items
from statloom.llm.packing import pack
from statloom.llm.repeats import remove_repeats
from statloom.llm.simhash import near_duplicates
from statloom.llm.toxicity import score, train
from statloom.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SHARDS = 40
# Urls that an editor has decided on: host with its subdomains, path prefix, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    sequences = pack(read_table(spark, folder, "documents"), tokenizer_path())
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                            "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as written or with other values."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, in the order of a curve through source, language and size."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.cut_shards(docs, ["source", "lang", "size"], ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, radius=3)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that earlier ones have."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return remove_repeats(docs, length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by an editor's rule or else by mined ones."""
    return url_rules.judge(read_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.audit(read_table(spark, folder, "documents"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return collocations.mine(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether its characters and words look like its language."""
    return quality_rules.judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
