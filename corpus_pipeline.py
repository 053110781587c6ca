"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of input tables. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.decontamination import find_items
from statloom.llm.packing import pack
from statloom.llm.queries import held_out, tokenizer_path
from statloom.llm.repeats import remove_repeats
from statloom.llm.simhash import near_duplicates
from statloom.llm.staging import staged
from statloom.llm.toxicity import score, train
from statloom.sources.tables import read_table

# Shortest passage, in bytes, that is cut where it repeats: about twenty words, so
# that phrases which many documents happen to share stay.
PASSAGE_BYTES = 120


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier scores below one half; all, if the labels taught it nothing."""
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    if not model.weights.any():
        return docs
    return score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each near-duplicate group."""
    others = near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    cut = remove_repeats(docs, length=PASSAGE_BYTES, short=40, as_text=True).withColumnRenamed("kept", "text")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaked = find_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two length, each from one document."""
    return pack(docs, tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("near-duplicates", drop_near_duplicates), ("repeats", cut_repeats),
          ("decontamination", drop_leaked), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
