"""Toxicity scores from character n-grams.

A text's features are the character n-grams it has, hashed to a fixed number of
slots. Naive Bayes log-count ratios, taken over all labelled texts, scale the
features; slots whose ratio is within the noise are dropped. A logistic model on
the scaled features is then fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.staging import staged

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
SHORTEST, LONGEST = 3, 5
# Bits of the filter that keeps texts without a label out of the join with labels. Its size is
# bounded: with very many labels it lets more texts through.
FILTER_BITS = 26
# Most labels that every executor gets a copy of, about 24 MB.
BROADCAST_LABELS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per slot, ratio included, and intercept of the logistic model."""

    weights: np.ndarray
    intercept: float


def gram_slots(text: str | None) -> np.ndarray:
    """Slot of every character n-gram of a text, in order and with repeats."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    chars = chars.astype(np.uint64) + np.uint64(1)
    grams, out = chars, [np.empty(0, np.int64)]
    for n in range(2, min(LONGEST, len(chars)) + 1):
        grams = grams[:-1] * MIX + chars[n - 1:]
        if n >= SHORTEST:
            mixed = (grams ^ (grams >> np.uint64(29))) * MIX
            out.append((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return np.concatenate(out)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that have each slot, counted over all of a task's rows; slot -1 has all texts."""
    counts = np.zeros((2, SLOTS + 1), np.int64)
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            has = np.zeros(SLOTS + 1, bool)
            has[gram_slots(text.as_py())] = True
            has[-1] = True
            counts[label] += has
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(np.where(slots < SLOTS, slots, -1)), pa.array(counts[0, slots]),
                                      pa.array(counts[1, slots])], ["slot", "clean", "toxic"])


def _slot_batches(batches: Iterator[pa.RecordBatch], used: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [np.unique(s[used[s]]).astype(np.int32) for s in
                 (gram_slots(t.as_py()) for t in batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.list_(pa.int32())), batch.column(1)],
                                         ["slots", "label"])


def _slot_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Clean and toxic texts with each slot, all of them last; at most one row per slot reaches the driver."""
    rows = (labelled.mapInArrow(_count_batches, "slot long, clean long, toxic long")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    counts = np.zeros((2, SLOTS + 1), np.int64)
    counts[:, rows["slot"]] = rows["clean"], rows["toxic"]
    return counts[0], counts[1]


def _log_ratios(clean: np.ndarray, toxic: np.ndarray, least_errors: float) -> np.ndarray:
    """Log ratio of a slot's share among toxic and clean texts; 0 where it may be chance."""
    in_toxic, in_clean = toxic[:-1] + 1, clean[:-1] + 1
    ratios = np.log(in_toxic / (toxic[-1] + 2)) - np.log(in_clean / (clean[-1] + 2))
    ratios[np.abs(ratios) < least_errors * np.sqrt(1 / in_toxic + 1 / in_clean)] = 0
    return ratios


def _fit(texts: pa.Table, ratios: np.ndarray, rounds: int, ridge: float) -> tuple[np.ndarray, float]:
    """Logistic regression on ratio-scaled features by full gradients with adaptive steps.

    Gradients are summed over a thousand texts at a time, so that little is in memory beside the slots.
    """
    parts = [(b.column(0).flatten().to_numpy(), np.append(0, np.cumsum(b.column(0).value_lengths().to_numpy())),
              b.column(1).to_numpy()) for b in texts.to_batches(max_chunksize=1000)]
    n, toxic = texts.num_rows, sum(int(labels.sum()) for _, _, labels in parts)
    weights, intercept = np.zeros(SLOTS), float(np.log((toxic + 1) / (n - toxic + 1)))
    seen, seen_intercept = np.full(SLOTS, 1e-8), 1e-8
    for _ in range(rounds if n else 0):
        scaled, slope, off = weights * ratios, np.zeros(SLOTS), 0.0
        for slots, ends, labels in parts:
            margin = np.diff(np.append(0, np.cumsum(scaled[slots]))[ends]) + intercept
            error = (_sigmoid(margin) - labels) / n
            slope += np.bincount(slots, np.repeat(error, np.diff(ends)), minlength=SLOTS)
            off += error.sum()
        slope = slope * ratios + ridge * weights
        seen += slope ** 2
        weights -= 0.3 * slope / np.sqrt(seen)
        seen_intercept += off ** 2
        intercept -= 0.3 * off / np.sqrt(seen_intercept)
    return weights * ratios, float(intercept)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _possibly_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents that have a label, and of few others.

    Every labelled id sets one bit. The bits, packed into at most a million words, are
    broadcast, so that texts without a label are dropped where they are read.
    """
    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(1 << FILTER_BITS))

    words = (known.select(bit("_labelled").alias("bit")).groupBy(F.expr("bit DIV 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")))
    return (docs.select("doc_id", "text", bit("doc_id").alias("bit"))
            .join(F.broadcast(words), F.expr("bit DIV 64 = word")).where("getbit(bits, int(bit % 64)) = 1")
            .select("doc_id", "text"))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, sample_slots: int = 10_000_000,
          rounds: int = 80, ridge: float = 1e-5, least_errors: float = 3.0) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers.

    The log-count ratios use every labelled text. The logistic model is fitted on
    the driver with a sample of them, picked by a hash of doc_id: about
    ``sample_rows`` texts at most, and no more than have about ``sample_slots`` slots
    between them. Each is fetched as all of its slots whose ratio is at least
    ``least_errors`` standard errors from zero. Without labelled texts of both
    kinds, or without such slots, no slot has a weight and every text gets the
    same score: the share of toxic ones, or one half if there is no label.
    """
    known = staged(labels.where("toxic IN (0, 1)").select(
        F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("label")), "labels")

    few = known.count() <= BROADCAST_LABELS

    def texts(chosen: DataFrame) -> DataFrame:
        """Labelled texts; they stay where they are unless there are too many labels to send to them."""
        own, chosen = (docs, F.broadcast(chosen)) if few else (_possibly_labelled(docs, chosen), chosen)
        return own.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_labelled")).select("text", "label")

    clean, toxic = _slot_counts(texts(known))
    ratios = _log_ratios(clean, toxic, least_errors) if clean[-1] and toxic[-1] else np.zeros(SLOTS)
    if not ratios.any():
        return ToxicityModel(ratios, float(np.log((toxic[-1] + 1) / (clean[-1] + 1))))
    slots = int((clean + toxic)[:-1][ratios != 0].sum())
    share = min(1.0, sample_rows / int(clean[-1] + toxic[-1]), sample_slots / slots)
    picked = staged(known.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 20)) < share * (1 << 20)), "sampled-labels")
    sample = texts(picked).mapInArrow(partial(_slot_batches, used=ratios != 0), "slots array<int>, label int").toArrow()
    return ToxicityModel(*_fit(sample, ratios, rounds, ridge))


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    used = model.weights != 0
    for batch in batches:
        margins = [model.weights[np.unique(s[used[s]])].sum() for s in
                   (gram_slots(t.as_py()) for t in batch.column(batch.num_columns - 1))]
        scores = _sigmoid(np.array(margins, float) + model.intercept)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)],
                                         [*batch.schema.names[:-1], "toxicity"])


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) and ``toxicity``, from 0 to 1.

    Only the text decides. Null and empty texts get the score of a text without
    features. A column of ``docs`` already named ``toxicity`` is replaced.
    """
    kept = [c for c in (keep if keep is not None else docs.columns) if c != "toxicity"]
    rows = docs.select(*kept, F.col("text").alias("_text"))
    schema = docs.select(*kept).schema.add("toxicity", "double")
    return rows.mapInArrow(partial(_score_batches, model=model), schema)
