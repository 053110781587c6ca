"""Packing of tokenized documents into sequences of power-of-two length.

A document of n tokens is cut into full-length pieces and, for the rest, one
piece per set bit of its length. Every piece is a sequence of its own: none
crosses two documents and none needs padding. Sequences of equal length form a
bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Distinct words a Python worker remembers before it starts afresh.
REMEMBERED = 800_000
# Words encoded in one go, and the control character that stands between them.
TOGETHER, DIVIDER = 200, "\x01"
# Marks that may end a word. Those that end special tokens such as <|endoftext|> are not among them.
MARKS = ".,;:!?\"')]}*#$%&+-=/~_"


class WordEncoder:
    """Token ids of whole texts, each distinct word being encoded once.

    For tokenizers that drop white space and join neither words across it nor
    letters with the marks after them, such as BPE with word ends: a text's ids
    are then those of its words, in order, and a word with marks at its end has
    the ids of the bare word and those of the marks.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.divider = self._ids([DIVIDER])[0][0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words many at a time, with a divider between them whose id shows where each ends."""
        groups = [words[i:i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for group, ids in zip(groups, self._ids([f" {DIVIDER} ".join(g) for g in groups])):
            dividers = np.flatnonzero(ids == self.divider)
            if len(dividers) == len(group) - 1:
                data, ends = ids.tobytes(), (4 * dividers).tolist()
                self.known.update((word, data[a:b]) for word, a, b in
                                  zip(group, [0, *(e + 4 for e in ends)], [*ends, len(data)]))
            else:  # A word has the divider itself.
                self.known.update(zip(group, (i.tobytes() for i in self._ids(group))))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words; only those not met before are encoded."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [word for word in words if word not in self.known]
        bare = {word: stem for word in new if (stem := word.rstrip(MARKS)) != word and stem[-1:].isalnum()}
        parts = {*bare.values(), *(word[len(stem):] for word, stem in bare.items())}
        whole = {word for word in new if word not in bare} | parts
        self._learn([word for word in whole if word not in self.known])
        self.known.update((word, self.known[stem] + self.known[word[len(stem):]]) for word, stem in bare.items())
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has. A null text has none."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary.to_pylist())
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start, word = np.cumsum(length) - length, words.indices.to_numpy()
        stop = np.cumsum(length[word])
        place = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start[word] - stop + length[word], length[word])
        last = np.cumsum(split.value_lengths().to_numpy())
        return np.frombuffer(b"".join(ids), "<u4")[place], np.diff(np.append(0, np.append(0, stop)[last]))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from one task to the next."""
    return WordEncoder(path)


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """Power-of-two lengths, longest first, that add up to ``tokens``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, longest: int,
                  texts_at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    for whole in batches:
        for at in range(0, whole.num_rows, texts_at_once):
            batch = whole.slice(at, texts_at_once)
            ids, tokens = encoder.encode(batch.column(1))
            ids, tokens = np.insert(ids, np.cumsum(tokens), end), tokens + 1
            pieces = [binary_pieces(n, longest) for n in tokens.tolist()]
            row = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
            length = np.fromiter(chain.from_iterable(pieces), np.int64, len(row))
            edges = np.append(0, np.cumsum(length))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(edges[:-1] - (np.cumsum(tokens) - tokens)[row]),
                 pa.array(length), pa.array(tokens[row]),
                 pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * edges).astype(np.int32)),
                                                               pa.py_buffer(ids.astype("<u4"))])],
                ["doc_id", "start", "length", "doc_tokens", "ids"])


def pack(docs: DataFrame, tokenizer: str, end: int = 2, longest: int = 4096) -> DataFrame:
    """Sequences of the documents' tokens, each document ending in the id ``end``.

    Returns a row per sequence: ``sequence_id``, ``doc_id``, ``start`` (the
    document's tokens before it), ``length`` (a power of two up to ``longest``,
    itself one), ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    ``tokenizer`` is a file that every executor can read. A null text counts as
    empty and gives one sequence holding ``end``. Repeated rows are packed each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (rows.mapInArrow(partial(_pack_batches, tokenizer=tokenizer, end=end, longest=longest),
                            SEQUENCE_SCHEMA)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences in one folder per length, so that a batch reads equal lengths."""
    sequences.write.partitionBy("length").parquet(path)
