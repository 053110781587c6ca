"""Words of many texts at once, as NumPy arrays over the texts' bytes.

UTF-8 writes every ASCII character as itself and nothing else with bytes below
128, so texts can be split at ASCII characters byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text looked at in one go, unless a single text is longer.
CHUNK_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# What a byte is to a word: part of it, a blank between words, or an end that no phrase crosses.
IN_WORD, BLANK, BREAK = 0, 1, 2
# Follows every word; no UTF-8 text has this byte.
END = np.uint8(255)


def byte_kinds(blanks: bytes, breaks: bytes) -> np.ndarray:
    """The kind of each of the 256 bytes."""
    kinds = np.full(256, IN_WORD, np.uint8)
    kinds[list(blanks)] = BLANK
    kinds[list(breaks)] = BREAK
    return kinds


def ended(text: str) -> Column:
    """A text's bytes with a line break at the end, as ``Words`` needs them; a null text is empty."""
    return F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")).cast("binary")


def mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * MIX


def _edges(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)


def chunks(batches: Iterator[pa.RecordBatch], texts: int) -> Iterator[pa.RecordBatch]:
    """The batches' rows, cut so that column ``texts`` holds about ``CHUNK_BYTES`` at a time."""
    for batch in batches:
        edges, start = _edges(batch.column(texts)) if batch.num_rows else None, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(edges, edges[start] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """All words of a column of binary texts, each of which ends in a break.

    ``data`` holds the words' lower-cased bytes with a byte ``END`` after each; word i
    begins at ``start[i]`` and has ``length[i]`` bytes. ``row`` is its row, ``digest``
    a 64-bit hash, and words of one ``piece`` have no break between them.
    """

    def __init__(self, texts: pa.Array, kinds: np.ndarray):
        edges = _edges(texts)
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]
        kind = kinds[raw]
        inside = kind == IN_WORD
        after = np.append(False, inside[:-1]) & ~inside
        kept = inside | after
        begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        self.row = np.searchsorted(edges - edges[0], begins, "right") - 1
        self.piece = np.cumsum(kind == BREAK, dtype=np.int32)[begins]
        self.data = np.where(inside, LOWER[raw], END)[kept]
        stop = np.flatnonzero(after[kept])
        self.start = np.append(0, stop[:-1] + 1)[:len(stop)]
        self.length = stop - self.start
        self.digest = self.digests(MIX)

    def __len__(self) -> int:
        return len(self.start)

    def digests(self, base: np.uint64) -> np.ndarray:
        """A polynomial in the bytes with powers of ``base``, by blocks of words, so that a very long text takes little memory."""
        out = np.empty(len(self), np.uint64)
        powers = np.cumprod(np.full(int(self.length.max(initial=0)) + 1, base, np.uint64))
        blocks = np.searchsorted(self.start, np.arange(0, len(self.data) + CHUNK_BYTES, CHUNK_BYTES))
        for a, b in zip(blocks, blocks[1:]):
            if a < b:
                start, length = self.start[a:b], self.length[a:b]
                place = np.arange(start[0], start[-1] + length[-1] + 1) - np.repeat(start, length + 1)
                terms = (self.data[start[0]:start[0] + len(place)].astype(np.uint64) + np.uint64(1)) * powers[place]
                out[a:b] = mixed(np.add.reduceat(terms, start - start[0]))
        return out


def slices(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The stretches of ``data`` that begin at ``start``, as binary values."""
    edges = np.append(0, np.cumsum(length))
    place = np.arange(edges[-1]) + np.repeat(start - edges[:-1], length)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(edges.astype(np.int32)),
                                                           pa.py_buffer(data[place])])


def bit_filter(digests: DataFrame, column: str, bits: int) -> np.ndarray:
    """Bits set at the leading ``bits`` bits of every digest, 64 to a word.

    Its size is fixed: at most 2^bits / 64 rows reach the driver, and with very
    many digests the filter lets more values through.
    """
    place = F.shiftrightunsigned(column, 64 - bits)
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned({column}, {64 - bits}) & 63))")
    rows = digests.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("set")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[rows["word"].to_numpy()] = rows["set"].to_numpy()
    return out.view(np.uint64)


def in_filter(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which values' leading bits are set in a ``bit_filter``."""
    place = values >> np.uint64(64 - (len(words).bit_length() + 5))
    return words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0
