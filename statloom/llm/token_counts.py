"""Token counts that follow edits without encoding whole documents again.

A document is kept as segments that start at white space after a word, where no
token can reach across. A tree over the segments holds the characters and tokens
below each node. An edit encodes only the segments it touches and one more on
either side, whose ends then still are such places, and updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 1024
BREAK = re.compile(r"(?<=\S)[ \n]")
# How the byte-level vocabulary splits a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(path: str) -> Callable[[str], int]:
    """Counts tokens by a file of byte-level ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def segments(text: str) -> list[str]:
    """The text in pieces of about SEGMENT characters that share no token."""
    out, start = [], 0
    while found := BREAK.search(text, start + SEGMENT):
        out.append(text[start:found.start()])
        start = found.start()
    return [*out, text[start:]]


class TokenTree:
    """Segments of one text under a binary tree of character and token sums."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        self._build(segments(text), None)

    def _build(self, leaves: list[str], tokens: list[int] | None) -> None:
        self.leaves = leaves
        self.width = 1 << (len(leaves) - 1).bit_length()
        empty = [0] * (2 * self.width)
        self.chars, self.tokens = empty[:], empty[:]
        for i, leaf in enumerate(leaves):
            self.chars[self.width + i] = len(leaf)
            self.tokens[self.width + i] = self._encode(leaf) if tokens is None else tokens[i]
        for node in reversed(range(1, self.width)):
            self._sum(node)

    def _encode(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The segment that holds a character and the characters before that segment."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if place >= before + self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` by ``inserted``; places beyond the text mean its end."""
        start = min(max(start, 0), self.chars[1])
        stop = min(start + max(removed, 0), self.chars[1])
        first, before = self.leaf_at(start)
        last, _ = self.leaf_at(stop)
        if first:
            first -= 1
            before -= len(self.leaves[first])
        last = min(last + 1, len(self.leaves) - 1)
        old = "".join(self.leaves[first:last + 1])
        new = segments(old[:start - before] + inserted + old[stop - before:])
        if len(new) != last + 1 - first or not all(new):
            # Another number of segments: lay the tree out anew with the known counts.
            known = self.tokens[self.width:self.width + len(self.leaves)]
            kept = [(p, self._encode(p)) for p in new if p]
            leaves = self.leaves[:first] + [p for p, _ in kept] + self.leaves[last + 1:]
            self._build(leaves or [""], known[:first] + [n for _, n in kept] + known[last + 1:] or [0])
            return
        nodes = set()
        for i, piece in enumerate(new, first):
            self.leaves[i] = piece
            self.chars[self.width + i], self.tokens[self.width + i] = len(piece), self._encode(piece)
            nodes.add((self.width + i) // 2)
        while nodes - {0}:
            for node in nodes:
                self._sum(node)
            nodes = {node // 2 for node in nodes} - {0}


OUT = ["doc_id", "edit_no", "tokens", "encoded_chars"]


def _edit_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    count, tree, current = token_counter(ranks), None, None
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            doc_id, edit_no, start, removed, text = (c[i].as_py() for c in batch.columns)
            if edit_no is None:
                tree, current = TokenTree(text or "", count), doc_id
            elif doc_id != current:
                continue
            else:
                tree.encoded = 0
                tree.edit(start or 0, removed or 0, text or "")
            rows.append((doc_id, edit_no or 0, tree.tokens[1], tree.encoded))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], OUT)


def count_through_edits(docs: DataFrame, edits: DataFrame, ranks: str) -> DataFrame:
    """Tokens of every document as it stands and after each of its edits.

    ``edits`` has ``doc_id``, ``edit_no`` (from 1, the order of application),
    ``start`` and ``removed`` (characters of the text as the edits before left it)
    and ``inserted``. Returns ``doc_id``, ``edit_no`` (0: the document itself),
    ``tokens`` and ``encoded_chars``, the characters that had to be encoded for
    it. A null text is empty, null numbers are 0. Edits without ``edit_no`` or
    document are left out, and so are rows without doc_id. Of repeated documents
    the last one read gets the edits. ``ranks`` is a file of byte-level ranks
    that every executor can read. A task holds one document at a time.
    """
    no = F.lit(None).cast("long")
    texts = docs.select(F.col("doc_id").cast("long"), no.alias("edit_no"), no.alias("start"), no.alias("removed"), "text")
    changes = edits.where("edit_no IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("edit_no").cast("long"), F.col("start").cast("long"),
        F.col("removed").cast("long"), F.col("inserted").alias("text"))
    return (texts.union(changes).where("doc_id IS NOT NULL").repartition("doc_id")
            .sortWithinPartitions("doc_id", F.col("edit_no").asc_nulls_first())
            .mapInArrow(partial(_edit_batches, ranks=ranks), ", ".join(f"{c} long" for c in OUT)))
