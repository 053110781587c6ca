"""Phrases whose words stand together more often than their parts explain.

A phrase can only be frequent if its shorter parts are. So frequent phrases grow
word by word: each reading of the texts counts phrases with frequent parts by
64-bit digests. One more reading finds the text of every frequent digest. Where
several phrases share a digest, these few are counted again by their text:
double-array tries of them are broadcast, all words of many texts advance through
a trie at once, and Spark adds up what the tasks counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.staging import staged
from statloom.llm.text_arrays import END, Words, bit_filter, byte_kinds, chunks, ended, in_filter, mixed, slices

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
SPACE = np.uint8(32)
# Bits of the filter of frequent digests that every task gets.
FILTER_BITS = 27
# Bytes of phrases in one trie. More phrases take more tries, and each reads the texts once.
TRIE_BYTES = 24_000_000
# Multiplier of the second digest, which tells phrases apart that share the first.
SECOND = np.uint64(0xD6E8FEB86659FD93)
# Parts of a language whose phrases are ranked on their own at first.
PARTS = 64


class Trie:
    """Strings as a double array: the child of state s by byte b is base[s] + b, if check there is s.

    Each group of keys has a root of its own; ``value`` is a state's key, or -1.
    """

    def __init__(self, group: np.ndarray, keys: pa.Array):
        """``keys`` are distinct within their group and sorted by group and bytes."""
        edges = np.frombuffer(keys.buffers()[1], np.int32, len(keys) + 1, 4 * keys.offset)
        data = np.frombuffer(keys.buffers()[2] or b"", np.uint8)
        roots = int(group[-1]) + 1 if len(group) else 0
        node, rest, length = group.astype(np.int32), np.arange(len(keys)), np.diff(edges)
        parents, symbols, nodes, depth = [], [], roots, 0
        while len(rest := rest[length[rest] > depth]):
            above, symbol = node[rest], data[edges[rest] + depth]
            new = np.append(True, (above[1:] != above[:-1]) | (symbol[1:] != symbol[:-1]))
            node[rest] = nodes + np.cumsum(new) - 1
            parents.append(above[new])
            symbols.append(symbol[new])
            nodes, depth = nodes + len(parents[-1]), depth + 1
        parent = np.concatenate(parents) if parents else np.empty(0, np.int32)
        symbol = np.concatenate(symbols) if symbols else np.empty(0, np.uint8)
        base, size = _bases(parent, symbol, nodes)
        # Roots come after all other states; a byte's room behind them keeps every lookup inside.
        self.roots = np.arange(size, size + roots, dtype=np.int32)
        state = np.concatenate([self.roots, base[parent] + symbol]).astype(np.int32)
        self.base, self.check, self.value = (np.full(size + roots + 256, -1, np.int32) for _ in range(3))
        self.base[state] = base
        self.check[state[roots:]] = state[parent]
        self.value[state[node]] = np.arange(len(keys))

    def walk(self, text: np.ndarray, start: np.ndarray, group: np.ndarray) -> Iterator[np.ndarray]:
        """Keys that begin at the given places of ``text`` and end where a word does, byte by byte."""
        known = group >= 0
        at, state = start[known], self.roots[group[known]]
        yield self.value[state]
        while len(at):
            symbol = text[at]
            yield self.value[state[(symbol == SPACE) | (symbol == END)]]
            following = self.base[state] + symbol
            goes_on = self.check[following] == state
            at, state = at[goes_on] + 1, following[goes_on]


def _bases(parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for every node so that no two children share a place, and the places needed.

    Nodes with several children try places at random, those with most children
    first; single children then fill what is free.
    """
    base = np.zeros(nodes, np.int32)
    first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])) if len(parent) else np.empty(0, np.int64)
    count = np.diff(np.append(first, len(parent)))
    size, low, draw = len(parent) + len(parent) // 8 + 1024, 0, np.random.default_rng(0)
    taken = np.zeros(size, bool)
    for least, most in ((32, 256), (8, 31), (2, 7)):
        left = np.flatnonzero((count >= least) & (count <= most))
        while len(left):
            n = count[left]
            begins = np.cumsum(n) - n
            edge = np.arange(n.sum()) + np.repeat(first[left] - begins, n)
            tried = draw.integers(low, size - 256, len(left))
            row, place = np.repeat(np.arange(len(left)), n), np.repeat(tried, n) + symbol[edge]
            owner = np.empty(size, np.int32)
            owner[place] = row
            fits = np.logical_and.reduceat(~taken[place] & (owner[place] == row), begins)
            taken[place[fits[row]]] = True
            base[parent[first[left[fits]]]] = tried[fits]
            left = left[~fits]
            if fits.mean() < 0.05:
                low, size = size, size + 4 * int(n.sum()) + 1024
                taken = np.append(taken, np.zeros(size - low, bool))
    single = first[count == 1]
    free = np.flatnonzero(~taken[256:]) + 256
    if len(free) < len(single):
        free = np.append(free, np.arange(size, size + len(single) - len(free)))
        size = int(free[-1]) + 1
    base[parent[single]] = free[:len(single)] - symbol[single]
    return base, size


def _keys(words: Words, langs: pa.Array, most: int, digest: np.ndarray, bits: int = 64
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words from 0 to ``most``: where phrases begin, and a digest for every place.

    ``digest`` is that of each word. The phrase without words begins at every word.
    """
    coded, cut = langs.dictionary_encode(), np.uint64(64 - bits)
    names = np.array([xxhash.xxh64_intdigest(lang) for lang in coded.dictionary.to_pylist()], np.uint64)
    keys = names[coded.indices.to_numpy()[words.row]]
    yield np.arange(len(words)), keys >> cut << cut
    keys = mixed(digest ^ keys)
    for size in range(1, most + 1):
        yield (np.flatnonzero(words.piece[size - 1:] == words.piece[:max(0, len(words) - size + 1)]),
               keys >> cut << cut)
        keys = mixed(keys[:-1]) + digest[size:]


def _digest_batches(batches: Iterator[pa.RecordBatch], size: int, known: np.ndarray, bits: int
                    ) -> Iterator[pa.RecordBatch]:
    """Digests of phrases of ``size`` words, both of whose shorter parts are known, and how often they occur.

    Single words come with the phrase that has none.
    """
    for chunk in chunks(batches, 1):
        words = Words(chunk.column(1), KINDS)
        for n, (start, keys) in enumerate(_keys(words, chunk.column(0), size, words.digest, bits)):
            if n == size - 1:
                shorter = keys
        if size > 1:
            shorter = in_filter(shorter, known)
            found = keys[start[shorter[start] & shorter[start + 1]]]
        else:
            found = np.append(shorter, keys)
        digests, times = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(digests.view(np.int64)), pa.array(times)], ["digest", "n"])


def _phrase_batches(batches: Iterator[pa.RecordBatch], most: int, known: np.ndarray, bits: int
                    ) -> Iterator[pa.RecordBatch]:
    """Language, digest and bytes of all phrases whose digest is known.

    A task lists a digest once, and again wherever a second digest shows that another phrase shares it.
    """
    listed = [(np.empty(0, np.uint64), np.empty(0, np.uint64))] * (most + 1)
    for chunk in chunks(batches, 1):
        words = Words(chunk.column(1), KINDS)
        text, langs = _with_spaces(words), chunk.column(0)
        second = _keys(words, langs, most, words.digests(SECOND))
        for size, ((start, keys), (_, checks)) in enumerate(zip(_keys(words, langs, most, words.digest, bits), second)):
            start = start[in_filter(keys[start], known)]
            digests, first, which = np.unique(keys[start], return_index=True, return_inverse=True)
            before, texts = listed[size]
            place = np.searchsorted(before, digests)
            new = np.append(before, ~digests[-1:])[place] != digests
            # What the task has listed for each digest, by its second digest.
            known_text = np.where(new, checks[start[first]], np.append(texts, np.uint64(0))[place])
            others = start[checks[start] != known_text[which]]
            listed[size] = (np.insert(before, place[new], digests[new]), np.insert(texts, place[new], known_text[new]))
            start = np.append(start[first[new]], others)
            last = start + size - 1
            length = words.start[last] + words.length[last] - words.start[start] if size else 0 * start
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(words.row[start])), pa.array(keys[start].view(np.int64)),
                 slices(text, words.start[start], length)], ["lang", "digest", "phrase"])


def _with_spaces(words: Words) -> np.ndarray:
    """The words' bytes with a space between words that a phrase may join."""
    text = words.data.copy()
    joined = words.piece[1:] == words.piece[:-1]
    text[words.start[1:][joined] - 1] = SPACE
    return text


def _count_batches(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Occurrences of every key of a trie in a task's texts."""
    trie, groups, ids = shared.value
    total = np.zeros(len(ids), np.int64)
    for chunk in chunks(batches, 1):
        words = Words(chunk.column(1), KINDS)
        group = np.array([groups.get(lang, -1) for lang in chunk.column(0).to_pylist()])[words.row]
        found = np.concatenate(list(trie.walk(_with_spaces(words), words.start, group)))
        total += np.bincount(found[found >= 0], minlength=len(ids))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids[seen]), pa.array(total[seen])], ["id", "n"])


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` (``lang``, ``phrase``) with the occurrences ``n`` of each in the texts of its language.

    The empty phrase occurs at every word.
    """
    spark = texts.sparkSession
    size = phrases.agg(F.sum(F.octet_length("phrase") + 1)).first()[0] or 0
    tries = -(-size // TRIE_BYTES)
    numbered = staged(phrases.withColumns({"trie": F.pmod(F.xxhash64("lang", "phrase"), F.lit(max(1, tries))),
                                           "id": F.monotonically_increasing_id()}), "phrases")
    counts = []
    for number in range(tries):
        keys = (numbered.where(F.col("trie") == number).select("lang", "phrase", "id").toArrow()
                .sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks())
        langs = keys["lang"].combine_chunks().dictionary_encode()
        shared = spark.sparkContext.broadcast((
            Trie(langs.indices.to_numpy(), keys["phrase"].combine_chunks().cast(pa.binary())),
            {lang: i for i, lang in enumerate(langs.dictionary.to_pylist())}, keys["id"].to_numpy()))
        counted = texts.mapInArrow(partial(_count_batches, shared=shared), "id long, n long")
        counts.append(staged(counted.groupBy("id").agg(F.sum("n").alias("n")), "phrase-counts"))
        shared.unpersist()
    if not counts:
        return phrases.withColumn("n", F.lit(0).cast("long"))
    return numbered.join(reduce(DataFrame.union, counts), "id").select("lang", "phrase", "n")


def frequent_phrases(texts: DataFrame, most: int, least: int, bits: int = 64) -> DataFrame:
    """``lang``, ``phrase`` (bytes) and occurrences ``n`` of all phrases that occur ``least`` times.

    The empty phrase occurs at every word. Digests have ``bits`` bits.
    """
    known, digests = np.zeros(1 << (FILTER_BITS - 6), np.uint64), []
    for size in range(1, most + 1):
        counted = texts.mapInArrow(partial(_digest_batches, size=size, known=known, bits=bits), "digest long, n long")
        digests.append(staged(counted.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least),
                              "frequent-digests"))
        known = known | bit_filter(digests[-1], "digest", FILTER_BITS)
    listed = texts.mapInArrow(partial(_phrase_batches, most=most, known=known, bits=bits),
                              "lang string, digest long, phrase binary").distinct()
    found = staged(listed.join(reduce(DataFrame.union, digests), "digest"), "frequent-phrases")
    shared = staged(found.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    if shared.isEmpty():
        return found.select("lang", "phrase", "n")
    again = count_phrases(texts, found.join(shared, "digest", "left_semi").select("lang", "phrase").distinct())
    alone = found.join(shared, "digest", "left_anti").select("lang", "phrase", "n")
    return alone.union(again.where(F.col("n") >= least))


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine(docs: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000, covered: float = 0.5,
         bits: int = 64) -> DataFrame:
    """The strongest phrases of two to ``most_words`` words of each language.

    Reads ``text`` (null: empty) and ``lang`` (null: ``und``); repeated rows count
    each. Words are lower-cased in ASCII and phrases never cross punctuation or
    line ends. Returns ``lang``, ``rank``, ``phrase``, its occurrences ``a`` (at least
    ``least``), those of its two parts ``l`` and ``r`` at the cut with the lowest
    ``score`` of floor(1000000 * a * a / (l * r)), the language's words ``n`` and that
    score. A phrase is left out if a longer one that holds it occurs at least
    ``covered`` times as often. Equal scores rank by ``a``, then by phrase. An empty
    table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), ended("text").alias("text"))
    counts = staged(frequent_phrases(texts, most_words, least, bits).select(
        "lang", F.col("phrase").cast("string").alias("phrase"), "n"), "counts")

    words = F.split("phrase", " ")
    found = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: _part(F.col("words"), i, n))))
    longer = (found.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    found = found.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") < covered * F.col("a"), F.lit(True)))

    cut = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                     _part(F.col("words"), F.col("k") + 1, F.size("words")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    whole = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole["a"] * whole["a"], whole["l"] * whole["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")
    # The first of each part of a language hold the first of all, so no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for part in ([F.pmod(F.hash("phrase"), F.lit(PARTS))], []):
        place = F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order))
        scored = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return (scored
            .join(counts.where("phrase = ''").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
