"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts are brought to a canonical form in which numbers, units and runs of
capitalised words are typed placeholders. Windows with enough real words are
joined by hash to find where a document may hold an item. There, nearly all of the
item's windows must occur in order, and each value of the question must always
stand for the same value in the document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.staging import staged
from statloom.llm.text_arrays import bit_filter, in_filter

WORDS = 5
# Bits of the filter that keeps document windows which no item can have out of
# the join. Its size is fixed: with very many items it lets more windows through.
FILTER_BITS = 24
REMEMBERED = 400_000

# Words that are a unit when they follow a number.
UNITS = frozenset("""
mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr mph kmh
inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres
kilometer kilometers centimetre centimetres centimeter centimeters gram grams kilogram kilograms
pound pounds ounce ounces litre litres liter liters gallon gallons second seconds minute minutes
hour hours day days week weeks month months year years dollar dollars euro euros cent cents
percent degree degrees
""".split())
NUMBER = re.compile(r"[-+]?\d[\d.,:/]*(?:%|st|nd|rd|th)?$")
GLUED = re.compile(r"[-+]?\d[\d.,]*([a-z]+)$")
EDGES = re.compile(r"^[^\w+\-]+|[^\w%]+$")

IS_NUMBER, IS_CAPITAL, ENDS_RUN, IS_UNIT = 1, 2, 4, 8
# Codes of the placeholders; a word's code is the hash of its text.
NUMBER_CODE, NAME_CODE, UNIT_CODE = 1, 2, 3
MIX = np.uint64(0x9E3779B97F4A7C15)
# An item with fewer real words says too little without its values: it is compared as written.
LEAST_REAL = 3
# Words by which a copy may have grown or shrunk at any place.
DRIFT = (0, 1, -1, 2, -2)


def word_kind(word: str) -> tuple[int, int]:
    """Hash of a word without surrounding punctuation (0: nothing left), and its traits."""
    bare = EDGES.sub("", word)
    lower = bare.lower()
    traits = ENDS_RUN * (not word[-1:].isalnum())
    if not bare:
        return 0, traits
    glued = GLUED.match(lower)
    if NUMBER.match(lower) or glued and glued[1] in UNITS:
        traits |= IS_NUMBER
    if bare[0].isupper():
        traits |= IS_CAPITAL
    if lower in UNITS:
        traits |= IS_UNIT
    return max(4, xxhash.xxh64_intdigest(lower)), traits


class Vocabulary:
    """Codes and traits of words; each distinct word is looked at once."""

    def __init__(self):
        self.place: dict[str, int] = {}
        self.codes, self.traits = np.empty(0, np.uint64), np.empty(0, np.uint8)

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.place) > REMEMBERED:
            self.__init__()
        new = [w for w in words if w not in self.place]
        kinds = [word_kind(w) for w in new]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.codes = np.append(self.codes, np.array([k[0] for k in kinds], np.uint64))
        self.traits = np.append(self.traits, np.array([k[1] for k in kinds], np.uint8))
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        return self.codes[at], self.traits[at]


class Tokens:
    """The canonical words of several texts, or their words as written if ``literal``.

    ``code`` identifies each token, ``row`` is its text, ``at`` its place in that text,
    and ``word`` the place of its first word among all words.
    """

    def __init__(self, words: pa.DictionaryArray, row: np.ndarray, vocabulary: Vocabulary, literal: bool):
        known, traits = vocabulary.look_up(words.dictionary.to_pylist())
        place = words.indices.to_numpy()
        code, traits = known[place], traits[place]
        goes_on = np.append(False, row[1:] == row[:-1])[:len(row)]
        self.joined = np.zeros(len(row), bool)
        if not literal:
            number = traits & IS_NUMBER > 0
            before = np.append(False, number[:-1])[:len(row)]
            unit = (traits & IS_UNIT > 0) & before & goes_on
            name = (traits & IS_CAPITAL > 0) & ~number & ~unit
            run = np.append(False, name[:-1] & (traits[:-1] & ENDS_RUN == 0))[:len(row)]
            self.joined = name & run & goes_on
            code[number & (code > 0)], code[unit], code[name] = NUMBER_CODE, UNIT_CODE, NAME_CODE
        self.words = words
        self.word = np.flatnonzero((code > 0) & ~self.joined)
        self.code, self.row = code[self.word], row[self.word]
        self.at = np.arange(len(self.row)) - np.searchsorted(self.row, self.row)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` tokens begin, and their codes."""
        codes = window_codes(self.code, size)
        start = np.flatnonzero(self.row[:len(codes)] == self.row[size - 1:])
        return start, codes[start]

    def value(self, token: int) -> str:
        """What stands in the text for a token: all words of a name."""
        first = last = int(self.word[token])
        while last + 1 < len(self.joined) and self.joined[last + 1]:
            last += 1
        return " ".join(EDGES.sub("", w).lower() for w in self.words[first:last + 1].to_pylist())


def split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a column of texts, and the row of each."""
    words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    return words.flatten().dictionary_encode(), np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    out = codes[:max(0, len(codes) - size + 1)].copy()
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(31))) * MIX + codes[i:i + len(out)]
    return out ^ (out >> np.uint64(32))


ITEM_SCHEMA = ("item long, item_id string, text string, size int, literal boolean, enough int, "
               "keys array<struct<code:long,offset:int>>")
ITEM_ARROW = pa.schema([("item", pa.int64()), ("item_id", pa.string()), ("text", pa.string()), ("size", pa.int32()),
                        ("literal", pa.bool_()), ("enough", pa.int32()),
                        ("keys", pa.list_(pa.struct([("code", pa.int64()), ("offset", pa.int32())])))])


def _item_batches(batches: Iterator[pa.RecordBatch], size: int, least: float) -> Iterator[pa.RecordBatch]:
    """Every item with the windows that find it and how many of them a copy must have in one place."""
    vocabulary = Vocabulary()
    for batch in batches:
        rows = []
        for item, item_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            words, row = split(pa.array([text], pa.string()))
            tokens = Tokens(words, row, vocabulary, literal=False)
            literal = int(np.count_nonzero(tokens.code >= 4)) < LEAST_REAL
            if literal:
                tokens = Tokens(words, row, vocabulary, literal=True)
            own = min(size, len(tokens.code))
            if not own:
                continue
            start, codes = tokens.windows(own)
            real = np.convolve(tokens.code >= 4, np.ones(own, int), "valid")
            missing = int((1 - least) * len(start))
            keys = 2 * real > own
            if keys.sum() <= missing:
                keys = real > 0
            # A copy that grew or shrank in its middle has half of its windows in one place.
            enough = max(1, -(-(int(keys.sum()) - missing) // 2))
            found = [{"code": c, "offset": o} for c, o in zip(codes[keys].view(np.int64).tolist(), start[keys].tolist())]
            rows.append((item, item_id, text, own, literal, enough, found))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
            zip(*rows) if rows else [[]] * len(ITEM_ARROW), ITEM_ARROW)], schema=ITEM_ARROW)


def _hit_batches(batches: Iterator[pa.RecordBatch], forms: list[tuple[int, bool]], known: np.ndarray
                 ) -> Iterator[pa.RecordBatch]:
    """Windows of documents that an item may have, by code and place."""
    vocabulary = Vocabulary()
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            words, row = split(batch.column(1))
            for literal in {literal for _, literal in forms}:
                tokens = Tokens(words, row, vocabulary, literal)
                for size in (size for size, form in forms if form == literal):
                    at, codes = tokens.windows(size)
                    hit = in_filter(codes, known)
                    at, codes = at[hit], codes[hit]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.view(np.int64)), batch.column(0).take(pa.array(tokens.row[at])),
                         pa.array(tokens.at[at], pa.int32()), pa.array(np.full(len(at), literal))],
                        ["code", "doc_id", "at", "literal"])


def compare(text: str, item: str, size: int, literal: bool, places: list[int], least: float, vocabulary: Vocabulary
            ) -> tuple[float, bool] | None:
    """Similarity of an item and the text at the best of the given places, and whether values differ."""
    texts, asked = (Tokens(*split(pa.array([t], pa.string())), vocabulary, literal) for t in (text, item))
    (_, there), (start, wanted) = texts.windows(size), asked.windows(size)
    best = None
    for place in sorted(set(places)):
        match = np.full(len(start), -1)
        for drift in DRIFT:
            at = start + place + drift
            inside = (at >= 0) & (at < len(there)) & (match < 0)
            match[inside] = np.where(there[at[inside]] == wanted[inside], at[inside], -1)
        found = np.flatnonzero(match >= 0)
        similarity = len(found) / len(start)
        if similarity < least or best and similarity <= best[0]:
            continue
        slots = {(int(i) + k, int(match[i]) + k) for i in found for k in range(size) if asked.code[i + k] < 4}
        values: dict[str, Counter] = defaultdict(Counter)
        for mine, other in slots:
            values[asked.value(mine)][texts.value(other)] += 1
        if sum(max(c.values()) for c in values.values()) >= least * len(slots):
            best = similarity, any(value != v for v, c in values.items() for value in c)
    return best


def _compare_batches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary()
    for batch in batches:
        rows = []
        for doc_id, text, item_id, *item, places in zip(*(c.to_pylist() for c in batch.columns)):
            if found := compare(text, *item, places, least, vocabulary):
                rows.append((doc_id, item_id, *found))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["doc_id", "item_id", "similarity", "changed"])


def find_items(docs: DataFrame, items: DataFrame, words: int = WORDS, least: float = 0.8) -> DataFrame:
    """Documents that hold an item of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id`` (as text), ``similarity`` (share of the item's
    windows of ``words`` words that the document has in their order at one place,
    at least ``least``) and ``changed`` (true if numbers, names or units differ).
    Values must agree: at least ``least`` of the slots hold the value that stands for
    theirs elsewhere. Items with fewer than three real words are only found as
    written. Items shorter than a window are one window; empty and null texts match
    nothing. Repeated rows, of documents or items, give one row. Documents without
    doc_id are left out.
    """
    keyed = items.select(F.xxhash64(F.col("item_id").cast("string"), "text").alias("item"),
                         F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    asked = staged(keyed.mapInArrow(partial(_item_batches, size=words, least=least), ITEM_SCHEMA), "benchmark-items")
    forms = [(r["size"], r["literal"]) for r in asked.select("size", "literal").distinct().collect()]
    keys = asked.select("item", "literal", "enough", F.inline("keys"))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = texts.mapInArrow(partial(_hit_batches, forms=forms, known=bit_filter(keys, "code", FILTER_BITS)),
                            "code long, doc_id long, at int, literal boolean")
    places = (hits.join(keys, ["code", "literal"]).groupBy("doc_id", "item", "enough", (F.col("at") - F.col("offset")).alias("place"))
              .agg(F.count_distinct("offset").alias("n")).where("n >= enough")
              .groupBy("doc_id", "item").agg(F.collect_list("place").alias("places")))
    found = (texts.join(staged(places, "places-of-items"), "doc_id").join(asked.withColumnRenamed("text", "asked"), "item")
             .select("doc_id", "text", "item_id", "asked", "size", "literal", "places")
             .mapInArrow(partial(_compare_batches, least=least),
                         "doc_id long, item_id string, similarity double, changed boolean"))
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.min("changed").alias("changed"))
