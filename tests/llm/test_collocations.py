"""Collocations against a plain count of all phrases, and the trie against a dictionary."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from statloom.llm import collocations
from statloom.llm.collocations import KINDS, Trie, _with_spaces, mine
from statloom.llm.text_arrays import Words

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def pieces(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lower)]


def plain(rows, most, least, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for words in pieces(text):
            for size in range(1, most + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[i:i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                   if 100 * a >= 50 * found[p[i:i + size]]}
        scored = []
        for p, a in found.items():
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in dropped:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return out


def rows():
    draw = random.Random(3)
    words = ["the", "The", "of", "to", "sea", "a", "été", "É", "x\x00", "\x01", "long" * 40, "th", "new", "york"]
    out = []
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "  "]) for _ in range(i))
        out.append((i, text + "New  York Times" * (i % 3), ["en", "fr", None, ""][i % 4], "p", 1))
    return out + [out[50], out[50], (200, None, "de", None, None), (201, " \n", "de", None, None),
                  (202, "to be " * 30_000, "en", None, None)]


@pytest.mark.parametrize("trie_bytes, most, bits", [(24_000_000, 3, 64), (300, 4, 64), (20_000, 3, 5), (24_000_000, 3, 12)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, trie_bytes, most, bits):
    """With few bits, phrases share digests and are counted by text; the third case needs many tries for that."""
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)
    found = mine(spark.createDataFrame(rows(), SCHEMA), most_words=most, least=10, top=40, bits=bits).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(rows(), most, 10, 40)


def test_trie_finds_every_key():
    draw = random.Random(1)
    keys = sorted({(draw.randrange(3), " ".join("".join(chr(draw.randrange(97, 123)) for _ in range(draw.randrange(1, 4)))
                                                for _ in range(draw.randrange(1, 3))).encode()) for _ in range(20_000)})
    trie = Trie(np.array([g for g, _ in keys]), pa.array([k for _, k in keys], pa.binary()))
    for group in range(3):
        own = {k: i for i, (g, k) in enumerate(keys) if g == group}
        text = b" ".join(own) + b"\n"
        words = Words(pa.array([text], pa.binary()), KINDS)
        found = np.concatenate(list(trie.walk(_with_spaces(words), words.start, np.full(len(words), group))))
        each = text.split()
        wanted = Counter(own.get(b" ".join(each[i:i + n]), -1) for n in (1, 2) for i in range(len(each) - n + 1))
        del wanted[-1]
        assert Counter(found[found >= 0].tolist()) == wanted


def test_no_documents_give_no_rows(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_texts_are_read_as_often_however_many_phrases_there_are(spark, monkeypatch):
    """Room for few phrases in a trie must not lead to more readings."""
    monkeypatch.setattr(collocations, "TRIE_BYTES", 1)
    monkeypatch.setattr(collocations, "count_phrases", None)
    assert mine(spark.createDataFrame(rows(), SCHEMA)).count()
