"""Near-duplicate groups and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import xxhash

from statloom.llm.graph import components
from statloom.llm.repeats import remove_repeats
from statloom.llm.simhash import covering_masks, code_links, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_takes_majority_of_shingles():
    for text in ("", None, "one", "One two", "a b c", "a b c d e f g a b c", "é\tÀ  b\x0bc d", "x " * 50):
        assert fingerprint(text.encode() if text else None, 3) == plain_fingerprint(text)


def test_masks_cover_every_choice_of_bits():
    masks = covering_masks(3)
    assert len(masks) == 15
    for bits in combinations(range(64), 3):
        picked = sum(1 << b for b in bits)
        assert any(picked & m == 0 for m in masks)


def test_links_connect_all_close_codes_whatever_the_block_size(spark):
    draw = random.Random(3)
    codes = {draw.getrandbits(64) for _ in range(60)}
    for base in list(codes)[:6]:
        for _ in range(40):
            base ^= 1 << draw.randrange(64)
            codes.add(base)
    codes = sorted(codes)
    close = [(i, j) for i, j in combinations(range(len(codes)), 2)
             if (codes[i] ^ codes[j]).bit_count() <= 3]
    want = plain_groups(range(len(codes)), close)
    nodes = spark.createDataFrame([(i, int(np.uint64(c).astype(np.int64))) for i, c in enumerate(codes)],
                                  "node long, code long")
    for block in (8192, 16):
        got = {r.node: r.component for r in components(code_links(nodes, 3, block)).collect()}
        assert {n: got.get(n, n) for n in want} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5)]
    got = {r.node: r.component for r in
           components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}}


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(9, base, "x"), (4, base, "x"), (6, base + " more", "y"), (1, None, None), (2, "", "z"),
            (3, " \n", "z"), (None, base, "q"), (12, "quite another text", "q"), (12, "quite another text", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    groups = {r.doc_id: r.component_id for r in got}
    assert groups[9] == groups[4] == 4 and groups[1] == groups[2] == groups[3] == 1
    assert groups[12] == 12 and groups[None] is None
    assert {r.fingerprint for r in got if r.doc_id == 1} == {"0" * 16}
    assert all(r.fingerprint == f"{plain_fingerprint(base):016x}" for r in got if r.doc_id in (4, 9))
    assert near_duplicates(docs.limit(0)).count() == 0


def plain_cut(docs, length):
    """Removed bytes by comparing every string of the length with a table of first documents."""
    first = {}
    for doc_id, text in docs:
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(first.get(text[i:i + length], doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc_id:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removed_bytes_match_a_full_comparison(spark):
    draw = random.Random(5)
    words = ["ab", "the", "of", "ünter", "aaaa", "xyz", "q", "longerword"]
    shared = [" ".join(draw.choices(words, k=k)) for k in (8, 15, 40, 90)]
    rows = [(0, ""), (1, None), (2, "a" * 49), (3, "a" * 50), (4, "a" * 200), (5, "a" * 51), (90, "a" * 50)]
    for i in range(10, 70):
        parts = [" ".join(draw.choices(words, k=draw.randrange(60))) if draw.random() < .6
                 else draw.choice(shared) for _ in range(draw.randrange(6))]
        rows.append((i, "".join(parts)))
    rows += [(80, rows[20][1]), (81, rows[20][1]), (81, rows[20][1])]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, start long")
    for length, short in ((50, 24), (20, 8)):
        got = sorted((r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.kept or b"").hexdigest())
                     for r in remove_repeats(docs, length, short).collect())
        assert got == plain_cut([(i, (t or "").encode()) for i, t in rows], length)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_keep_their_text(spark):
    docs = spark.createDataFrame([(None, "b" * 80), (3, "b" * 80)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0, 0]


def test_text_keeps_whole_characters(spark):
    docs = spark.createDataFrame([(1, "é" * 10 + "x" * 60), (2, "ab" + "é" * 10 + "x" * 60), (3, None),
                                  (4, "ê" + "x" * 60)], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in remove_repeats(docs, as_text=True).collect()}
    assert got == {1: "é" * 10 + "x" * 60, 2: "ab", 3: None, 4: "ê"}


def test_what_differs_between_equal_separators_stays(spark):
    signs = [chr(c) for c in range(33, 127) if chr(c) not in "78"]
    docs = spark.createDataFrame([(2 * i + n, f"{sign * 50} {7 + n} {sign * 50}".encode())
                                  for i, sign in enumerate(signs) for n in (0, 1)], "doc_id long, text binary")
    later = remove_repeats(docs).where("doc_id % 2 = 1").collect()
    # The spaces go: 49 signs and a space are a passage that the earlier text has too.
    assert {bytes(r.kept) for r in later} == {b"8"}
