"""Licences of made-up files, and token counts through random edits."""

from __future__ import annotations

import os
import random

from statloom.llm.licenses import NOTICES, find_licenses
from statloom.llm.token_counts import TokenTree, count_through_edits, token_counter


def test_own_notice_wins_over_the_nearest_directory(spark):
    filler = "\n".join(f"line {i} of a program that prints numbers" for i in range(40))
    rows = [("LICENSE", NOTICES["MIT"]), ("a/COPYING", f"\n{NOTICES['GPL-3.0']}\n"), ("a/b/LICENSE.txt", filler),
            ("a/b/c/x.py", filler), ("a/y.py", f"{filler}\n# {NOTICES['Apache-2.0']}\n{filler}"), ("ab/z.py", filler),
            ("w.py", None), ("w.py", None), (None, ""), ("a/b/v.py", "released into the river under the old MIT bridge")]
    files = spark.createDataFrame([(p, t, "x") for p, t in rows], "path string, text string, license string")
    got = find_licenses(files).collect()
    assert len(got) == len(rows)
    assert {r.path: (r.license, r.inherited_from) for r in got} == {
        "LICENSE": ("MIT", None), "a/COPYING": ("GPL-3.0", None), "a/b/LICENSE.txt": ("GPL-3.0", "a"),
        "a/b/c/x.py": ("GPL-3.0", "a"), "a/y.py": ("Apache-2.0", None), "ab/z.py": ("MIT", ""),
        "w.py": ("MIT", ""), None: (None, None), "a/b/v.py": ("GPL-3.0", "a")}
    assert find_licenses(files.limit(0)).count() == 0


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_counts_equal_those_of_the_whole_text_after_every_edit():
    count, draw = token_counter(ranks()), random.Random(4)
    parts = [" ", "  ", "\n", " \n ", "word", "it's", "12", "é日", "...", "\t", "\xa0", "\x1c", "longer words here "]
    for size in (0, 1, 3000, 9000):
        text = "".join(draw.choices(parts, k=size))
        tree = TokenTree(text, count)
        assert tree.tokens[1] == count(text)
        for _ in range(60):
            start, removed = draw.randrange(len(text) + 3), draw.choice([0, 1, 5, 200, 4000])
            inserted = "".join(draw.choices(parts, k=draw.choice([0, 1, 4, 900])))
            tree.encoded = 0
            tree.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed:]
            assert tree.tokens[1] == count(text) and "".join(tree.leaves) == text
    text = "some words " * 20_000
    tree = TokenTree(text, count)
    tree.encoded = 0
    tree.edit(100_000, 3, "new")
    assert tree.encoded < 6000


def test_edits_are_applied_in_order(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "x " * 5000), (None, "y")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 2, 0, 3, "1"), (1, 1, 0, 0, "zero "), (2, 1, 5, 5, "new text"), (9, 1, 0, 0, "a"),
                                   (1, None, 0, 0, "b"), (3, 1, None, None, None)],
                                  "doc_id long, edit_no int, start int, removed int, inserted string")
    count = token_counter(ranks())
    got = {(r.doc_id, r.edit_no): r.tokens for r in count_through_edits(docs, edits, ranks()).collect()}
    want = {(1, 0): "one two three", (1, 1): "zero one two three", (1, 2): "1o one two three", (2, 0): "",
            (2, 1): "new text", (3, 0): "x " * 5000, (3, 1): "x " * 5000}
    assert got == {k: count(v) for k, v in want.items()}
