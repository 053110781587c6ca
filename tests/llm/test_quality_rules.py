"""Quality rules against plain counts and a plain Jensen-Shannon distance."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from statloom.llm.queries import judge_quality
from statloom.llm.quality_rules import divergence, judge

SCHEMA = "doc_id long, text string, lang string, kept string, _lang int"
PROSE = ("The river of the town runs to the sea and the people of the town walk to it in the evening, "
         "for the air is mild and the light on the water is soft. ")


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def texts():
    return [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40,
            "a\x0bb\x0cc d é𝒳 #1 <b>|", "same line\nsame line\n\n\nsame line \nsame line",
            PROSE * 3, PROSE + "\n" + PROSE, " ".join(str(i * i % 13) for i in range(300)),
            " ".join(str(i) for i in range(5000)), "y" * 50_000, "\r\n a \r\n a \n\r"]


def test_counts_equal_plain_ones(spark):
    docs = [(i, t, "en", "x", 1) for i, t in enumerate(texts())] + [(3, "one", "en", "x", 1)]
    rows = judge(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(rows) == len(texts()) + 1
    for r in rows:
        counts = plain(texts()[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert r.kept == (not r.base_failed) and r._lang == 1


def test_texts_unlike_their_language_are_dropped(spark):
    words = PROSE.replace(".", "").replace(",", "").split()
    draw = random.Random(5)
    prose = [" ".join(draw.choices(words, k=120)) + "." for _ in range(90)]
    odd = {200: "! ".join(prose[3].upper().split()), 201: " | ".join(prose[5].split()),
           202: " ".join(f"{i * 7919 % 10007}" for i in range(150)),
           203: " ".join(f"zq{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))}
    rows = [(i, t, "en", None, 0) for i, t in enumerate(prose)] + [(i, t, "en", None, 0) for i, t in odd.items()]
    # The same odd texts in a language of which too little is known.
    rows += [(i + 100, t, None, None, 0) for i, t in odd.items()]
    found = {r.doc_id: r for r in judge(spark.createDataFrame(rows, SCHEMA), least_reference=5000).collect()}
    assert {i for i, r in found.items() if not r.kept and not r.base_failed} == set(odd)


def test_distance_is_that_of_jensen_and_shannon(spark):
    p, q = [3.0, 0.0, 1.0, 6.0], [1.0, 2.0, 0.0, 1.0]
    row = spark.range(1).select(divergence(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()
    a, b = [x / sum(p) for x in p], [x / sum(q) for x in q]
    wanted = sum(x * math.log2(2 * x / (x + y)) for s, t in ((a, b), (b, a)) for x, y in zip(s, t) if x) / 2
    assert math.isclose(row[0], math.sqrt(wanted))


def test_no_documents_and_odd_ones(spark, odd_dir):
    assert judge(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert judge_quality(spark, odd_dir).where("kept IS NULL OR base_failed AND kept").isEmpty()
