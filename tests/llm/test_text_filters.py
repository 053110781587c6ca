"""Toxicity scores, benchmark items in documents, and packing, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from statloom.llm import toxicity
from statloom.llm.decontamination import Tokens, Vocabulary, compare, find_items, split
from statloom.llm.packing import binary_pieces, pack
from statloom.llm.toxicity import _possibly_labelled, score, train

PLAIN = "river stone walks under the green bridge while many birds sing about rain and bread".split()


def test_scores_separate_texts_that_were_not_trained_on(spark):
    # The insults are invented words that stand for abusive ones.
    draw = random.Random(1)
    rows = []
    for i in range(900):
        words = draw.choices(PLAIN, k=draw.randrange(5, 80))
        toxic = int(i % 5 == 0)
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(["zorgblat", "quixfump"]))
        rows.append((i, " ".join(words), toxic, 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity double")
    model = train(docs.where("doc_id < 600"), docs.select("doc_id", "toxic"))
    held_out = score(docs, model).where("doc_id >= 600").collect()
    assert sum((r.toxicity >= .5) == bool(r.toxic) for r in held_out) >= .98 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "zorgblat " * 30_000)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in score(odd, model).collect()}
    assert scores[1] == scores[2] == scores[3] < .5 < scores[4] <= 1


def test_an_insult_in_few_labelled_texts_counts(spark):
    # The insults are invented words that stand for abusive ones.
    draw = random.Random(2)
    texts = [" ".join(draw.choices(PLAIN, k=40)) for _ in range(100)]
    rows = [(i, f"{t} {['zorgblat', 'quixfump'][i % 2]}" if i < 10 else t, int(i < 10)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "a zorgblat walks"), (2, "you quixfump"), (3, "a stone walks")],
                                "doc_id long, text string")
    scores = {r.doc_id: r.toxicity >= .5 for r in score(new, train(docs, docs)).collect()}
    assert scores == {1: True, 2: True, 3: False}


def test_models_are_alike_however_labels_reach_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{PLAIN[i % 9]} {'zorgblat' if i % 4 == 0 else 'bread'}", int(i % 4 == 0))
                                  for i in range(200)] + [(3, "bread", 0)], "doc_id long, text string, toxic int")
    few = train(docs, docs.distinct())
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 10)
    many = train(docs, docs.distinct())
    assert few.weights.any() and np.allclose(few.weights, many.weights) and np.isclose(few.intercept, many.intercept)


def test_training_without_labels_gives_even_scores(spark):
    docs = spark.createDataFrame([(1, "x y z")], "doc_id long, text string")
    model = train(docs, docs.selectExpr("doc_id", "cast(null AS int) AS toxic"))
    assert [r.toxicity for r in score(docs, model).collect()] == [.5]


ITEMS = [(1, "A train travels 120 km in 3 hours. How far does the train of Maria travel in 5 hours at that speed?"),
         (2, "Which of these rivers flows past the oldest bridge that still stands in the northern valley?"),
         (3, "Name it"), (4, None), (5, ""), (2, "Which of these rivers flows past the oldest bridge that still stands in the northern valley?")]


def test_items_are_found_as_written_and_with_other_values(spark):
    filler = " ".join(PLAIN * 9)
    rows = [(1, f"{filler}. {ITEMS[0][1]} {filler}"),
            (2, f"{filler}\n{ITEMS[0][1].replace('120', '90').replace('3 ', '2 ').replace('Maria', 'Omar').replace('5 ', '7 ')}"),
            (3, ITEMS[1][1].replace("oldest", "tallest wooden").upper().capitalize()),
            (4, f"{filler} which of these rivers flows past the {filler} bridge that still stands in the valley"),
            (5, None), (6, ""), (7, filler), (7, filler), (None, ITEMS[1][1]), (8, ITEMS[1][1]), (8, ITEMS[1][1]),
            (9, "Name it")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in find_items(docs, items).collect()}
    assert got == {(1, "1"): False, (2, "1"): True, (8, "2"): False, (9, "3"): False}
    loose = {(r.doc_id, r.item_id) for r in find_items(docs, items, least=.55).collect()}
    assert (3, "2") in loose and not {d for d, _ in loose} & {4, 7}
    assert find_items(docs, items.limit(0)).count() == find_items(docs.limit(0), items).count() == 0


def test_values_must_agree(spark):
    item = [(1, "There are 4 red boxes with 4 blue marbles each so how many marbles lie in all of the 4 red boxes now")]
    docs = [(1, item[0][1].replace("4", "6")),
            (2, "There are 5 red boxes with 6 blue marbles each so how many marbles lie in all of the 7 red boxes now")]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame(item, "item_id long, text string")).collect()
    assert [r.doc_id for r in got] == [1]


SHOP = "A shop sells 12 pens. Maria buys 3 of them. Omar buys 4 more. How many pens are left?"
OLDER = "Who is older, Tom Hanks, Brad Pitt, Will Smith or Al Pacino?"
SERIES = "2, 4, 6, 8, 10, 12"


def test_names_open_sentences_and_have_several_words(spark):
    items = [("shop", SHOP), ("older", OLDER), ("series", SERIES)]
    changed = SHOP.replace("Maria", "Lena").replace("Omar", "Ivo").replace("12", "20")
    around = ["Some text before. ", " And the text goes on, as it does."]
    docs = [(1, changed.join(around)), (2, changed.replace("Lena", "Anna Lee").join(around)), (3, SHOP.join(around)),
            (4, "we asked who is older, John Smith or the baker of the town, and nobody knew"),
            (5, SERIES.join(around)), (6, "The marks were 3, 5, 7, 8, 11, 12 and 4 in the end."), (7, OLDER.join(around)),
            (8, "A shop sells pens. Maria buys some of them. How many people are there?"),
            (9, "word " * 20_000 + SHOP.replace("3 of them", "3 of all of them"))]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {
        (1, "shop", True), (2, "shop", True), (3, "shop", False), (5, "series", False), (7, "older", False),
        (9, "shop", False)}


def test_items_found_equal_those_of_comparing_everything(spark):
    """The plain version compares every document with every item at every place."""
    draw, real = random.Random(4), "of the many old red boats that lie in a port how far can one sail with".split()
    items = [" ".join(draw.choices(real + ["Ann", "7", "9", "km"], k=draw.randrange(3, 25))) for _ in range(30)]
    docs = []
    for i in range(60):
        words = draw.choice(items).split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice(real + ["Bo", "8"])
        docs.append((i, " ".join(draw.choices(real, k=5) + words + draw.choices(real, k=5))))
    got = {(r.doc_id, r.item_id) for r in find_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")).collect()}
    vocabulary, wanted = Vocabulary(), set()
    for number, item in enumerate(items):
        tokens = Tokens(*split(pa.array([item])), vocabulary, literal=False)
        literal = sum(c >= 4 for c in tokens.code) < 3
        size = min(5, len(item.split()) if literal else len(tokens.code))
        wanted |= {(i, str(number)) for i, text in docs
                   if compare(text, item, size, literal, list(range(-2, 45)), .8, vocabulary)}
    assert got == wanted and len(wanted) >= 20


def test_binary_pieces_add_up():
    for n in (1, 2, 3, 4095, 4096, 4097, 12345):
        pieces = binary_pieces(n, 4096)
        assert sum(pieces) == n and all(p & (p - 1) == 0 and p <= 4096 for p in pieces)


def test_packed_sequences_give_back_the_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [None, "", "one", "It's 12 o'clock,\tisn't it?\n\nYes\xa0it is ́ é ΑΣ Σ.", "word " * 9000,
             "one", " \n ", "日本語 text <b>12</b>"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(2, "one", 9)],
                                 "doc_id long, text string, length long")
    rows = pack(docs, path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: (r.start, r.sequence_id))
        if i == 2:
            own = own[::2]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == len(r.ids) // 4 and r.doc_tokens == len(ids) for r in own)
    assert pack(docs.limit(0), path).count() == 0


def test_texts_without_a_label_are_dropped_before_the_join(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text", "1 AS bit")
    known = spark.range(0, 20_000, 10).selectExpr("int(id) AS _labelled").union(spark.sql("SELECT int(null)"))
    kept = {r.doc_id for r in _possibly_labelled(docs, known).collect()}
    assert set(range(0, 20_000, 10)) <= kept and len(kept) < 2_050
