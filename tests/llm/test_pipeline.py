"""The pipeline's stages on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_stage_keeps_the_columns_of_documents(spark, data_root, name):
    folder = f"{data_root}/{name}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.dtypes == docs.dtypes
        assert 0.5 * before < out.count() <= before
        docs, before = out, out.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_out_what_they_are_for(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    item = "Which of these old rivers flows past the stone bridge that still stands in the northern valley?"
    own = [" ".join(f"w{i}own{d}" for i in range(200)) for d in range(7)]
    texts = [own[0], own[0] + " more", f"{own[2]} {passage}", f"{own[3]} {passage}", f"{own[4]} {item}", None, own[6]]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near-duplicates"](spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {0, 2, 3, 4, 5, 6}
    cut = {r.doc_id: r for r in stages["repeats"](spark, docs, str(tmp_path)).collect()}
    assert cut[2].text == texts[2] and cut[3].text.strip() == own[3] and cut[5].text is None
    assert cut[3].n_chars == len(cut[3].text) and cut[6].text == texts[6]
    clean = stages["decontamination"](spark, docs, str(tmp_path))
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 3, 5, 6}


@pytest.mark.parametrize("labels", [[], [(i, None) for i in range(50)], [(i, 1) for i in range(50)]])
def test_labels_that_teach_nothing_remove_no_document(spark, tmp_path, labels):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 50
