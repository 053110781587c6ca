"""Token ids of packed documents against those of whole texts."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from statloom.llm.packing import WordEncoder, pack, write_buckets
from statloom.llm.queries import tokenizer_path

TEXTS = ["It's late. Don't, a.b.. 3.5% (x). 'tis o'clock's' _a_ a_.", "<|endoftext|>. <|endoftext|>, a<|endoftext|>",
         "Été. é, ½. ²), ́ a ́b .́", "a\x01b \x01 \x01. c", "\t a\r\n b.", "", " ", None,
         "word " * 9000, "x" * 20000 + "!?"]


def test_word_by_word_ids_equal_those_of_whole_texts():
    whole = Tokenizer.from_file(tokenizer_path())
    wanted = [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    ids, lengths = WordEncoder(tokenizer_path()).encode(pa.array(TEXTS))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == wanted


def test_pieces_join_to_the_document(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    whole = Tokenizer.from_file(tokenizer_path())
    rows = pack(docs, tokenizer_path()).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == doc_id]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length <= 4096 and r.length & (r.length - 1) == 0 for r in own)


def test_buckets_hold_sequences_of_one_length(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    sequences = pack(docs, tokenizer_path())
    write_buckets(sequences, f"{tmp_path}/buckets")
    lengths = {r.length for r in sequences.select("length").distinct().collect()}
    for length in lengths:
        bucket = spark.read.parquet(f"{tmp_path}/buckets/length={length}")
        assert {len(r.ids) for r in bucket.collect()} == {4 * length}
    assert spark.read.parquet(f"{tmp_path}/buckets").count() == sequences.count()
