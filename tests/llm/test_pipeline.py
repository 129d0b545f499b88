"""The whole pipeline on tables with odd rows."""

from __future__ import annotations

import pytest

from cartwheel.llm.packing import fast_encoding, sequences
from cartwheel.llm.text import read_documents, written
from made_texts import sentence

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_on_odd_tables(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    columns, before = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == before
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_empty_documents(spark, odd_dir):
    docs = read_documents(spark, odd_dir).limit(0)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, odd_dir) if "text" in docs.columns else docs
    assert docs.count() == 0


def test_packed_sequences_hold_all_tokens(spark, odd_dir, tokenizer):
    texts = [sentence(k, 40 * k) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pipeline.STAGES[-1][1](spark, docs, odd_dir)
    encoding = fast_encoding(tokenizer)
    pieces = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    for key, text in enumerate(texts):
        ids = [i for r in pieces if r.doc_id == key for i in r.ids]
        assert ids == [*encoding.encode_ordinary(text), 2]
    assert sum(len(r.ids) for r in sequences(packed).collect()) == sum(r.length for r in pieces)
