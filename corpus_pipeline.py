"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before has kept, as a table read back from the
shared work folder: documents of low quality go, near duplicates shrink to one
document each, passages that an earlier document has are cut out, personal data
is replaced by its kind, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import discriminant, packing, personal_data, repeated_passages, simhash_groups
from cartwheel.llm.jobs import QUALITY_CUTOFF, held_out, tokenizer_file
from cartwheel.llm.text import read_documents, written
from cartwheel.sources.tables import read_table


def with_text(docs: DataFrame, like: DataFrame, text: str | Column) -> DataFrame:
    """The columns of ``like``, with another text and its length."""
    new = {"text": F.col(text) if isinstance(text, str) else text}
    if "n_chars" in like.columns:
        new["n_chars"] = F.length(new["text"]).cast(like.schema["n_chars"].dataType)
    return docs.withColumns(new).select(*like.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier, fitted to the labels, rejects."""
    measured = written(docs.select("doc_id", discriminant.text_statistics("text").alias("statistics")),
                       "pipeline-quality")
    labelled = discriminant.with_labels(measured.where(~held_out(F.col("doc_id"))),
                                        read_table(spark, sf_dir, "labels"), "doc_id", "quality")
    model = discriminant.fit(labelled, "statistics", "_label")
    return docs.where(discriminant.score(discriminant.text_statistics("text"), model) >= QUALITY_CUTOFF)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the least id, of each group of near duplicates."""
    groups = simhash_groups.simhash_groups(docs, width=3, radius=2, keep=docs.columns)
    return groups.where("leads").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the words in 13-word windows that an earlier document has; a text may become empty."""
    left = repeated_passages.remove_repeats(docs, width=13)
    return with_text(left, docs, "kept_text")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    found = personal_data.find_personal_data(docs)
    return with_text(found, docs, personal_data.redact(F.col("text"), F.col("spans")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all tokens in sequences of at most 1024; ``packing.sequences`` puts each one's pieces together."""
    return packing.pack(docs, tokenizer_file(), capacity=1024, end_id=2, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
