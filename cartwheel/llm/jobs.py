"""Runnable jobs of the text operators over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (byte_bpe, chunk_fingerprints, discriminant, host_rules, packing, periodic_runs,
                           personal_data, repeated_passages, shards, simhash_groups, vector_codes)
from cartwheel.llm.text import read_documents, written
from cartwheel.operators.joins import join_lookup
from cartwheel.sources.tables import read_table

#: Documents scored below this are predicted to be of low quality.
QUALITY_CUTOFF = 0.3


def tokenizer_file(path: str | None = None) -> str:
    """Content of a byte-level BPE file; by default the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def held_out(key: Column) -> Column:
    """A fifth of the documents by their key, kept from training."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def words_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by single spaces."""
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(b" ".join(t.as_py().encode().split())).hexdigest() for t in texts], pa.string())

    return F.arrow_udf(digests, "string")(text)


def judge_document_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it and its source pass the quality rules."""
    return host_rules.apply_host_rules(read_documents(spark, data_dir))


def fingerprint_edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of every document, and how much of each survives an edit of its last quarter."""
    return chunk_fingerprints.edited_fingerprints(read_documents(spark, data_dir))


def find_document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where it stands."""
    found = personal_data.find_personal_data(read_documents(spark, data_dir), keep=["doc_id"])
    count = lambda k: F.size(F.filter("base_spans", lambda x: x["kind"] == k)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.FORMS)],
                        F.sha2(personal_data.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document over three-word shingles, and the group it reaches in steps of two bits."""
    groups = simhash_groups.simhash_groups(read_documents(spark, data_dir), width=3, radius=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a discriminant fitted to the labels of four fifths of them."""
    measured = written(read_documents(spark, data_dir).select(
        "doc_id", discriminant.text_statistics("text").alias("statistics")), "quality")
    labelled = discriminant.with_labels(measured.where(~held_out(F.col("doc_id"))),
                                        read_table(spark, data_dir, "labels"), "doc_id", "quality")
    model = discriminant.fit(labelled, "statistics", "_label")
    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             discriminant.score("statistics", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows that an earlier one has."""
    left = repeated_passages.remove_repeats(read_documents(spark, data_dir), width=13, keep=["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", words_digest(F.col("kept_text")).alias("kept_sha256"))


def encode_and_decode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as token ids and back: the number of tokens and digests of both forms."""
    words = tokenizer_file(tokenizer)
    encoded = read_documents(spark, data_dir).select("doc_id", byte_bpe.encode("text", words).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", words), 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 1024."""
    return packing.pack(read_documents(spark, data_dir), tokenizer_file(tokenizer), capacity=1024, end_id=2)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 codebook indices, with its error and that of all embeddings of its label."""
    coded, books = vector_codes.code_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding",
                                             keep=["vec_id", "label"])
    coded = written(coded, "embedding-codes")
    # NULL where a sum goes beyond a bigint.
    errors = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    digits = F.transform("codes", lambda index: F.lpad(F.lower(F.hex(index)), 2, "0"))
    return join_lookup(coded, errors, ["label"], ["vec_id"]).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near-equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    documents = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    placed = shards.cut_shards(documents, "text_hash", ["doc_id"], "size", 16, keep=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def summarise_periodic_runs(documents: DataFrame) -> DataFrame:
    """The number of runs in every text, the one with most periods, and digests of all runs and of the text without them."""
    # Lengths over periods are compared as whole fractions, and sorting keeps the order of equal ones.
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    by_periods = F.array_sort("found.runs", lambda a, b: F.when(more(a, b) != 0, F.signum(more(a, b))).otherwise(
        F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"]))).cast("int"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return (documents.select("doc_id", periodic_runs.periodic_runs("text").alias("found"))
            .withColumn("best", F.get(by_periods, F.lit(0)))
            .select("doc_id", F.size("found.runs").cast("bigint").alias("n_runs"), "best.start", "best.length",
                    "best.period", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("found.runs", line), ""), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256")))
