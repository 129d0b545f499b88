"""Document fingerprints from content-defined chunks.

A gear hash rolls over the UTF-8 bytes; where its chosen bits are zero, a chunk
may end. Boundaries so depend on the bytes just before them, and an insertion or
deletion changes the chunks beside it only. Chunking is normalised: before the
usual size more bits have to be zero than after it, which keeps sizes close
together. A fingerprint is the set of chunk digests with their lengths, and
containment is the share of one text's chunk bytes whose digests the other has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, USUAL, MOST = 8, 32, 128
#: Bits of the rolling hash that must be zero to end a chunk, before and after the usual size.
STRICT, LOOSE = np.uint32(0xFC000000), np.uint32(0xF0000000)
#: One random-looking 32-bit number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 7) for b in range(256)], np.uint32)

Chunks = dict[int, int]


def rolling(raw: bytes) -> np.ndarray:
    """Gear hash after each byte: ``h = 2 h + gear[byte]`` modulo 2^32, so that the last 32 bytes count."""
    h = GEAR[np.frombuffer(raw, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # doubles the bytes taken in each time
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


def chunk_ends(raw: bytes) -> list[int]:
    h = rolling(raw)
    places = np.flatnonzero((h & LOOSE) == 0)
    strict = ((h[places] & STRICT) == 0).tolist()
    ends, start = [], 0
    for end, hard in zip((places + 1).tolist(), strict):
        while end - start > MOST:
            start += MOST
            ends.append(start)
        size = end - start
        if size >= USUAL or hard and size >= LEAST:
            ends.append(end)
            start = end
    while len(raw) - start > MOST:
        start += MOST
        ends.append(start)
    if start < len(raw):
        ends.append(len(raw))
    return ends


def chunks(text: str) -> Chunks:
    """Digest to byte length of the text's distinct chunks; 40-bit digests, none for an empty text."""
    raw = text.encode()
    found, start, digest = {}, 0, xxhash.xxh3_64_intdigest
    for end in chunk_ends(raw) if raw else ():
        found[digest(raw[start:end]) >> 24] = end - start
        start = end
    return found


def written_out(found: Chunks) -> str:
    """The set as text: ascending digests (10 hex digits) with the chunk's length (2), equal for equal sets."""
    return "".join(f"{digest:010x}{size:02x}" for digest, size in sorted(found.items()))


def read_back(fingerprint: str) -> Chunks:
    return {int(fingerprint[k : k + 10], 16): int(fingerprint[k + 10 : k + 12], 16)
            for k in range(0, len(fingerprint), 12)}


def containment(a: Chunks, b: Chunks) -> float:
    """Share of the chunk bytes of ``a`` that ``b`` has too; 1 for two empty sets, 0 if one is empty."""
    if not a or not b:
        return float(a == b)
    return sum(size for digest, size in a.items() if digest in b) / sum(a.values())


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and ``fingerprint`` of every row; NULL and empty texts have an empty one, other columns are ignored."""
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([written_out(chunks(value.as_py() or "")) for value in batch], pa.string())

    return documents.select(key, F.arrow_udf(make, "string")(text).alias("fingerprint"))


def in_order(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(_key, _text, _extra) sorted by key within partitions that follow each other, with a look ahead.

    Each partition ends with rows marked ``_extra``: the first of the next
    partition (of the first one, after the last). NULL keys come last; rows
    with equal keys are ordered by their text's hash.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = F.lit(2**63 - 1)
    rows = documents.select(F.col(key).cast("bigint").alias("_key"), F.col(text).alias("_text"))
    rows = rows.withColumn("_order", F.coalesce("_key", last)).withColumn("_place", F.col("_order").cast("double"))
    cuts = rows.approxQuantile("_place", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [-np.inf, *sorted(set(cuts) or {0.0}), np.inf]
    rows = Bucketizer(splits=[float(x) for x in splits], inputCol="_place", outputCol="_part").transform(rows)
    rows = rows.withColumn("_part", F.col("_part").cast("int"))
    firsts = sorted((r["_part"], r["first"]) for r in rows.groupBy("_part").agg(F.min("_order").alias("first")).collect())
    ahead = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    ahead = spark.createDataFrame(ahead, "_order bigint, _before int")
    copies = F.array(F.struct(F.col("_part").alias("part"), F.lit(False).alias("extra")),
                     F.struct(F.col("_before").alias("part"), F.lit(True).alias("extra")))
    dealt = rows.join(F.broadcast(ahead), "_order", "left").withColumn(
        "_to", F.explode(F.when(F.col("_before").isNull(), F.slice(copies, 1, 1)).otherwise(copies)))
    dealt = dealt.select("_key", "_text", "_order", "_to.part", F.col("_to.extra").alias("_extra"))
    return (dealt.repartitionById(len(splits) - 1, F.col("part"))
            .sortWithinPartitions("_extra", "_order", F.xxhash64("_text")).select("_key", "_text", "_extra"))


def edited_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", share: int = 4) -> DataFrame:
    """How well fingerprints hold when the end of a text is replaced by the start of the next document.

    The last ``1/share`` of each text (rounded down, in characters) gives way
    to as many from the next text by ascending key, or all it has; the last
    document is followed by the first. Returns key, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    containment of the text in its edited form (``near_edited``) and in the
    next text (``near_next``). NULL texts count as empty.
    """
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int | None, str, Chunks] | None = None
        done = False
        for batch in batches:
            rows = []
            for row_key, value, extra in zip(batch["_key"], batch["_text"], batch["_extra"].to_pylist()):
                if done:
                    break
                following = value.as_py() or ""
                own = chunks(following)
                if held:
                    doc, body, found = held
                    size = len(body) // share
                    edited = body[: len(body) - size] + following[:size]
                    changed = chunks(edited)
                    rows.append((doc, len(body), hashlib.sha256(edited.encode()).hexdigest(), written_out(found),
                                 written_out(changed), containment(found, changed), containment(found, own)))
                done = extra
                held = row_key.as_py(), following, own
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    result = in_order(documents, key, text).mapInArrow(
        compare, "key bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
    return result.withColumnRenamed("key", key)
