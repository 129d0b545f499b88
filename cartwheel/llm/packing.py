"""Packing of documents into training sequences, planned on a histogram of lengths.

Where a document goes depends only on its length, so best-fit runs over how many
pieces have each length (at most ``capacity`` counts, whatever the corpus size).
The plan gives each length runs of slots; every piece then takes the slot of its
own rank among the pieces as long as itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.byte_bpe import PRE_TOKEN, PairIndexEncoder, vocabulary
from cartwheel.llm.text import written

PLAN = "length bigint, first_rank bigint, pieces bigint, rows bigint, sequence bigint, place bigint"


@lru_cache(maxsize=2)
def fast_encoding(tokenizer: str) -> tiktoken.Encoding:
    words = vocabulary(tokenizer)
    return tiktoken.Encoding("byte-bpe", pat_str=PRE_TOKEN, mergeable_ranks=words.ids, special_tokens=words.added)


def token_ids(text: str, tokenizer: str) -> np.ndarray:
    try:
        return fast_encoding(tokenizer).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its matcher gives up on white space of over a million characters
        return PairIndexEncoder(vocabulary(tokenizer)).encode([text])[0]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each in the fullest sequence with room.

    A row (length, first_rank, pieces, rows, sequence, place) seats the pieces
    ranked from ``first_rank``: ``rows`` sequences, numbered from ``sequence``,
    take one piece each at offset ``place``, then one more each behind it, and
    so on. Sequences of equal room are handled as one run, so the work depends
    on the number of lengths, not of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for room in [*sorted(r for r in free if r >= length), capacity]:
            per = room // length
            if left and room == capacity:
                fresh = -(-left // per)
                free.setdefault(room, []).append((sequences, fresh))
                sequences += fresh
            while left and free.get(room):
                first, number = free[room].pop()
                full, extra = divmod(min(left, number * per), per)
                for rows, each in ((full, per), (1, extra)):
                    if rows and each:
                        plan.append((length, rank, rows * each, rows, first, capacity - room))
                        free.setdefault(room - each * length, []).append((first, rows))
                        rank, left, first, number = rank + rows * each, left - rows * each, first + rows, number - rows
                if number:
                    free[room].append((first, number))
        free = {room: runs for room, runs in free.items() if room and runs}
    return plan


def cut_pieces(documents: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int,
               with_ids: bool) -> DataFrame:
    """Token pieces of every document: key, piece, start, length, ids_crc32 and, if asked, ids.

    A document is its ids followed by ``end_id``. Longer ones than ``capacity``
    are cut into pieces of exactly that length, but for the first.
    """
    source = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = source.schema["_key"].dataType.simpleString()
    names = ["_key", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, value in enumerate(batch["_text"]):
                tokens = np.append(token_ids(value.as_py() or "", tokenizer), end_id).astype("<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for k, (s, e) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(k)
                    starts.append(s)
                    lengths.append(e - s)
                    sums.append(zlib.crc32(tokens[s:e].tobytes()))
                    if with_ids:
                        ids.append(tokens[s:e].astype(np.int32))
            columns = [batch["_key"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                       pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names)

    return source.mapInArrow(cut, f"_key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
                             + ", ids array<int>" * with_ids)


def pack(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 1024,
         end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    One row per piece: key, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; with ``with_ids`` also the piece's ids, from
    which :func:`sequences` puts the sequences together. ``tokenizer`` is the
    content of a byte-level BPE file. NULL and empty texts are one piece that
    holds the end token only; repeated rows are packed each for itself; other
    input columns are ignored.
    """
    spark = documents.sparkSession
    pieces = written(cut_pieces(documents, key, text, tokenizer, end_id, capacity, with_ids), "packing")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit(counts, capacity), PLAN).withColumnRenamed("length", "_length")

    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("_key", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_part").orderBy("_key", "piece", "ids_crc32")
    ranked = dealt.withColumn("_rank", F.row_number().over(inside) - 1).join(offsets, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    place = F.col("_rank") - F.col("first_rank")
    slot = (F.col("length") == F.col("_length")) & (place >= 0) & (place < F.col("pieces"))
    return ranked.join(F.broadcast(plan), slot).select(
        F.col("_key").alias(key), "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
        (F.col("sequence") + F.pmod(place, F.col("rows"))).alias("sequence_id"),
        (F.col("place") + F.floor(place / F.col("rows")) * F.col("length")).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))
