"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are learned in rounds over parts that stay where they are. A part
lives with the owner of its entry, a (position, entry, salt) partition; owners add
up their resident parts, which moves the entry, and only parts that are now nearer
to another entry travel to its owners. Components are whole numbers, so sums,
distances and ties are exact and do not depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import carried, written

#: Components lie within this bound, so that squared distances are exact in double precision.
BOUND = 2**20
#: Parts that one owner holds at most, about.
OWNED = 100_000

MEMBERS = "position int, entry int, salt bigint, part array<int>"


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, good), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    near = lambda x: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(x.cast("double") * scale)))
    return F.transform(vector, lambda x: near(x).cast("int"))


def table_of(numbers: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as the rows of an array, filled up with zeros to ``width``."""
    sizes = np.diff(numbers.offsets.to_numpy())
    filled = np.zeros((len(numbers), width))
    filled[np.arange(width) < sizes[:, None]] = numbers.flatten().to_numpy(zero_copy_only=False)
    return filled


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest of equally near ones, and the squared distance."""
    distances = (parts**2).sum(1)[:, None] - 2 * parts @ entries.T + (entries**2).sum(1)
    index = distances.argmin(1)
    return index, distances[np.arange(len(parts)), index]


def settle(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """All parts of all vectors (_key, _numbers), each with its nearest entry and a salt."""
    positions, _, width = books.shape

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = table_of(batch["_numbers"], positions * width)
            for position, book in enumerate(books):
                own = table[:, position * width : (position + 1) * width]
                values = pa.array(own.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), position, np.int32)), pa.array(nearest(own, book)[0].astype(np.int32)),
                     batch["salt"], pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width, np.int32), values)],
                    ["position", "entry", "salt", "part"])

    salted = vectors.select("_numbers", F.pmod(F.xxhash64("_key"), F.lit(salts)).alias("salt"))
    return salted.mapInArrow(parts, MEMBERS)


def reconsider(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Resident parts with the entry that is nearest to them now, as ``next``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, parts = batch["position"].to_numpy(), table_of(batch["part"], books.shape[2])
            chosen = np.zeros(len(parts), np.int32)
            for k in np.unique(position):
                chosen[position == k] = nearest(parts[position == k], books[k])[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen)], [*batch.schema.names, "next"])

    return members.mapInArrow(compare, MEMBERS + ", next int")


def moved_entries(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of their parts; entries without parts stay.

    One row per entry reaches the driver.
    """
    sums = [F.sum(F.get("part", F.lit(k)).cast("bigint")).alias(f"s{k}") for k in range(books.shape[2])]
    books = books.copy()
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count(F.lit(1)), *sums).collect():
        books[position, entry] = [s // count for s in total]
    return books


def learn_codebooks(vectors: DataFrame, positions: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (position, entry, component) for stored vectors (_key, _numbers), begun from those of the least keys."""
    count, longest = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("_numbers")), F.lit(0))).first()
    width = max(1, -(-longest // positions))
    first = vectors.select("_key", "_numbers").orderBy("_key", "_numbers").limit(entries).collect()
    start = np.zeros((len(first), positions * width))
    for k, row in enumerate(first):
        start[k, : len(row["_numbers"])] = row["_numbers"]
    books = start.reshape(len(first), positions, width).transpose(1, 0, 2)
    if not count or not rounds:
        return books
    owners = ["position", "entry", "salt"]
    members = written(settle(vectors, books, 1 + count // OWNED).repartition(*owners), "vector-parts")
    books = moved_entries(members, books)
    for _ in range(rounds - 1):
        seen = written(reconsider(members, books), "vector-parts")
        stay, leave = seen.where("next = entry"), seen.where("next <> entry")
        arrived = leave.select("position", F.col("next").alias("entry"), "salt", "part").repartition(*owners)
        members = stay.drop("next").unionAll(arrived)
        books = moved_entries(members, books)
    return books


def code_vectors(rows: DataFrame, key: str, vector: str, positions: int = 16, entries: int = 64, rounds: int = 2,
                 scale: int = 256, keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Every vector's ``codes`` (one entry index for each part) and squared ``error``, and the codebooks.

    Components become whole numbers, ``floor(scale * x)``, within 2**20 of zero.
    Rows whose vector is NULL or has NULL or non-finite components are left out.
    Vectors shorter than the longest are filled up with zeros, as is the last part
    where the length is no multiple of ``positions``. Repeated rows count each for
    themselves; with fewer rows than ``entries`` there are as many entries as rows,
    and an empty table gives no rows. The ``keep`` columns (all by default) are
    returned before ``codes`` and ``error``, which replace columns of these names.
    """
    keep = [name for name in keep or rows.columns if name not in ("codes", "error")]
    good = rows.where(is_finite(F.col(vector)))
    good = written(good.select(carried(keep), F.col(key).alias("_key"),
                               whole_numbers(F.col(vector), scale).alias("_numbers")), "vectors")
    books = learn_codebooks(good, positions, entries, rounds)
    width = books.shape[2]

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            table = table_of(numbers, positions * width)
            found = [nearest(table[:, k * width : (k + 1) * width], book) for k, book in enumerate(books)]
            codes = pa.array(np.stack([index for index, _ in found], 1).astype(np.int32).ravel())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, positions, np.int32), codes),
                 pa.array(sum(distance for _, distance in found).astype(np.int64))], ["codes", "error"])

    coded = F.arrow_udf(code, "struct<codes:array<int>,error:bigint>")("_numbers")
    return good.select("_kept", coded.alias("_coded")).select("_kept.*", "_coded.*"), books
