"""Near-duplicate groups by SimHash, compared on vertically stored bit planes.

A fingerprint has 64 bits, each set when over half of the document's word
shingles have it set in their hash. Two fingerprints within ``radius`` bits
agree on at least two of ``radius + 2`` bit blocks, so equal pairs of blocks
bring every such couple together without comparing everything with everything.

Inside a bucket, plane ``b`` holds bit ``b`` of all fingerprints as one long
integer. Shifting a plane by ``k`` and comparing it with itself gives bit ``b``
of the difference for all couples ``k`` apart at once; two counter planes add
those up with carries, and the couples are given up as soon as all of them
differ in more than ``radius`` bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected
from cartwheel.llm.text import carried, written

BITS = 64


def fingerprint(text: str | None, width: int) -> int:
    """The text's SimHash over shingles of ``width`` lower-cased words, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[min(width, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends)], np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> list[int]:
    """Plane ``b`` has bit ``b`` of fingerprint ``i`` at place ``i``."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return [int.from_bytes(plane.tobytes(), "little") for plane in packed]


def places(mask: int, length: int) -> np.ndarray:
    raw = np.frombuffer(mask.to_bytes(length // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def close_couples(prints: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of fingerprints of one bucket that differ in ``radius`` bits or fewer; buckets are contiguous."""
    planes = bit_planes(prints)
    next_same = int.from_bytes(np.packbits(buckets[1:] == buckets[:-1], bitorder="little").tobytes(), "little")
    width = (radius + 1).bit_length()
    couples, lag = next_same, 1
    while couples:
        counters, beyond = [0] * width, 0
        for plane in planes:
            carry = (plane ^ (plane >> lag)) & couples & ~beyond
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            reached = couples
            for k in range(width):
                reached &= counters[k] if (radius + 1) >> k & 1 else ~counters[k]
            beyond |= reached
            if beyond == couples:
                break
        if beyond != couples:
            first = places(couples & ~beyond, len(prints))
            yield first, first + lag
        couples &= next_same >> lag
        lag += 1


def link(prints: np.ndarray, buckets: np.ndarray, radius: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Couples within ``radius`` as fingerprint arrays; buckets over ``block`` are divided by further equal bits."""
    edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True])
    sizes = np.diff(edges)
    small = np.repeat((sizes > 1) & (sizes <= 64), sizes)
    if small.any():
        kept = prints[small]
        for i, j in close_couples(kept, buckets[small], radius):
            yield kept[i], kept[j]
    for k in np.flatnonzero(sizes > 64):
        own = prints[edges[k] : edges[k + 1]]
        if len(own) <= block:
            for i, j in close_couples(own, np.zeros(len(own), np.int8), radius):
                yield own[i], own[j]
            continue
        varies = int(np.bitwise_or.reduce(own) ^ np.bitwise_and.reduce(own))
        free = [b for b in range(BITS) if varies >> b & 1]
        for part in range(radius + 1):
            mask = np.uint64(sum(1 << b for b in free[part :: radius + 1]))
            order = np.argsort(own & mask, kind="stable")
            yield from link(own[order], (own & mask)[order], radius, block)


def roots(left: np.ndarray, right: np.ndarray, parent: dict[int, int]) -> None:
    """Join the couples' sets in ``parent``, whose roots are the least members."""
    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for a, b in zip(left.tolist(), right.tolist()):
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int, block: int) -> Iterator[pa.RecordBatch]:
    """Star edges among close fingerprints of each bucket; rows come sorted by (combo, bucket)."""
    def close(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        new = starts(table)
        parent: dict[int, int] = {}
        for left, right in link(table["fp"].to_numpy().view(np.uint64), np.cumsum(new), radius, block):
            roots(left, right, parent)
        found = [(x, up) for x, up in parent.items() if x != up]
        if found:
            ends = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    def starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        combo, key = rows["combo"].to_numpy(), rows["bucket"].to_numpy()
        return np.r_[True, (combo[1:] != combo[:-1]) | (key[1:] != key[:-1])]

    held: list[pa.RecordBatch] = []  # the bucket that the next batch may go on with
    for batch in batches:
        if batch.num_rows:
            last = int(np.flatnonzero(starts(batch))[-1])
            if held and (last or any(held[0][c][0] != batch[c][0] for c in ("combo", "bucket"))) or last:
                yield from close([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield from close(held)


def near_fingerprints(prints: DataFrame, radius: int, block: int = 4096) -> DataFrame:
    """(node, root) of all distinct fingerprints (bigint column ``fp``) reachable from another by steps of ``radius`` bits."""
    step = -(-BITS // (radius + 2))
    blocks = [sum(1 << b for b in range(k, min(k + step, BITS))) for k in range(0, BITS, step)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    bucket = F.explode(F.array(*[F.struct(F.lit(k).alias("combo"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bucket"))
                                 for k, mask in enumerate(signed)]))
    rows = prints.select("fp", bucket.alias("_b")).select("fp", "_b.combo", "_b.bucket")
    rows = rows.repartition("combo", "bucket").sortWithinPartitions("combo", "bucket")
    return connected(rows.mapInArrow(lambda batches: bucket_links(batches, radius, block), "a bigint, b bigint"))


def simhash_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, radius: int = 2,
                   keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of every row (the key by default) with its fingerprint and near-duplicate group.

    Adds ``fingerprint`` (bigint), ``component_id``, the least key reachable
    over links of ``radius`` differing bits or fewer, the row's own included,
    and ``leads``, true for exactly one row of each group, one with that key.
    Keys are integers; NULL keys count as larger than all others, so only a
    group without any key has a NULL ``component_id``. NULL, empty and
    word-free texts have fingerprint 0 and are linked like any other. Input
    columns with the new names are replaced.
    """
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), width) for x in batch], np.uint64)
            yield pa.array(values.view(np.int64))

    new = ["fingerprint", "component_id", "leads"]
    keep = [c for c in (keep or [key]) if c not in new]
    rows = written(documents.select(carried(keep), F.col(key).alias("_key"), F.arrow_udf(prints, "bigint")(text).alias("fp"),
                                    F.monotonically_increasing_id().alias("_row")), "simhash")
    order = F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("key"), F.col("_row").alias("row"))
    distinct = rows.groupBy("fp").agg(F.min(order).alias("least"))
    stars = near_fingerprints(distinct.select("fp"), radius)
    linked = stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())
    linked = linked.join(distinct, linked["node"] == distinct["fp"])
    first = linked.groupBy("root").agg(F.min("least").alias("group_least"))
    group = linked.select("fp", "root").join(first, "root").select("fp", "group_least")
    named = distinct.join(group, "fp", "left").select("fp", F.coalesce("group_least", "least").alias("_least"))
    named = written(named, "simhash")  # a shuffle of its own lets Spark split the join of a text that many rows share
    return rows.join(named, "fp").select(
        "_kept.*", F.col("fp").alias("fingerprint"), F.col("_least.key").alias("component_id"),
        (F.col("_row") == F.col("_least.row")).alias("leads"))
