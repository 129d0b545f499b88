"""Shards hold every record once, in gapless slots and near-equal sizes, also with a very frequent key."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cartwheel.llm.shards import cut_shards, draw_splitters, range_of, write_shards


def check_shards(rows, shards):
    """Sizes are at most one record off an equal share, and slots count from 0."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    share, most = sum(sizes.values()) / shards, max(row.size for row in rows)
    assert all(0 <= k < shards and abs(sizes[k] - share) <= most for k in slots)
    return sizes


def test_frequent_key_is_subdivided(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"),
                                    (1 + F.pmod(F.xxhash64("id"), F.lit(90))).alias("size"))
    placed = cut_shards(rows, "key", ["id"], "size", 5)
    found = placed.collect()
    assert sorted(r.id for r in found) == list(range(6000))
    assert len(check_shards(found, 5)) == 5
    # Beyond the range around the frequent key, shards follow the order of the key.
    ends = defaultdict(list)
    for row in found:
        if row.key > 600:
            ends[row.shard].append(row.key)
    assert all(max(ends[a]) < min(ends[b]) for a in ends for b in ends if a < b)


def test_splitters_part_sizes_and_ranges_count_them(spark):
    rows = spark.range(20_000).select(F.col("id").alias("_key"), F.struct("id").alias("_ties"),
                                      F.when(F.col("id") < 1000, 100).otherwise(1).alias("_size"))
    total = rows.agg(F.sum("_size")).first()[0]
    splitters = draw_splitters(rows, total, 20)
    assert splitters == sorted(set(splitters)) and 14 <= len(splitters) <= 26
    # 100,000 of the 119,000 units lie in the first 1,000 keys, and so do most splitters.
    assert sum(x < 1000 for x in splitters) > len(splitters) / 2
    ranged = rows.select("_key", range_of("_key", splitters, "bigint").alias("range")).collect()
    assert all(r.range == sum(x <= r._key for x in splitters) for r in ranged)


def test_odd_rows_and_files(odd_documents, no_documents, tmp_path):
    sized = odd_documents.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    placed = cut_shards(sized.withColumn("slot", F.lit("x")), "text", ["doc_id"], "size", 3)
    found = placed.collect()
    assert Counter((r.doc_id, r.text, r["a.b"]) for r in found) == Counter(
        (r.doc_id, r.text, r["a.b"]) for r in odd_documents.collect())
    check_shards(found, 3)
    write_shards(placed, str(tmp_path / "shards"))
    back = placed.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert Counter((r.doc_id, r.shard, r.slot) for r in back.collect()) == Counter(
        (r.doc_id, r.shard, r.slot) for r in found)
    assert cut_shards(no_documents, "text", ["doc_id"], F.lit(1), 3).count() == 0
