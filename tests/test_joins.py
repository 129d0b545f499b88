"""The lookup join gives what a plain left join gives, and deals a frequent key to several tasks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cartwheel.operators.joins import join_lookup


def test_frequent_and_null_keys(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 50)
    rows = spark.range(3000).select("id", key.alias("key"))
    lookup = spark.createDataFrame([(7, "seven"), (8, "eight"), (None, "none"), (99, "unused")], "key long, word string")
    words = {7: "seven", 8: "eight", None: "none"}
    joined = join_lookup(rows, lookup, ["key"], ["id"])
    assert joined.columns == ["id", "key", "word"]
    assert Counter(map(tuple, joined.collect())) == Counter((r.id, r.key, words.get(r.key)) for r in rows.collect())
    assert join_lookup(rows.limit(0), lookup, ["key"], ["id"]).count() == 0


def test_several_keys(spark):
    rows = spark.range(200).select("id", (F.col("id") % 2).alias("a"), (F.col("id") % 5).alias("b"))
    lookup = rows.select("a", "b").distinct().withColumn("sum", F.col("a") + F.col("b"))
    assert all(r["sum"] == r.a + r.b for r in join_lookup(rows, lookup, ["a", "b"], ["id"]).collect())
