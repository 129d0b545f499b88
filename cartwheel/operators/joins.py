"""A lookup join that stays even when a few keys hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: list[str]) -> DataFrame:
    """Left join of ``rows`` to a ``lookup`` in which every key stands once; NULL keys meet each other.

    A key with more than an equal task's share of the rows gets as many copies of
    its lookup row as it fills shares, and its rows are dealt to them by the hash
    of ``spread_by``. There are fewer such keys than shuffle partitions, so their
    list is broadcast. ``rows`` is read twice and should be a stored table.
    """
    parts, total = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), max(rows.count(), 1)
    hot = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_count")).where(F.col("_count") * parts > total).select(
        *[F.col(key).alias(f"_hot_{key}") for key in keys], F.ceil(F.col("_count") * parts / total).alias("_copies"))

    def with_copies(table: DataFrame) -> DataFrame:
        same = [table[key].eqNullSafe(hot[f"_hot_{key}"]) for key in keys]
        joined = table.join(F.broadcast(hot), same, "left").drop(*[f"_hot_{key}" for key in keys])
        return joined.withColumn("_copies", F.coalesce("_copies", F.lit(1)))

    dealt = with_copies(rows).withColumn("_copy", F.pmod(F.xxhash64(*spread_by), F.col("_copies"))).drop("_copies")
    copied = with_copies(lookup).withColumn("_copy_of", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    copied = copied.drop("_copies").withColumnsRenamed({key: f"_of_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys] + [F.col("_copy") == F.col("_copy_of")]
    return dealt.join(copied, same, "left").drop("_copy", "_copy_of", *[f"_of_{key}" for key in keys])
