"""Shards of near-equal size, cut from the order of a key at sampled splitters.

Records are drawn with a chance that grows with their size, so the quantiles of
the drawn keys part the records into ranges of about equal size without sorting
them all. A range that turns out too large, such as one with a very frequent
key, is subdivided. Totals of the ranges then place every record on one scale
of bytes, which is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import carried, written

#: Records drawn for each range.
DRAWN = 8


def draw_splitters(rows: DataFrame, total: int, ranges: int) -> list:
    """Keys that part ``rows`` (_key, _ties, _size) into about ``ranges`` ranges of equal size, ascending."""
    # The chance comes from the record itself, so that a repeated task draws the same records.
    chance = F.pmod(F.xxhash64("_key", "_ties", F.lit("drawn")), F.lit(2**40)) / 2**40
    share = F.col("_size") * F.lit(ranges * DRAWN / total)
    drawn = rows.where(F.col("_key").isNotNull() & (chance < share)).select("_key", F.greatest(share, F.lit(1.0)))
    splitters, reached = [], 0.0
    for key, weight in drawn.orderBy("_key").collect():
        reached += weight
        if reached >= DRAWN:
            reached %= DRAWN
            if not splitters or splitters[-1] != key:
                splitters.append(key)
    return splitters


def range_of(key: str, splitters: list, kind: str) -> Column:
    """How many of the ascending ``splitters`` are at most ``key``, by halving steps; 0 for NULL."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*[F.lit(x).cast(kind) for x in splitters])
    steps = F.array(*[F.lit(2**k) for k in reversed(range(len(splitters).bit_length()))])
    return F.reduce(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col(key), at + step)
                    .otherwise(at))


def cut_shards(records: DataFrame, key: str | Column, ties: list[str], size: str | Column, shards: int,
               keep: list[str] | None = None) -> DataFrame:
    """Deal all records to ``shards`` shards by ranges of ``key``, with sizes at most one record off an equal share.

    Returns the ``keep`` columns (all by default) with ``shard``, from 0, and
    ``slot``, the record's place in its shard without gaps. Neighbours in the
    order of ``key`` share a shard, save where a shard ends or a range had to be
    subdivided; ``ties`` tell records of one key apart. ``size`` must be positive.
    Records of NULL key come first, repeated records are each placed for
    themselves, and an empty table gives no rows. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    spark = records.sparkSession
    keep = [name for name in keep or records.columns if name not in ("shard", "slot")]
    value = lambda column: F.col(column) if isinstance(column, str) else column
    rows = written(records.select(carried(keep), value(key).alias("_key"), F.struct(*ties).alias("_ties"),
                                  value(size).cast("bigint").alias("_size")), "shards")
    total = rows.agg(F.sum("_size")).first()[0] or 1
    ranges = 4 * max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    splitters = draw_splitters(rows, total, ranges)
    rows = rows.withColumn("_range", range_of("_key", splitters, rows.schema["_key"].dataType.simpleString()))

    # Twice the planned size is too much: such a range is dealt to pieces by the records' hashes.
    sizes = {row._range: row.size for row in rows.groupBy("_range").agg(F.sum("_size").alias("size")).collect()}
    pieces = F.array(*[F.lit(1 + sizes.get(k, 0) * ranges // (2 * total)) for k in range(len(splitters) + 1)])
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64("_key", "_ties"), F.get(pieces, F.col("_range"))))
    found = rows.groupBy("_range", "_piece").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("rows"))
    before, sized, counted = [], 0, 0
    for row in sorted(found.collect()):
        before.append(Row(_range=row._range, _piece=row._piece, _sized=sized, _counted=counted))
        sized, counted = sized + row["size"], counted + row.rows
    bases = spark.createDataFrame(before, "_range int, _piece bigint, _sized bigint, _counted bigint")

    order = Window.partitionBy("_range", "_piece").orderBy("_key", "_ties", "_size")
    middle = F.col("_sized") + F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size") / 2
    placed = written(rows.join(F.broadcast(bases), ["_range", "_piece"]).select(
        "_kept", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_counted") + F.row_number().over(order) - 1).alias("_rank")), "shards")
    first = {row.shard: row.first for row in placed.groupBy("shard").agg(F.min("_rank").alias("first")).collect()}
    starts = F.array(*[F.lit(first.get(k, 0)).cast("bigint") for k in range(shards)])
    return placed.select("_kept.*", "shard", (F.col("_rank") - F.get(starts, F.col("shard"))).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Store placed records with a folder for each shard, and in the order of their slots."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
