"""Running totals along an ordered column, without a single-task window.

Exact ROC and precision-recall curves and exact percentiles all need, for each
distinct value, the totals of everything ordered before it. A window ordered
over a whole group would pull the group into one task. Instead:

1. approximate quantiles of the ordered column cut each group into up to
   ``buckets`` ranges of similar size;
2. per-bucket totals (at most ``buckets`` rows per group) give each bucket
   the offset of everything before it;
3. a window per (group, bucket) adds the running total inside the bucket.

The totals are exact; only the balance of the buckets is approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.lake import stored


def bounds_below(bounds: Column, value: Column, most: int) -> Column:
    """How many of up to ``most`` ascending ``bounds`` are smaller than ``value``, by halving."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    # Past the end there is no bound, and the comparison is NULL.
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at))


def running_totals(df: DataFrame, keys: list[str], order: str, measures: list[str],
                   descending: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``<m>_before`` and ``<m>_through`` for every measure ``m``.

    ``df`` has one row per distinct ``(keys, order)`` with numeric measures.
    ``<m>_before`` sums ``m`` over the rows of the same key group strictly
    before this one in ``order`` (descending if asked); ``<m>_through`` adds
    the row itself. ``order`` must be numeric and non-NULL. By default there
    are as many ``buckets`` as shuffle partitions, from 64 to 2,000.
    """
    if buckets is None:
        buckets = min(2_000, max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    if not keys:
        return _running_totals_whole(df, order, measures, descending, buckets)
    sort_value: Column = -F.col(order) if descending else F.col(order)
    fractions = [i / buckets for i in range(1, buckets)]
    staged = df.withColumn("_sort", sort_value.cast("double"))
    bounds = staged.groupBy(*keys).agg(
        F.percentile_approx("_sort", fractions, 10_000).alias("_bounds"))
    staged = (
        staged.join(bounds, keys, "left")
        .withColumn("_bucket", bounds_below(F.col("_bounds"), F.col("_sort"), buckets))
        .drop("_bounds")
    )
    bucket_totals = staged.groupBy(*keys, "_bucket").agg(
        *[F.sum(m).alias(f"_bt_{m}") for m in measures])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{m}").over(earlier), F.lit(0)).alias(f"_off_{m}") for m in measures])
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_sort").rowsBetween(Window.unboundedPreceding, -1)
    out = staged.join(offsets, [*keys, "_bucket"], "left")
    for m in measures:
        out = out.withColumn(f"{m}_before",
                             F.col(f"_off_{m}") + F.coalesce(F.sum(m).over(inside), F.lit(0)))
        out = out.withColumn(f"{m}_through", F.col(f"{m}_before") + F.col(m))
    return out.drop("_sort", "_bucket", *[f"_off_{m}" for m in measures])


def exact_percentiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact interpolated percentiles per group, without holding a group in memory.

    For quantile q of a group of n values, the result is the sorted values'
    entry at position q * (n - 1) counted from 0, interpolating linearly
    between neighbours. Values are first counted per distinct value, and the
    rank ranges come from :func:`running_totals`. Columns: keys, n, and one
    column per entry of ``quantiles``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counts, keys, value, ["_c"])
    totals = ranked.groupBy(*keys).agg(F.sum("_c").alias("n"))
    ranked = ranked.join(totals, keys)
    aggs = [F.first("n").alias("n")]
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            holds = (F.col("_c_before") <= rank) & (rank < F.col("_c_through"))
            aggs.append(F.max(F.when(holds, F.col(value))).alias(f"_{name}_{side}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_{name}_frac"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n"]
    for name in quantiles:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return picked.select(*cols)


def ordinal(df: DataFrame, keys: list[str], major: str, minor: list[str], descending: bool = False,
            name: str = "ordinal") -> DataFrame:
    """0-based position of each row within its key group, ordered by ``major`` then ``minor``.

    ``major`` is numeric. Rows sharing a ``major`` value are numbered by a
    window over just those rows; everything before them comes from
    :func:`running_totals` over distinct ``major`` values.
    """
    per_major = df.groupBy(*keys, major).agg(F.count(F.lit(1)).alias("_k"))
    before = running_totals(per_major, keys, major, ["_k"], descending=descending).select(
        *keys, major, F.col("_k_before").alias("_before"))
    tie = Window.partitionBy(*keys, major).orderBy(*minor)
    return (df.join(before, [*keys, major])
            .withColumn(name, F.col("_before") + F.row_number().over(tie) - 1)
            .drop("_before"))


def numbered(df: DataFrame, keys: list[str], order: list[Column | str], name: str = "ordinal") -> DataFrame:
    """0-based position of each row within its key group, ordered by ``order``.

    The rows are dealt to partitions by ranges of (keys, order) and written
    once; each is numbered inside its partition and moved on by the rows of its
    group in earlier ones, so ties of any size are shared among tasks.
    """
    ranged = stored(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "numbered")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (ranged.withColumn(name, F.row_number().over(inside) - 1).join(offsets, [*keys, "_part"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before"))


def _running_totals_whole(df: DataFrame, order: str, measures: list[str], descending: bool,
                          buckets: int) -> DataFrame:
    """:func:`running_totals` over the whole frame.

    The bucket bounds and per-bucket offsets are at most ``buckets`` values,
    so they are read once and applied as literals instead of being joined.
    """
    sort_value: Column = -F.col(order) if descending else F.col(order)
    staged = df.withColumn("_sort", sort_value.cast("double"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = staged.agg(F.percentile_approx("_sort", fractions, 10_000).alias("b")).first()["b"] or []
    bound_array = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    staged = staged.withColumn("_bucket", bounds_below(bound_array, F.col("_sort"), buckets))
    totals = {r["_bucket"]: r for r in
              staged.groupBy("_bucket").agg(*[F.sum(m).alias(m) for m in measures]).collect()}
    inside = Window.partitionBy("_bucket").orderBy("_sort").rowsBetween(Window.unboundedPreceding, -1)
    out = staged
    for m in measures:
        running, offsets = 0, {}
        for b in sorted(totals):
            offsets[b] = running
            running += totals[b][m] or 0
        offset = F.lit(0)
        for b, value in offsets.items():
            offset = F.when(F.col("_bucket") == b, F.lit(value)).otherwise(offset)
        out = out.withColumn(f"{m}_before", offset + F.coalesce(F.sum(m).over(inside), F.lit(0)))
        out = out.withColumn(f"{m}_through", F.col(f"{m}_before") + F.col(m))
    return out.drop("_sort", "_bucket")
