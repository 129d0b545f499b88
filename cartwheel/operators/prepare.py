"""Training data: labelled examples, vocabularies, model inputs and batches.

The vocabulary maps each user, product and category value to a dense index
by descending frequency in the training set (ties by the value's text in
code-point order, so ids compare as strings). It is kept as a table, not as
a driver-side list, so it scales with the number of users and products;
NULL and unseen values take the extra index ``n_labels``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.time import utc_timestamp
from cartwheel.operators import features as feat
from cartwheel.operators.cumulative import numbered, ordinal

CATEGORICALS = ["user_id", "product_id", "category"]
MEASURES = ["view_count", "purchase_count", "avg_time_spent_sec", "category_view_count", "category_purchase_count"]
INDEX_COLUMNS = [f"{c}_index" for c in CATEGORICALS]
EXAMPLE_COLUMNS = ["user_id", "product_id", "category", *MEASURES, "label"]
# Hash buckets per categorical field of the one-hot input layer.
ONE_HOT_BUCKETS = 10_000


def labelled_examples(interactions: DataFrame, products: DataFrame, cutoff: str, horizon_days: int = 7) -> DataFrame:
    """Pair features from before ``cutoff``; label 1 if bought within the horizon after it.

    Pairs bought in the horizon but never seen before the cutoff are absent.
    """
    start = utc_timestamp(cutoff)
    end = utc_timestamp(dt.datetime.fromisoformat(cutoff) + dt.timedelta(days=horizon_days))
    history = interactions.where(F.col("timestamp") < start)
    features = feat.user_product_features(history, products)
    bought = (interactions
              .where((F.col("event_type") == feat.PURCHASE) & (F.col("timestamp") >= start)
                     & (F.col("timestamp") < end))
              .select("user_id", "product_id").distinct().withColumn("_bought", F.lit(1)))
    return (features.join(bought.hint("shuffle_hash"), ["user_id", "product_id"], "left")
            .withColumn("label", F.coalesce("_bought", F.lit(0)).cast("int"))
            .select(*EXAMPLE_COLUMNS))


def fit_vocabulary(train: DataFrame, columns: list[str] = CATEGORICALS) -> DataFrame:
    """``(column_name, value, index, n_labels)`` per non-NULL value of each column."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_v")).select("_v.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = numbered(counts, ["column_name"], [F.desc("n"), "value"], name="index")
    sizes = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("n_labels"))
    return (ranked.join(sizes, "column_name")
            .select("column_name", "value", F.col("index").cast("int").alias("index"), "n_labels"))


def vocabulary_sizes(vocab: DataFrame, columns: list[str] = CATEGORICALS) -> dict[str, int]:
    """``n_labels`` per column: a handful of numbers, read once on the driver."""
    sizes = {r["column_name"]: r["n"] for r in
             vocab.groupBy("column_name").agg(F.max("n_labels").alias("n")).collect()}
    return {c: int(sizes.get(c, 0) or 0) for c in columns}


def attach_indices(df: DataFrame, vocab: DataFrame, sizes: dict[str, int] | None = None,
                   columns: list[str] = CATEGORICALS) -> DataFrame:
    """Add ``<col>_index`` for each column; NULL or unseen values take ``n_labels``.

    The vocabulary is the hashed side, so the rows of a frequent value are never sorted in a task's memory.
    """
    sizes = sizes or vocabulary_sizes(vocab, columns)
    out = df
    for c in columns:
        lookup = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_key_{c}"), F.col("index").alias(f"_idx_{c}"))
        out = (out.withColumn(f"_key_{c}", F.col(c).cast("string"))
               .join(lookup.hint("shuffle_hash"), f"_key_{c}", "left")
               .withColumn(f"{c}_index", F.coalesce(F.col(f"_idx_{c}"), F.lit(sizes[c])).cast("bigint"))
               .drop(f"_key_{c}", f"_idx_{c}"))
    return out


def assemble_features(indexed: DataFrame) -> DataFrame:
    """``features``: the five measures (NULL as 0), then the three indices, as doubles."""
    values = [F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in MEASURES]
    values += [F.col(c).cast("double") for c in INDEX_COLUMNS]
    return indexed.withColumn("features", F.array(*values))


def one_hot_buckets(df: DataFrame, buckets: int = ONE_HOT_BUCKETS) -> DataFrame:
    """Indicator bucket of each categorical index (overflow to the last); numerics pass through."""
    x = F.col("features")
    return df.select(
        *[c for c in df.columns if c not in ("features",)],
        F.slice(x, 1, 5).alias("numerics"),
        *[F.least(x[5 + i], F.lit(buckets - 1)).cast("int").alias(f"{name}_bucket")
          for i, name in enumerate(["user", "product", "category"])])


def training_batches(df: DataFrame, batch_size: int = 512, shards: int = 4, seed: int = 7) -> DataFrame:
    """Assign ``shard`` and ``batch`` to every row.

    Training rows are spread over shards and ordered inside each shard by a
    seeded hash of the pair, so the assignment depends only on the seed and
    the rows, not on partitioning. Test rows are not shuffled: they keep the
    pair order in shard 0. Every batch holds ``batch_size`` rows except the
    last of a shard.
    """
    key = F.xxhash64(F.lit(seed), "user_id", "product_id")
    train = (df.where(F.col("split") == "train")
             .withColumn("shard", F.pmod(key, F.lit(shards)).cast("int"))
             .withColumn("_order", F.xxhash64(F.lit(seed + 1), "user_id", "product_id")))
    train = ordinal(train, ["shard"], "_order", ["user_id", "product_id"], name="_pos")
    test = df.where(F.col("split") != "train").withColumn("shard", F.lit(0))
    test = ordinal(test, ["split"], "user_id", ["product_id"], name="_pos").withColumn("_order", F.lit(0).cast("bigint"))
    both = train.unionByName(test)
    return (both.withColumn("batch", F.floor(F.col("_pos") / batch_size).cast("int"))
            .drop("_order", "_pos"))
