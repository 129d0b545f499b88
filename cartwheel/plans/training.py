"""Training-data jobs: labelled sets, vocabulary, model inputs, batches and the network's parts.

Train and test sets are labelled at two cutoffs: features from before the
cutoff, label 1 when the pair is bought within seven days after it. Written
sets are read back, so later steps start from stored tables rather than
recomputing the lake aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import model as fm
from cartwheel.operators import prepare as prep
from cartwheel.plans.features import USER_PRODUCT_FEATURES_SQL
from cartwheel.session import run_folder
from cartwheel.sources.lake import overwrite_table, read_back
from cartwheel.sources.tables import scan_interactions, scan_products

TRAIN_CUTOFF = "2026-11-09"
TEST_CUTOFF = "2026-11-16"
HORIZON_DAYS = 7
SPLITS = ["train", "test"]
BATCH_SIZE = 512
SHARDS = 4
SEED = 7


def labelled_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = scan_interactions(spark, data_dir), scan_products(spark, data_dir)
    train = prep.labelled_examples(events, catalog, TRAIN_CUTOFF, HORIZON_DAYS)
    test = prep.labelled_examples(events, catalog, TEST_CUTOFF, HORIZON_DAYS)
    return (train.select(F.lit("train").alias("split"), "*")
            .unionByName(test.select(F.lit("test").alias("split"), "*")))


def write_by_split(rows: DataFrame, path: str) -> DataFrame:
    """Write each split to a partition of its own and read both back.

    One write for both would sort all rows of a task by split in its memory.
    """
    for split in SPLITS:
        overwrite_table(rows.where(F.col("split") == split).drop("split"), f"{path}/split={split}")
    return read_back(rows.sparkSession, path)


def write_sets(sets: DataFrame, folder: str) -> DataFrame:
    """Write the labelled sets partitioned by split and read them back."""
    return write_by_split(sets, f"{folder}/examples").select("split", *prep.EXAMPLE_COLUMNS)


def build_training_set(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Train and test examples, written once and read back."""
    return write_sets(labelled_sets(spark, data_dir), folder or run_folder(spark, "training"))


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary fitted on the training split."""
    sets = build_training_set(spark, data_dir)
    return prep.fit_vocabulary(sets.where(F.col("split") == "train"))


def training_vocabulary(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Fit the vocabulary on the training examples alone, save it under ``folder`` and read it back."""
    events, catalog = scan_interactions(spark, data_dir), scan_products(spark, data_dir)
    train = prep.labelled_examples(events, catalog, TRAIN_CUTOFF, HORIZON_DAYS)
    path = f"{folder}/vocabulary"
    overwrite_table(prep.fit_vocabulary(train), path)
    return read_back(spark, path)


def prepared_sets(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(examples with features, vocabulary)``; the vocabulary is fitted on train only and saved once."""
    folder = folder or run_folder(spark, "training")
    sets = build_training_set(spark, data_dir, folder)
    vocab_path = f"{folder}/vocabulary"
    overwrite_table(prep.fit_vocabulary(sets.where(F.col("split") == "train")), vocab_path)
    vocab = read_back(spark, vocab_path)
    indexed = prep.attach_indices(sets, vocab)
    assembled = prep.assemble_features(indexed).select("split", "user_id", "product_id", "features", "label")
    prepared = write_by_split(assembled, f"{folder}/prepared")
    return prepared.select("split", "user_id", "product_id", "features", "label"), vocab


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors of the training examples."""
    prepared, _ = prepared_sets(spark, data_dir)
    return prepared.where(F.col("split") == "train").select("user_id", "product_id", "features", "label")


def preprocess_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test model inputs built with one vocabulary fitted on train."""
    prepared, _ = prepared_sets(spark, data_dir)
    return prepared


def one_hot_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator buckets of the three categorical indices; numerics pass through."""
    prepared, _ = prepared_sets(spark, data_dir)
    return prep.one_hot_buckets(prepared).select(
        "split", "user_id", "product_id", "numerics", "user_bucket", "product_bucket", "category_bucket", "label")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled mini-batches of the training split per shard; test keeps pair order."""
    prepared, _ = prepared_sets(spark, data_dir)
    return prep.training_batches(prepared, BATCH_SIZE, SHARDS, SEED).select(
        "split", "user_id", "product_id", "shard", "batch", "features", "label")


def _standin_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, fm.FMNetwork]:
    prepared, _ = prepared_sets(spark, data_dir)
    return prepared, fm.FMNetwork.standin()


def linear_term(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, network = _standin_parts(spark, data_dir)
    return fm.linear_term(prepared, network).select("split", "user_id", "product_id", "linear")


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, network = _standin_parts(spark, data_dir)
    return fm.embedding_lookup(prepared, network).select("split", "user_id", "product_id", "embeddings")


def fm_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, network = _standin_parts(spark, data_dir)
    return fm.fm_interaction(fm.embedding_lookup(prepared, network)).select(
        "split", "user_id", "product_id", "interaction")


def deep_term(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, network = _standin_parts(spark, data_dir)
    return fm.deep_term(prepared, network).select("split", "user_id", "product_id", "deep")


def deepfm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, network = _standin_parts(spark, data_dir)
    return fm.deepfm_score(prepared, network).select("split", "user_id", "product_id", "score")


# The same results stated in SQL, over tables registered under their names.

def _features_before(cutoff: str) -> str:
    source = f"""(SELECT * FROM user_interactions WHERE "timestamp" < TIMESTAMPTZ '{cutoff} 00:00:00+00')"""
    return USER_PRODUCT_FEATURES_SQL.replace("FROM user_interactions", f"FROM {source}")


def _labelled(split: str, cutoff: str) -> str:
    return f"""
    SELECT '{split}' AS split, f.user_id, f.product_id, f.category, f.view_count, f.purchase_count,
           f.avg_time_spent_sec, f.category_view_count, f.category_purchase_count,
           CAST(CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
    FROM ({_features_before(cutoff)}) f
    LEFT JOIN (SELECT DISTINCT user_id, product_id FROM user_interactions
               WHERE event_type = 'purchase' AND "timestamp" >= TIMESTAMPTZ '{cutoff} 00:00:00+00'
                 AND "timestamp" < TIMESTAMPTZ '{cutoff} 00:00:00+00' + INTERVAL {HORIZON_DAYS} DAY) b
      ON b.user_id = f.user_id AND b.product_id = f.product_id"""


BUILD_TRAINING_SET_SQL = _labelled("train", TRAIN_CUTOFF) + "\n    UNION ALL\n" + _labelled("test", TEST_CUTOFF)

INDEX_CATEGORICALS_SQL = f"""
    WITH t AS ({_labelled("train", TRAIN_CUTOFF)}),
    long AS (SELECT 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value FROM t
             UNION ALL SELECT 'product_id', CAST(product_id AS VARCHAR) FROM t
             UNION ALL SELECT 'category', category FROM t),
    c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value)
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS index,
           CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_labels
    FROM c"""

_PREPARED = f"""
    WITH sets AS ({BUILD_TRAINING_SET_SQL}),
    v AS ({INDEX_CATEGORICALS_SQL}),
    n AS (SELECT column_name, max(n_labels) AS n_labels FROM v GROUP BY column_name)
    SELECT s.split, s.user_id, s.product_id, s.label,
           [coalesce(CAST(s.view_count AS DOUBLE), 0), coalesce(CAST(s.purchase_count AS DOUBLE), 0),
            coalesce(s.avg_time_spent_sec, 0), coalesce(CAST(s.category_view_count AS DOUBLE), 0),
            coalesce(CAST(s.category_purchase_count AS DOUBLE), 0),
            CAST(coalesce(vu.index, (SELECT n_labels FROM n WHERE column_name = 'user_id')) AS DOUBLE),
            CAST(coalesce(vp.index, (SELECT n_labels FROM n WHERE column_name = 'product_id')) AS DOUBLE),
            CAST(coalesce(vc.index, (SELECT n_labels FROM n WHERE column_name = 'category')) AS DOUBLE)]
             AS features
    FROM sets s
    LEFT JOIN v vu ON vu.column_name = 'user_id' AND vu.value = CAST(s.user_id AS VARCHAR)
    LEFT JOIN v vp ON vp.column_name = 'product_id' AND vp.value = CAST(s.product_id AS VARCHAR)
    LEFT JOIN v vc ON vc.column_name = 'category' AND vc.value = s.category"""

PREPROCESS_TRAIN_TEST_SQL = f"""
    SELECT split, user_id, product_id, features, label FROM ({_PREPARED})"""

ASSEMBLE_FEATURES_SQL = f"""
    SELECT user_id, product_id, features, label FROM ({_PREPARED}) WHERE split = 'train'"""

ONE_HOT_INDICES_SQL = f"""
    SELECT split, user_id, product_id, features[1:5] AS numerics,
           CAST(least(features[6], 9999) AS INTEGER) AS user_bucket,
           CAST(least(features[7], 9999) AS INTEGER) AS product_bucket,
           CAST(least(features[8], 9999) AS INTEGER) AS category_bucket, label
    FROM ({_PREPARED})"""

LINEAR_TERM_SQL = f"""
    SELECT split, user_id, product_id,
           -2 + 0.01 * features[1] + 0.2 * features[2] + 0.001 * features[3] + 0.002 * features[4]
              + 0.05 * features[5] + 0.00001 * features[6] + 0.00001 * features[7] + 0.001 * features[8]
             AS linear
    FROM ({_PREPARED})"""

FM_INTERACTION_SQL = f"""
    WITH p AS ({_PREPARED}),
    e AS (
      SELECT split, user_id, product_id, d.d,
             [features[1] * (((0 + d.d) % 5) - 2) / 10, features[2] * (((1 + d.d) % 5) - 2) / 10,
              features[3] * (((2 + d.d) % 5) - 2) / 10, features[4] * (((3 + d.d) % 5) - 2) / 10,
              features[5] * (((4 + d.d) % 5) - 2) / 10,
              ((CAST(7 * features[6] AS BIGINT) + 3 * d.d + 5) % 11 - 5) / 10,
              ((CAST(7 * features[7] AS BIGINT) + 3 * d.d + 6) % 11 - 5) / 10,
              ((CAST(7 * features[8] AS BIGINT) + 3 * d.d + 7) % 11 - 5) / 10] AS col
      FROM p, (SELECT range AS d FROM range(0, 8)) d)
    SELECT split, user_id, product_id,
           0.5 * sum(list_sum(col) * list_sum(col) - list_sum(list_transform(col, lambda x: x * x))) AS interaction
    FROM e GROUP BY split, user_id, product_id"""
