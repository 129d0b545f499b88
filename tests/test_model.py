"""The scoring network: forward pass, column and NumPy forms, gradients and learning."""

from __future__ import annotations

import copy
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartwheel.operators import prepare as prep
from cartwheel.plans import training as data


def _examples(spark, n=900):
    """Examples of which a third name one user and one product; some indices lie beyond the tables."""
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.random((n, 5)), rng.integers(0, 9, n), rng.integers(0, 7, n), rng.integers(0, 4, n)])
    x[::3, 5:7] = 2
    rows = [(k, row.tolist(), int(k % 5 == 0)) for k, row in enumerate(x)]
    return x, spark.createDataFrame(rows, "id int, features array<double>, label int")


def _planted(spark, n_train=3000, n_test=1000):
    rng = np.random.default_rng(7)
    rows = []
    for split, n in (("train", n_train), ("test", n_test)):
        views = rng.poisson(3, n)
        cats = rng.integers(0, 4, n)
        logit = 1.2 * (views - 3) + np.where(cats == 1, 1.5, -0.5) - 1.0
        labels = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
        for i in range(n):
            x = [float(views[i]), 0.0, 0.0, 0.0, 0.0, float(rng.integers(0, 40)), float(rng.integers(0, 30)),
                 float(cats[i])]
            rows.append((split, int(len(rows)), int(i % 30), x, int(labels[i])))
    prepared = spark.createDataFrame(rows, "split string, user_id long, product_id long, features array<double>, label int")
    vocab = spark.createDataFrame([("user_id", "0", 0, 40), ("product_id", "0", 0, 30), ("category", "0", 0, 4)],
                                  "column_name string, value string, index int, n_labels int")
    return prepared, vocab


def test_each_shard_trains_in_a_task_of_its_own(spark):
    rows = spark.range(400).selectExpr("cast(id % 4 as int) AS shard", "id")
    dealt = rows.repartitionById(4, F.col("shard")).groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("shard"))
    assert sorted(r[1] for r in dealt.collect()) == [[0], [1], [2], [3]]


def test_sets_are_read_back_even_if_a_split_is_empty(spark):
    sets = spark.createDataFrame(
        [("train", 1, 2, "a", 3, 0, 1.5, 3, 0, 1)],
        "split string, user_id bigint, product_id bigint, category string, view_count bigint, purchase_count bigint, "
        "avg_time_spent_sec double, category_view_count bigint, category_purchase_count bigint, label int")
    for kept in (sets, sets.where("label = 0")):
        with tempfile.TemporaryDirectory() as folder:
            assert data.write_sets(kept, folder).collect() == kept.collect()


def test_vocabulary_and_batches_by_hand(spark):
    """Indices by falling count, ties by text; batches of a fixed size within each shard."""
    rows = [(10, 1, "b"), (10, 2, "a"), (9, 2, None), (10, 3, "a"), (9, 4, "c")]
    frame = spark.createDataFrame(rows, "user_id long, product_id long, category string")
    vocab = prep.fit_vocabulary(frame)
    index = {(r.column_name, r.value): (r["index"], r.n_labels) for r in vocab.collect()}
    assert index == {("user_id", "10"): (0, 2), ("user_id", "9"): (1, 2), ("product_id", "2"): (0, 4),
                     ("product_id", "1"): (1, 4), ("product_id", "3"): (2, 4), ("product_id", "4"): (3, 4),
                     ("category", "a"): (0, 3), ("category", "b"): (1, 3), ("category", "c"): (2, 3)}
    unseen = spark.createDataFrame([(9, 99, None)], frame.schema)
    assert tuple(prep.attach_indices(unseen, vocab).first()[c] for c in prep.INDEX_COLUMNS) == (1, 4, 3)

    examples = spark.range(103).selectExpr("'train' AS split", "id AS user_id", "id % 7 AS product_id")
    sizes = prep.training_batches(examples, batch_size=10, shards=3).groupBy("shard", "batch").count().collect()
    assert sum(r["count"] for r in sizes) == 103
    for shard in range(3):
        own = {r.batch: r["count"] for r in sizes if r.shard == shard}
        assert sorted(own) == list(range(len(own))) and all(own[b] == 10 for b in own if b < len(own) - 1)
