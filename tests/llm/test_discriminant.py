"""The discriminant against the textbook formula, held-out accuracy, and odd input."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.discriminant import STATISTICS, fit, score, statistics, text_statistics
from cartwheel.llm.jobs import score_document_quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    got = score_document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert len(got) > 300 and (got.predicted == got.quality).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_density_ratio(spark):
    rng = np.random.default_rng(6)
    size = len(STATISTICS)
    rows = [(k % 2, (rng.normal(k % 2, 1 + k % 2, size)).tolist()) for k in range(4000)]
    frame = spark.createDataFrame(rows, "label int, x array<double>")
    model = fit(frame, "x", "label", shrink=0.0)
    points = np.array([x for _, x in rows[:50]])
    density = []
    for k in (0, 1):
        own = np.array([x for label, x in rows if label == k])
        spread, mean = np.cov(own.T, bias=True), own.mean(axis=0)
        away = points - mean
        density.append(-0.5 * (np.einsum("ni,ij,nj->n", away, np.linalg.inv(spread), away) + np.linalg.slogdet(spread)[1]))
    wanted = density[1] - density[0]
    chance = model.probability(points, softness=20.0)
    assert np.abs(np.log(chance / (1 - chance)) * 20 - wanted).max() < 0.05 * np.abs(wanted).max()


def test_odd_texts_and_labels(spark, odd_documents, no_documents):
    assert all(np.isfinite(statistics(r.text)).all() for r in odd_documents.collect())
    measured = odd_documents.select(text_statistics("text").alias("x"), F.when(F.length("text") > 50, 1).alias("label"))
    for labelled in (measured, measured.limit(0)):  # one class only, and none
        model = fit(labelled, "x", "label")
        assert all(0 <= r[0] <= 1 for r in measured.select(score("x", model)).collect())
    assert no_documents.select(score(text_statistics("text"), model)).count() == 0
