"""A quality classifier: quadratic discriminant analysis over document statistics.

Each class is a normal density over transformed statistics of the text. The
class covariances are shrunk towards their own diagonal and the pooled one, so
rare classes and constant statistics stay invertible. A document's score is the
logistic of the difference of both log-densities, each a Mahalanobis distance
taken with a Cholesky factor that is worked out once, when fitting.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ["log_words", "word_length", "symbols", "capitals", "digits", "punctuation", "bars", "distinct_words",
              "commonest_word", "echoes", "repeated_lines", "compression"]


def statistics(text: str | None) -> tuple[float, ...]:
    """The transformed statistics of one text, each finite and of order one; shares go through square roots."""
    raw = (text or "").encode()
    words = raw.split()
    n = max(1, len(words))
    letters = max(1, sum(map(len, words)))
    share = lambda characters: math.sqrt((len(raw) - len(raw.translate(None, characters))) / letters)
    places: dict[bytes, int] = {}
    for word in words:
        places[word] = places.get(word, 0) + 1
    echoes = sum(a == b for a, b in zip(words, words[1:]))
    lines = [line for line in raw.split(b"\n") if line]
    sample = b" ".join(words)
    return (
        math.log1p(len(words)),
        math.log1p(letters / n),
        share(b"#*$%&<>@^~=_\\{}[]"),
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share(b"0123456789"),
        share(b"!?;:"),
        share(b"|"),
        math.log(len(places) + 1) / math.log(n + 1.5),
        math.sqrt(max(places.values(), default=0) / n),
        math.sqrt(echoes / n),
        math.sqrt((len(lines) - len(set(lines))) / max(1, len(lines))),
        math.sqrt(len(zlib.compress(sample, 1)) / (len(sample) + 60)),
    )


def text_statistics(text: str | Column) -> Column:
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [statistics(value.as_py()) for value in batch]
            yield pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(values, "array<double>")(text)


@dataclass
class Discriminant:
    """Per class: log prior, mean, and the inverse Cholesky factor with its log determinant."""

    log_prior: list[float]
    mean: list[np.ndarray]
    whiten: list[np.ndarray]
    log_det: list[float]

    def probability(self, rows: np.ndarray, softness: float = 1.0) -> np.ndarray:
        """Chance of class 1 for each row of statistics."""
        density = []
        for prior, mean, whiten, log_det in zip(self.log_prior, self.mean, self.whiten, self.log_det):
            distance = ((rows - mean) @ whiten.T) ** 2
            density.append(prior - 0.5 * (distance.sum(axis=1) + log_det))
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / softness, -700, 700)))


def fit(labelled: DataFrame, statistics_column: str, label: str, shrink: float = 0.05) -> Discriminant:
    """Fit on all rows with label 0 or 1; other labels are left out.

    Spark adds up counts, sums and products per class, so two rows reach the
    caller whatever the size. ``shrink`` is the weight of the pooled diagonal
    in each class covariance. A class without rows gets the pooled mean, a
    wide covariance and a small prior.
    """
    size = len(STATISTICS)
    x = [F.col(statistics_column)[k] for k in range(size)]
    couples = [(i, j) for i in range(size) for j in range(i, size)]
    sums = labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in couples]).alias("products"))
    found = {row["label"]: row for row in sums.collect()}
    counts, means, spreads = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for k, row in found.items():
        counts[k] = row["n"]
        means[k] = np.array(row["sums"]) / row["n"]
        for (i, j), value in zip(couples, row["products"]):
            spreads[k, i, j] = spreads[k, j, i] = value / row["n"] - means[k, i] * means[k, j]
    weights = counts / max(1.0, counts.sum())
    pooled = np.diag(np.maximum(np.einsum("k,kii->i", weights, spreads), 1e-6)) if found else np.eye(size)
    for k in {0, 1} - set(found):
        means[k], spreads[k] = weights @ means, 4 * pooled
    out = Discriminant([], [], [], [])
    for k in (0, 1):
        own = counts[k] / (counts[k] + size)
        factor = np.linalg.cholesky((1 - shrink) * (own * spreads[k] + (1 - own) * pooled) + shrink * pooled)
        out.log_prior.append(math.log((counts[k] + 1) / (counts.sum() + 2)))
        out.mean.append(means[k])
        out.whiten.append(np.linalg.inv(factor))
        out.log_det.append(2 * float(np.log(np.diag(factor)).sum()))
    return out


def score(statistics_column: str | Column, model: Discriminant, softness: float = 1.0) -> Column:
    """Chance of class 1 from a column of statistics."""
    def chances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.asarray(batch.flatten(), np.float64).reshape(-1, len(STATISTICS))
            yield pa.array(model.probability(rows, softness))

    return F.arrow_udf(chances, "double")(statistics_column)


def with_labels(measured: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """The measured rows that have a label. Repeated label rows count once; a key with both labels counts for both."""
    wanted = labels.select(F.col(key).alias("_label_key"), F.col(label).alias("_label")).where("_label IN (0, 1)")
    return measured.join(wanted.distinct(), measured[key] == F.col("_label_key"))
