"""Classifier metrics: the worked example, brute-force agreement and SQL agreement."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from cartwheel.operators import cumulative
from cartwheel.operators import evaluation as ev
from cartwheel.plans import evaluation as jobs

EXAMPLE = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.5), (1, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def example(spark):
    return spark.createDataFrame([("v", y, s) for y, s in EXAMPLE], "model_version string, label int, score double")


def _one(df, col):
    return df.collect()[0][col]


def test_worked_example(example):
    keys = ["model_version"]
    assert _one(ev.roc_auc(example, keys), "roc_auc") == pytest.approx(0.611111, abs=1e-6)
    assert _one(ev.pr_auc(example, keys), "pr_auc") == pytest.approx(0.627778, abs=1e-6)
    assert _one(ev.log_loss(example, keys), "log_loss") == pytest.approx(0.794517, abs=1e-6)
    assert _one(ev.binary_accuracy(example, keys), "accuracy") == pytest.approx(0.666667, abs=1e-6)
    curve = ev.pr_curve(example, keys).collect()
    assert any(r.threshold is None and r.precision == 1.0 and r.recall == 0.0 for r in curve)
    assert max(r.recall for r in curve) == 1.0


def test_single_class_gives_null_area(spark):
    df = spark.createDataFrame([("v", 1, 0.2), ("v", 1, 0.4)], "model_version string, label int, score double")
    assert _one(ev.roc_auc(df, ["model_version"]), "roc_auc") is None
    negatives = spark.createDataFrame([("v", 0, 0.2)], "model_version string, label int, score double")
    assert _one(ev.pr_auc(negatives, ["model_version"]), "pr_auc") is None


def test_roc_area_equals_pairwise_count_with_many_buckets(spark):
    rng = random.Random(3)
    rows = [("g", rng.randint(0, 1), round(rng.random(), 2)) for _ in range(600)]
    df = spark.createDataFrame(rows, "model_version string, label int, score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert _one(ev.roc_auc(df, ["model_version"]), "roc_auc") == pytest.approx(want, abs=1e-12)


def test_scores_of_one_class_are_ordered_together(spark):
    rng = random.Random(5)
    rows = [("g", int(i % 1000 == 0), rng.random() ** 3) for i in range(5000)]
    df = spark.createDataFrame(rows, "model_version string, label int, score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    runs = ev._class_runs(df, ["model_version"], "score").collect()
    assert len(runs) < 3000
    assert (sum(r.pos for r in runs), sum(r.neg for r in runs)) == (len(pos), len(neg))
    want = sum(p > n for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert _one(ev.roc_auc(df, ["model_version"]), "roc_auc") == pytest.approx(want, abs=1e-12)


def test_smaller_bounds_are_counted_by_halving(spark):
    bounds = [0.0, 1.0, 1.0, 2.0, 5.0]
    below = cumulative.bounds_below(F.array(*[F.lit(b) for b in bounds]), F.col("v"), 8)
    rows = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 0.5, 1.0, 1.5, 2.0, 5.0, 6.0)], "v double").select("v", below.alias("n"))
    assert {r.v: r.n for r in rows.collect()} == {r.v: sum(b < r.v for b in bounds) for r in rows.collect()}
    assert "filter(" not in cumulative.running_totals(rows, [], "v", ["n"])._jdf.queryExecution().analyzed().toString()


def test_running_totals_match_a_sort(spark):
    rng = random.Random(5)
    rows = [(i % 3, float(v), rng.randint(1, 4)) for i, v in enumerate(rng.sample(range(10_000), 500))]
    df = spark.createDataFrame(rows, "g int, v double, m int")
    got = {(r.g, r.v): (r.m_before, r.m_through) for r in cumulative.running_totals(df, ["g"], "v", ["m"], buckets=8).collect()}
    for g in range(3):
        acc = 0
        for _, v, m in sorted(r for r in rows if r[0] == g):
            assert got[(g, v)] == (acc, acc + m)
            acc += m


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 10]], "k string, x double")
    r = cumulative.exact_percentiles(df, ["k"], "x", {"p50": 0.5, "p95": 0.95}).collect()[0]
    assert (r.n, r.p50) == (5, 3.0)
    assert r.p95 == pytest.approx(4 + 0.8 * 6)


EVALUATION_JOBS = ["roc_auc", "pr_curve", "pr_auc", "log_loss", "binary_accuracy", "bucketed_auc",
                   "threshold_metrics", "evaluate_model", "model_quality_trend", "score_distribution"]


@pytest.mark.parametrize("name", EVALUATION_JOBS)
def test_evaluation_jobs_match_sql(spark, sf_mid, name):
    assert_same(getattr(jobs, name)(spark, sf_mid), sf_mid, getattr(jobs, f"{name.upper()}_SQL"))


def test_bucketed_area_within_its_error_bound(spark):
    """Off by no more than half the share of (positive, negative) pairs that fall in one bucket with unequal scores."""
    rng = random.Random(31)
    rows = [("v", round(min(1.0, max(0.0, rng.gauss(0.5 + 0.1 * label, 0.05))), 4), label) for label in [0, 1] * 300]
    scored = spark.createDataFrame(rows, "version string, score double, label int")
    exact = ev.roc_auc(scored, ["version"]).first().roc_auc
    for thresholds in (200, 12):
        bucket = lambda s: max(1, math.ceil(s * (thresholds - 1)))
        pairs = [(p, n) for _, p, a in rows if a for _, n, b in rows if not b]
        shared = sum(bucket(p) == bucket(n) and p != n for p, n in pairs) / len(pairs)
        assert abs(ev.bucketed_auc(scored, ["version"], thresholds).first().bucketed_auc - exact) <= shared / 2 + 1e-12


def test_unknown_outcomes_come_from_purchases_within_the_horizon(spark, sf_small, odd_dir):
    day = lambda d, h=0: dt.datetime(2026, 11, d, h)
    served = [("a", 1, 1, day(1), None), ("b", 1, 1, day(2), None), ("c", 1, 2, day(1), None), ("d", 1, 1, day(1), 0),
              ("e", 2, 1, day(25), None), ("f", 2, 1, day(20), None), ("g", 3, 1, day(3), None), ("h", 1, 1, day(8, 1), None)]
    scores = spark.createDataFrame(served, "request_id string, user_id long, product_id long, served_at timestamp, label int")
    # User 1 buys seven days after request a, which is too late for it; user 3 just when served.
    bought = [(1, 1, day(8)), (1, 1, day(8)), (3, 1, day(3)), (2, None, day(26)), (1, 2, None)]
    purchases = spark.createDataFrame(bought, "user_id long, product_id long, timestamp timestamp")
    filled = ev.fill_outcomes(scores, purchases, F.lit(day(30)))
    assert {r.request_id: r.label for r in filled.collect()} == {
        "a": 0, "b": 1, "c": 0, "d": 0, "e": None, "f": 0, "g": 1, "h": 0}
    for folder in (sf_small, odd_dir):
        assert_same(jobs.label_served_scores(spark, folder), folder, jobs.LABEL_SERVED_SCORES_SQL)
