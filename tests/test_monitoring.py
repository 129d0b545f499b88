"""Counter rates, latency percentiles, profiling, data quality and drift."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from compare import assert_same
from cartwheel.operators import monitoring as mon
from cartwheel.plans import monitoring as jobs
from cartwheel.schemas import METRIC_SAMPLES
from cartwheel.sources.tables import read_table

UTC = dt.timezone.utc


def test_reset_counts_the_later_value(spark):
    t0 = dt.datetime(2026, 11, 30, 10, 0, tzinfo=UTC)
    rows = [("http_requests_total", "recommendation-api", "i1", "POST", "/recommend", "200",
             t0 + dt.timedelta(seconds=s), v) for s, v in [(0, 10.0), (15, 40.0), (30, 5.0), (45, 30.0)]]
    # A repeated sample and a NaN sample must not change the rate.
    rows += [rows[1], rows[0][:6] + (t0 + dt.timedelta(seconds=50), float("nan"))]
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    got = mon.counter_rate(df, 60).collect()
    assert len(got) == 1 and got[0].per_sec == pytest.approx(1.0)


def test_status_pattern_matches_whole_string(spark):
    t0 = dt.datetime(2026, 11, 30, 10, 0, tzinfo=UTC)
    rows = [("m", "j", "i", "GET", "/", status, t0, 1.0) for status in ["500", "503", "5000", "200", "x500"]]
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    kept = {r.status for r in mon.filter_series(df, "m", "j", "5..").collect()}
    assert kept == {"500", "503"}


def test_approximate_percentiles_hold_their_rank_bound(spark, sf_mid):
    requests = read_table(spark, sf_mid, "api_requests")
    approx = jobs.latency_percentiles_approx(spark, sf_mid).collect()
    rows = (requests.where("latency_ms IS NOT NULL").dropDuplicates(["request_id"])
            .selectExpr("service", "path", "timestamp_seconds(floor(unix_seconds(ts) / 3600) * 3600) AS w",
                        "latency_ms").collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.service, r.path, r.w), []).append(r.latency_ms)
    for r in approx:
        values = sorted(groups[(r.service, r.path, r.window_start)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


MONITORING_JOBS = ["request_rate", "error_rate", "latency_percentiles", "profile_table", "data_quality_report",
                   "feature_drift", "threshold_alerts", "ingest_health"]


@pytest.mark.parametrize("name", MONITORING_JOBS)
def test_monitoring_jobs_match_sql(spark, sf_mid, name):
    assert_same(getattr(jobs, name)(spark, sf_mid), sf_mid, getattr(jobs, f"{name.upper()}_SQL"))


def test_data_quality_on_odd_rows(spark, odd_dir):
    assert_same(jobs.data_quality_report(spark, odd_dir), odd_dir, jobs.DATA_QUALITY_REPORT_SQL)


def test_profile_preview_has_five_rows(spark, sf_small):
    rows = jobs.profile_preview(spark, sf_small).collect()
    assert len(rows) == 5 and [r.request_id for r in rows] == sorted(r.request_id for r in rows)


def test_ingest_health_on_odd_rows(spark, odd_dir):
    assert_same(jobs.ingest_health(spark, odd_dir), odd_dir, jobs.INGEST_HEALTH_SQL)


def test_ingest_health_counts_undated_and_future_events(spark):
    at = lambda minute, second=0: dt.datetime(2026, 11, 30, 10, minute, second, tzinfo=UTC)
    rows = [("t", at(0, 10), at(0, 8), None), ("t", at(5), at(5, 4), None), ("t", at(6), None, None),
            ("t", at(7), at(1), "bad_user_id"), ("u", at(7), None, "invalid_json")]
    parsed = spark.createDataFrame(rows, "topic string, broker_ts timestamp, timestamp timestamp, reason string")
    got = {r.topic: tuple(r)[2:] for r in mon.ingest_health(parsed).collect()}
    assert got == {"t": (4, 1, pytest.approx(-1.0), pytest.approx(1.7)), "u": (1, 1, None, None)}


def test_latency_by_history(spark):
    valid = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("c", 2), ("d", 2), ("e", 1)], "request_id string, user_id long")
    requests = spark.createDataFrame(
        [("a", 10.0), ("b", 20.0), ("b", 20.0), ("c", 5.0), ("d", None), ("e", float("nan")), ("invalid", 99.0)],
        "request_id string, latency_ms double")
    events = spark.createDataFrame([(1,), (1,), (None,), (3,)], "user_id long")
    got = {r.has_history: (r.n, r.p50) for r in mon.latency_by_history(valid, requests, events).collect()}
    assert got == {True: (2, 15.0), False: (1, 5.0)}


def test_duplicate_rows_are_counted_without_their_texts(spark):
    """Made-up rows: equal ones, and ones that differ only in where the NULL or the border of two texts is."""
    rows = [(1, None, "ab", "c"), (1, None, "ab", "c"), (1, None, "ab", "c"), (None, 1, "ab", "c"), (1, None, "a", "bc"),
            (1, None, None, "c"), (1, None, "c", None), (None, None, None, None), (None, None, None, None)]
    counted = mon._duplicate_rows(spark.createDataFrame(rows, "a long, b long, s string, t string"))
    assert counted.first().duplicate_rows == 3
    plan = counted._jdf.queryExecution().executedPlan().toString()
    dealt = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert dealt and not any("s#" in line for line in dealt)
