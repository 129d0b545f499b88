"""JSON validity, hosts and day filters, by hand-written cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.functions import json as js
from cartwheel.functions.time import on_utc_days
from cartwheel.operators.monitoring import invalid_json

# Texts made up for the tests: whole JSON values, and values with something behind them.
VALID = ['{"user_id": 5}', ' [1] ', "null", '{"a": 1, "a": 2}', '"x"']
BROKEN = ['{"user_id": 5} x', '{"user_id": 5}}', '{"user_id": 5}{"user_id": 6}', "", "nul", '1,"end"', '{"a": 1']


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_json_must_be_whole(spark):
    assert texts(spark, VALID).where(js.parse(F.col("t")).isNull() | invalid_json(F.col("t"))).count() == 0
    assert texts(spark, BROKEN).where(js.parse(F.col("t")).isNotNull() | ~invalid_json(F.col("t"))).count() == 0


def test_hosts(spark):
    urls = {"https://A_b.com:80/x y|z": "a_b.com", "http://u:p@é.fr?q": "é.fr", "nohost": None, "mailto:a@b": None, "http:///x": None}
    got = texts(spark, urls).select("t", js.url_host(F.col("t")).alias("h")).collect()
    assert {r.t: r.h for r in got} == urls


def test_day_filter_reaches_the_scan(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/user_interactions.parquet").where(on_utc_days(F.col("timestamp"), "2026-11-21"))
    assert events.count() > 0
    plan = events._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(timestamp" in pushed and "LessThan(timestamp" in pushed
