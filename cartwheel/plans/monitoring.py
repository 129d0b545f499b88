"""Monitoring and data-quality jobs over counters, request logs and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import on_utc_days
from cartwheel.operators import monitoring as mon
from cartwheel.operators import requests as req
from cartwheel.plans.evaluation import MODEL_QUALITY_TREND_SQL, model_quality_trend
from cartwheel.plans.ingest import DECODED_MESSAGES_SQL
from cartwheel.sources.messages import parse_messages
from cartwheel.sources.tables import read_table, scan_interactions

COUNTER = "http_requests_total"
API_JOB = "recommendation-api"
# Alert limits: server errors per second, p95 latency in ms, daily ROC area.
ERROR_RATE_LIMIT = 0.5
LATENCY_P95_LIMIT_MS = 1000.0
AUC_LOW_LIMIT = 0.65
# Periods compared by the drift report: (base start, base end, current start, current end), end exclusive.
SCORE_DRIFT_PERIODS = ("2026-11-01", "2026-11-08", "2026-11-23", "2026-11-30")
LATENCY_DRIFT_PERIODS = ("2026-11-24", "2026-11-25", "2026-11-30", "2026-12-01")


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second of each API counter series per one-minute window."""
    samples = mon.filter_series(read_table(spark, data_dir, "metric_samples"), COUNTER, API_JOB)
    return mon.counter_rate(samples, 60)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server errors (5xx) per second of the API per one-minute window."""
    samples = mon.filter_series(read_table(spark, data_dir, "metric_samples"), COUNTER, API_JOB, "5..")
    return mon.counter_rate(samples, 60)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 latency per service, path and hour."""
    return mon.latency_percentiles(read_table(spark, data_dir, "api_requests"), exact=True)


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per service, path and hour."""
    return mon.latency_percentiles(read_table(spark, data_dir, "api_requests"), exact=False)


def recommend_latency_by_user_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of valid recommend requests, for users with and without history in the lake."""
    requests = read_table(spark, data_dir, "api_requests")
    valid, _ = req.validate_recommend_requests(requests)
    return mon.latency_by_history(valid, requests, scan_interactions(spark, data_dir))


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and hour: messages, those that could not be decoded, and how late events came."""
    return mon.ingest_health(parse_messages(read_table(spark, data_dir, "interaction_messages")))


PROFILED_COLUMNS = ["user_id", "product_id", "score", "label"]


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric column of the served-prediction log."""
    return mon.profile_columns(read_table(spark, data_dir, "prediction_log"), PROFILED_COLUMNS)


def profile_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of the served-prediction log by request id, then serving time."""
    return read_table(spark, data_dir, "prediction_log").orderBy("request_id", "served_at").limit(rows)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse rules in the lake, catalog and user list."""
    return mon.data_quality_report(read_table(spark, data_dir, "user_interactions"),
                                   read_table(spark, data_dir, "products"),
                                   read_table(spark, data_dir, "users"))


def _period(ts: F.Column, start: str, end: str) -> F.Column:
    return on_utc_days(ts, start, end)


def _drift_rows(df: DataFrame, ts: str, value: str, periods: tuple, table: str) -> DataFrame:
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value)).dropDuplicates(["request_id"])
    period = (F.when(_period(F.col(ts), periods[0], periods[1]), F.lit("base"))
              .when(_period(F.col(ts), periods[2], periods[3]), F.lit("current")))
    return rows.select(F.lit(table).alias("table_name"), F.lit(value).alias("column_name"),
                       period.alias("period"), F.col(value).cast("double").alias("value"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of served scores and of request latency."""
    rows = (_drift_rows(read_table(spark, data_dir, "prediction_log"), "served_at", "score",
                        SCORE_DRIFT_PERIODS, "prediction_log")
            .unionByName(_drift_rows(read_table(spark, data_dir, "api_requests"), "ts", "latency_ms",
                                     LATENCY_DRIFT_PERIODS, "api_requests")))
    keys = ["table_name", "column_name"]
    return mon.population_stability(rows.where(F.col("period") == "base"),
                                    rows.where(F.col("period") == "current"), keys, "value")


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window where the error rate, p95 latency or daily ROC area crosses its limit."""
    errors = error_rate(spark, data_dir).where(F.col("per_sec") > ERROR_RATE_LIMIT).select(
        F.lit("error_rate").alias("rule"), F.concat_ws("|", *mon.SERIES).alias("subject"),
        "window_start", F.col("per_sec").alias("value"), F.lit(ERROR_RATE_LIMIT).alias("limit"))
    latency = latency_percentiles(spark, data_dir).where(F.col("p95") > LATENCY_P95_LIMIT_MS).select(
        F.lit("latency_p95").alias("rule"), F.concat_ws("|", "service", "path").alias("subject"),
        "window_start", F.col("p95").alias("value"), F.lit(LATENCY_P95_LIMIT_MS).alias("limit"))
    quality = model_quality_trend(spark, data_dir).where(F.col("roc_auc") < AUC_LOW_LIMIT).select(
        F.lit("auc_low").alias("rule"), F.lit("all").alias("subject"),
        F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400).alias("window_start"),
        F.col("roc_auc").alias("value"), F.lit(AUC_LOW_LIMIT).alias("limit"))
    return errors.unionByName(latency).unionByName(quality)


# The same results stated in SQL, over tables registered under their names.

def _rate_sql(status_filter: str) -> str:
    return f"""
    WITH s AS (SELECT DISTINCT instance, method, path, status, ts, value FROM metric_samples
               WHERE metric = 'http_requests_total' AND job = 'recommendation-api' AND NOT isnan(value)
               {status_filter}),
    l AS (SELECT *, lag(value) OVER (PARTITION BY instance, method, path, status ORDER BY ts) AS prev FROM s)
    SELECT instance, method, path, status, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start,
           sum(CASE WHEN value < prev THEN value ELSE value - prev END) / 60 AS per_sec
    FROM l WHERE prev IS NOT NULL
    GROUP BY instance, method, path, status, to_timestamp(floor(epoch(ts) / 60) * 60)"""


REQUEST_RATE_SQL = _rate_sql("")
ERROR_RATE_SQL = _rate_sql("AND regexp_full_match(status, '5..')")

LATENCY_PERCENTILES_SQL = """
    WITH r AS (SELECT DISTINCT * FROM api_requests WHERE latency_ms IS NOT NULL)
    SELECT service, path, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, count(*) AS n,
           quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
           quantile_cont(latency_ms, 0.99) AS p99
    FROM r GROUP BY service, path, to_timestamp(floor(epoch(ts) / 3600) * 3600)"""

INGEST_HEALTH_SQL = f"""
    WITH a AS (SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS window_start, count(*) AS messages
               FROM interaction_messages GROUP BY ALL),
    d AS (SELECT topic, to_timestamp(floor(epoch(broker_ts) / 3600) * 3600) AS window_start,
                 (epoch_us(broker_ts) - epoch_us("timestamp")) / 1000000 AS delay
          FROM ({DECODED_MESSAGES_SQL})),
    q AS (SELECT topic, window_start, count(*) AS decoded, quantile_cont(delay, 0.5) AS p50_delay_sec,
                 quantile_cont(delay, 0.95) AS p95_delay_sec
          FROM d GROUP BY topic, window_start)
    SELECT topic, window_start, messages, messages - coalesce(decoded, 0) AS rejected, p50_delay_sec, p95_delay_sec
    FROM a LEFT JOIN q USING (topic, window_start)"""

PROFILE_TABLE_SQL = """
    WITH u AS (
      SELECT 'user_id' AS column_name, 'bigint' AS data_type, CAST(user_id AS DOUBLE) AS v FROM prediction_log
      UNION ALL SELECT 'product_id', 'bigint', CAST(product_id AS DOUBLE) FROM prediction_log
      UNION ALL SELECT 'score', 'double', score FROM prediction_log
      UNION ALL SELECT 'label', 'int', CAST(label AS DOUBLE) FROM prediction_log)
    SELECT column_name, data_type, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
           max(v) AS max
    FROM u WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY column_name, data_type"""

DATA_QUALITY_REPORT_SQL = """
    SELECT 'user_interactions' AS table_name, 'null_user_id' AS check_name,
           count(*) FILTER (WHERE user_id IS NULL) AS violations FROM user_interactions
    UNION ALL SELECT 'user_interactions', 'null_product_id', count(*) FILTER (WHERE product_id IS NULL)
      FROM user_interactions
    UNION ALL SELECT 'user_interactions', 'null_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL)
      FROM user_interactions
    UNION ALL SELECT 'user_interactions', 'unknown_product', count(*) FROM user_interactions i
      WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM products
                                                              WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'user_interactions', 'unknown_user', count(*) FROM user_interactions i
      WHERE i.user_id IS NOT NULL AND i.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'user_interactions', 'bad_metadata',
      count(*) FILTER (WHERE metadata IS NOT NULL AND NOT json_valid(metadata)) FROM user_interactions
    UNION ALL SELECT 'user_interactions', 'duplicate_rows',
      (SELECT count(*) FROM user_interactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_interactions))
    UNION ALL SELECT 'user_interactions', 'long_event_type', count(*) FILTER (WHERE length(event_type) > 255)
      FROM user_interactions
    UNION ALL SELECT 'products', 'null_key', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'products', 'duplicate_key', count(product_id) - count(DISTINCT product_id) FROM products
    UNION ALL SELECT 'products', 'bad_attributes',
      count(*) FILTER (WHERE attributes IS NOT NULL AND NOT json_valid(attributes)) FROM products
    UNION ALL SELECT 'products', 'long_name', count(*) FILTER (WHERE length(product_name) > 255) FROM products
    UNION ALL SELECT 'users', 'duplicate_key', count(user_id) - count(DISTINCT user_id) FROM users
    UNION ALL SELECT 'users', 'bad_demographics',
      count(*) FILTER (WHERE demographics IS NOT NULL AND NOT json_valid(demographics)) FROM users
    UNION ALL SELECT 'users', 'long_email', count(*) FILTER (WHERE length(email) > 255) FROM users"""


def _psi_sql(table: str, ts: str, value: str, periods: tuple) -> str:
    b0, b1, c0, c1 = periods
    return f"""
    SELECT '{table}' AS table_name, '{value}' AS column_name, sum((p - q) * ln(p / q)) AS psi FROM (
      WITH r AS (SELECT DISTINCT * FROM {table} WHERE {value} IS NOT NULL AND NOT isnan({value})),
      base AS (SELECT {value} AS v FROM r
               WHERE CAST(timezone('UTC', {ts}) AS DATE) >= DATE '{b0}'
                 AND CAST(timezone('UTC', {ts}) AS DATE) < DATE '{b1}'),
      cur AS (SELECT {value} AS v FROM r
              WHERE CAST(timezone('UTC', {ts}) AS DATE) >= DATE '{c0}'
                AND CAST(timezone('UTC', {ts}) AS DATE) < DATE '{c1}'),
      cum AS (SELECT v, count(*) OVER (ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                     count(*) OVER () AS n FROM base),
      edges AS (SELECT k, (SELECT min(v) FROM cum WHERE le * 10 >= k * n) AS e FROM range(1, 10) t(k)),
      bins AS (SELECT range AS bin FROM range(0, 10)),
      bc AS (SELECT (SELECT count(*) FROM edges WHERE e < base.v) AS bin FROM base),
      cc AS (SELECT (SELECT count(*) FROM edges WHERE e < cur.v) AS bin FROM cur),
      shares AS (
        SELECT bins.bin,
               coalesce(nullif((SELECT count(*) FROM cc WHERE cc.bin = bins.bin) * 1.0
                               / (SELECT count(*) FROM cur), 0), 0.0001) AS p,
               coalesce(nullif((SELECT count(*) FROM bc WHERE bc.bin = bins.bin) * 1.0
                               / (SELECT count(*) FROM base), 0), 0.0001) AS q
        FROM bins)
      SELECT p, q FROM shares)"""


FEATURE_DRIFT_SQL = (_psi_sql("prediction_log", "served_at", "score", SCORE_DRIFT_PERIODS)
                     + "\n    UNION ALL\n"
                     + _psi_sql("api_requests", "ts", "latency_ms", LATENCY_DRIFT_PERIODS))

THRESHOLD_ALERTS_SQL = f"""
    SELECT 'error_rate' AS rule, concat_ws('|', instance, method, path, status) AS subject, window_start,
           per_sec AS value, CAST(0.5 AS DOUBLE) AS "limit"
    FROM ({ERROR_RATE_SQL}) WHERE per_sec > 0.5
    UNION ALL
    SELECT 'latency_p95', concat_ws('|', service, path), window_start, p95, CAST(1000 AS DOUBLE)
    FROM ({LATENCY_PERCENTILES_SQL}) WHERE p95 > 1000
    UNION ALL
    SELECT 'auc_low', 'all', CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC', roc_auc, CAST(0.65 AS DOUBLE)
    FROM ({MODEL_QUALITY_TREND_SQL}) WHERE roc_auc < 0.65"""

PROFILE_PREVIEW_SQL = """
    SELECT * FROM prediction_log ORDER BY request_id, served_at LIMIT 5"""
