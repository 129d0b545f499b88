"""Serving jobs over the request log, the prediction log and the cache snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import on_utc_days, utc_timestamp
from cartwheel.operators import embeddings as emb
from cartwheel.operators import model as fm
from cartwheel.operators import requests as req
from cartwheel.operators import serving as srv
from cartwheel.sources.tables import read_table

# The as-of time of the cache snapshot and the day whose served rows are ranked.
AS_OF = "2026-12-01 00:00:00"
SERVING_DAY = "2026-11-30"


def validate_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logged recommend requests with their user id and context map."""
    valid, _ = req.validate_recommend_requests(read_table(spark, data_dir, "api_requests"))
    return valid


def recommend_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = req.validate_recommend_requests(read_table(spark, data_dir, "api_requests"))
    return rejects


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logged score requests with their ids and eight model inputs."""
    valid, _ = req.validate_score_requests(read_table(spark, data_dir, "api_requests"))
    return valid.drop("ts")


def score_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = req.validate_score_requests(read_table(spark, data_dir, "api_requests"))
    return rejects


def drop_failed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions whose scoring succeeded."""
    ok, _ = srv.drop_failed_scores(read_table(spark, data_dir, "prediction_log"))
    return ok


def failed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions whose scoring failed (NULL or NaN score)."""
    _, failed = srv.drop_failed_scores(read_table(spark, data_dir, "prediction_log"))
    return failed


def _served_on(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    log = read_table(spark, data_dir, "prediction_log")
    return (log.where(on_utc_days(F.col("served_at"), day))
            .dropDuplicates(["request_id"]))


def ranked_scores(served: DataFrame) -> DataFrame:
    """Latest row per pair, failures dropped, ranked per user by score then candidate order."""
    latest = srv.latest_per_pair(served, ["user_id", "product_id"], ["served_at", "request_id"])
    ok, _ = srv.drop_failed_scores(latest)
    return srv.rank_by_score(ok, "user_id", "score", ["served_at", "request_id"])


def rank_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's served products ranked by score, ties in candidate order, no cut-off."""
    ranked = ranked_scores(_served_on(spark, data_dir, SERVING_DAY))
    return ranked.select("user_id", "product_id", "score", "rank")


def nest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked list per served user; empty when every candidate failed."""
    served = _served_on(spark, data_dir, SERVING_DAY)
    users = served.select("user_id").distinct()
    return srv.nest_ranked(users, ranked_scores(served))


def export_cache_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache keys and JSON values for the day's pair scores and per-user lists."""
    served = _served_on(spark, data_dir, SERVING_DAY)
    ok, _ = srv.drop_failed_scores(served)
    latest = srv.latest_per_pair(ok, ["user_id", "product_id"], ["served_at", "request_id"])
    return srv.cache_payloads(latest.select("user_id", "product_id", "score"))


def reuse_fresh_recommendations(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per requesting user, the cached list if younger than its lifetime."""
    valid, _ = req.validate_recommend_requests(read_table(spark, data_dir, "api_requests"))
    users = valid.select("user_id").distinct()
    return srv.reuse_fresh_lists(users, read_table(spark, data_dir, "cache_entries"), utc_timestamp(as_of))


def latest_score_requests(valid: DataFrame) -> DataFrame:
    """One request per pair: the latest, ties by larger request id."""
    return srv.latest_per_pair(valid, ["user_id", "product_id"], ["ts", "request_id"])


def reuse_fresh_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                       model: fm.FMNetwork | emb.StoredNetwork | None = None) -> DataFrame:
    """The inference job: fresh cached scores are reused, the rest are computed."""
    network = model or fm.FMNetwork.standin()
    valid, _ = req.validate_score_requests(read_table(spark, data_dir, "api_requests"))
    requests = latest_score_requests(valid).withColumn("features", fm.features_array())

    def score(misses: DataFrame) -> DataFrame:
        return emb.score_examples(misses.select("user_id", "product_id", "features"), network)

    return srv.reuse_fresh_pair_scores(requests, read_table(spark, data_dir, "cache_entries"),
                                       utc_timestamp(as_of), score)


# The same results stated in SQL, over tables registered under their names.

_SERVED = f"""
    SELECT DISTINCT * FROM prediction_log
    WHERE CAST(timezone('UTC', served_at) AS DATE) = DATE '{SERVING_DAY}'"""

_RANKED = f"""
    WITH d AS ({_SERVED}),
    l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY user_id, product_id
                                                     ORDER BY served_at DESC, request_id DESC) = 1)
    SELECT user_id, product_id, score,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, served_at, request_id) AS INTEGER)
             AS rank
    FROM l WHERE score IS NOT NULL AND NOT isnan(score)"""

RANK_RECOMMENDATIONS_SQL = _RANKED

NEST_RECOMMENDATIONS_SQL = f"""
    WITH r AS ({_RANKED}),
    lists AS (SELECT user_id, list({{'product_id': product_id, 'score': score}} ORDER BY rank) AS recs
              FROM r GROUP BY user_id)
    SELECT u.user_id, coalesce(lists.recs, []) AS recommendations
    FROM (SELECT DISTINCT user_id FROM ({_SERVED})) u LEFT JOIN lists USING (user_id)"""

DROP_FAILED_SCORES_SQL = """
    SELECT * FROM prediction_log WHERE score IS NOT NULL AND NOT isnan(score)"""

FAILED_SCORES_SQL = """
    SELECT * FROM prediction_log WHERE score IS NULL OR isnan(score)"""
