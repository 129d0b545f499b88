"""Model evaluation jobs over the served-prediction log.

The scored set is every logged prediction with a known outcome (label 0 or 1)
and a usable score, each request once. Metrics are reported per model version,
or per UTC day for the trend report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import utc_date, utc_timestamp
from cartwheel.operators import evaluation as ev
from cartwheel.operators.features import PURCHASE
from cartwheel.plans.features import AS_OF
from cartwheel.plans.ingest import DECODED_MESSAGES_SQL
from cartwheel.session import run_folder
from cartwheel.sources import messages as msg
from cartwheel.sources.lake import overwrite_table, read_back
from cartwheel.sources.tables import read_table, scan_interactions

VERSION = ["model_version"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scored_set(read_table(spark, data_dir, "prediction_log"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, data_dir), VERSION)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(_scored(spark, data_dir), VERSION)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_auc(_scored(spark, data_dir), VERSION)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.log_loss(_scored(spark, data_dir), VERSION)


def binary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_accuracy(_scored(spark, data_dir), VERSION)


def bucketed_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.bucketed_auc(_scored(spark, data_dir), VERSION)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_metrics(_scored(spark, data_dir), VERSION)


def evaluation_report(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, positives, ROC area and PR area per group."""
    return ev.roc_auc(scored, keys).join(ev.pr_auc(scored, keys), keys, "left")


def evaluate_model(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """The evaluation report of every served model version, written once per run."""
    report = evaluation_report(_scored(spark, data_dir), VERSION)
    path = report_path or f"{run_folder(spark, 'evaluation')}/report"
    overwrite_table(report.coalesce(1), path)
    return read_back(spark, path, schema=report.schema)


def model_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ROC area, precision and recall, with the day-over-day change of ROC area."""
    scored = _scored(spark, data_dir).withColumn("day", utc_date(F.col("served_at")))
    return ev.quality_trend(scored, "day")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of served scores per model version, labelled or not."""
    log = read_table(spark, data_dir, "prediction_log")
    scores = (log.where(F.col("score").isNotNull() & ~F.isnan("score"))
              .dropDuplicates(["request_id"]))
    return ev.score_histogram(scores, VERSION, 20)


def label_served_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF, horizon_days: int = 7) -> DataFrame:
    """The served-prediction log with outcomes that are still unknown taken from later purchases in lake and topics."""
    events, _ = msg.decode_messages(read_table(spark, data_dir, "interaction_messages"))
    interactions = msg.lake_rows(events).unionByName(scan_interactions(spark, data_dir).select(*msg.LAKE_COLUMNS))
    log = read_table(spark, data_dir, "prediction_log").dropDuplicates(["request_id"])
    return ev.fill_outcomes(log, interactions.where(F.col("event_type") == PURCHASE), utc_timestamp(as_of), horizon_days)


# The same results stated in SQL by definition (pairwise for ROC areas).

_SCORED = """
    SELECT DISTINCT * FROM prediction_log
    WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)"""


def _pairwise_auc(score: str, group: str) -> str:
    return f"""
    SELECT p.{group} AS g,
           avg(CASE WHEN p.{score} > q.{score} THEN 1.0 WHEN p.{score} = q.{score} THEN 0.5 ELSE 0.0 END) AS auc
    FROM s p JOIN s q ON p.{group} = q.{group} AND p.label = 1 AND q.label = 0
    GROUP BY p.{group}"""


ROC_AUC_SQL = f"""
    WITH s AS ({_SCORED}), pairs AS ({_pairwise_auc('score', 'model_version')})
    SELECT t.model_version, t.n, t.positives, pairs.auc AS roc_auc
    FROM (SELECT model_version, count(*) AS n, CAST(sum(label) AS BIGINT) AS positives
          FROM s GROUP BY model_version) t
    LEFT JOIN pairs ON pairs.g = t.model_version"""

_PR_POINTS = f"""
    s AS ({_SCORED}),
    c AS (SELECT model_version, score, sum(label) AS pos, count(*) - sum(label) AS neg
          FROM s GROUP BY model_version, score),
    w AS (SELECT model_version, score,
                 CAST(sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS DOUBLE) AS tp,
                 CAST(sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS DOUBLE) AS fp,
                 CAST(sum(pos) OVER (PARTITION BY model_version) AS DOUBLE) AS npos
          FROM c),
    pts0 AS (SELECT model_version, score AS threshold, tp / (tp + fp) AS precision, tp / npos AS recall
             FROM w WHERE npos > 0),
    pts AS (SELECT *,
                   lag(recall, 1, 0.0) OVER (PARTITION BY model_version ORDER BY threshold DESC) AS prev_recall,
                   lag(precision, 1, 1.0) OVER (PARTITION BY model_version ORDER BY threshold DESC)
                     AS prev_precision
            FROM pts0)"""

PR_CURVE_SQL = f"""
    WITH {_PR_POINTS}
    SELECT model_version, threshold, precision, recall FROM pts WHERE prev_recall < 1
    UNION ALL
    SELECT DISTINCT model_version, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM pts"""

PR_AUC_SQL = f"""
    WITH {_PR_POINTS},
    area AS (SELECT model_version, sum((recall - prev_recall) * (precision + prev_precision) / 2) AS pr_auc
             FROM pts WHERE prev_recall < 1 GROUP BY model_version)
    SELECT v.model_version, area.pr_auc
    FROM (SELECT DISTINCT model_version FROM s) v LEFT JOIN area USING (model_version)"""

LOG_LOSS_SQL = f"""
    WITH s AS ({_SCORED}),
    c AS (SELECT model_version, label, greatest(least(score, 1 - 1e-7), 1e-7) AS p FROM s)
    SELECT model_version, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss
    FROM c GROUP BY model_version"""

BINARY_ACCURACY_SQL = f"""
    WITH s AS ({_SCORED})
    SELECT model_version, avg(CASE WHEN (score > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
    FROM s GROUP BY model_version"""

BUCKETED_AUC_SQL = f"""
    WITH s AS (SELECT model_version, label, CAST(greatest(1, ceil(199 * score)) AS DOUBLE) AS b FROM ({_SCORED})),
    pairs AS ({_pairwise_auc('b', 'model_version')})
    SELECT v.model_version, pairs.auc AS bucketed_auc
    FROM (SELECT DISTINCT model_version FROM s) v LEFT JOIN pairs ON pairs.g = v.model_version"""

_CONFUSION = """
    SELECT {group},
           count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
           count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
           count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
           count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn
    FROM s GROUP BY {group}"""

THRESHOLD_METRICS_SQL = f"""
    WITH s AS ({_SCORED}), c AS ({_CONFUSION.format(group='model_version')}),
    r AS (SELECT *, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
                    CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall FROM c)
    SELECT model_version, tp, fp, fn, tn, precision, recall,
           2 * precision * recall / nullif(precision + recall, 0) AS f1
    FROM r"""

EVALUATE_MODEL_SQL = f"""
    WITH roc AS ({ROC_AUC_SQL}), pr AS ({PR_AUC_SQL})
    SELECT roc.model_version, roc.n, roc.positives, roc.roc_auc, pr.pr_auc
    FROM roc LEFT JOIN pr USING (model_version)"""

MODEL_QUALITY_TREND_SQL = f"""
    WITH s AS (SELECT *, CAST(timezone('UTC', served_at) AS DATE) AS day FROM ({_SCORED})),
    pairs AS ({_pairwise_auc('score', 'day')}),
    c AS ({_CONFUSION.format(group='day')}),
    d AS (SELECT c.day, c.tp + c.fp + c.fn + c.tn AS n, pairs.auc AS roc_auc,
                 CAST(c.tp AS DOUBLE) / nullif(c.tp + c.fp, 0) AS precision,
                 CAST(c.tp AS DOUBLE) / nullif(c.tp + c.fn, 0) AS recall
          FROM c LEFT JOIN pairs ON pairs.g = c.day)
    SELECT day, n, roc_auc, precision, recall, roc_auc - lag(roc_auc) OVER (ORDER BY day) AS auc_change
    FROM d"""

SCORE_DISTRIBUTION_SQL = """
    WITH s AS (SELECT DISTINCT * FROM prediction_log WHERE score IS NOT NULL AND NOT isnan(score)),
    b AS (SELECT model_version, CAST(least(19, floor(20 * score)) AS INTEGER) AS bin FROM s)
    SELECT model_version, bin, bin / 20.0 AS lower, (bin + 1) / 20.0 AS upper, count(*) AS n
    FROM b GROUP BY model_version, bin"""

LABEL_SERVED_SCORES_SQL = f"""
    WITH bought AS (
        SELECT user_id, product_id, "timestamp" AS t FROM user_interactions WHERE event_type = 'purchase'
        UNION ALL SELECT user_id, product_id, "timestamp" FROM ({DECODED_MESSAGES_SQL}) WHERE event_type = 'purchase')
    SELECT request_id, user_id, product_id, model_version, score, served_at,
           CASE WHEN label IS NOT NULL THEN label
                WHEN EXISTS (SELECT 1 FROM bought b WHERE b.user_id = s.user_id AND b.product_id = s.product_id
                             AND b.t >= s.served_at AND b.t < s.served_at + INTERVAL 7 DAY) THEN 1
                WHEN s.served_at + INTERVAL 7 DAY <= TIMESTAMPTZ '{AS_OF}+00' THEN 0 END AS label
    FROM (SELECT DISTINCT * FROM prediction_log) s"""
