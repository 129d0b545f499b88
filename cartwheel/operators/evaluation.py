"""Binary classifier metrics over a scored table ``(label, score)``.

Every metric is computed per group (model version, day, ...) as grouped
aggregates. Curves use :func:`running_totals` over distinct scores, so no
group is ever sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.cumulative import running_totals
from cartwheel.operators.joins import join_lookup
from cartwheel.sources.lake import stored

# Clipping bound of predicted probabilities in the cross-entropy.
LOG_LOSS_EPS = 1e-7


def scored_set(predictions: DataFrame) -> DataFrame:
    """Labelled rows with a usable score; a repeated request id counts once."""
    return (predictions.where(F.col("label").isin(0, 1) & F.col("score").isNotNull() & ~F.isnan("score"))
            .dropDuplicates(["request_id"]))


def _score_counts(scored: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    return scored.groupBy(*keys, score).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))


def _class_runs(scored: DataFrame, keys: list[str], score: str) -> DataFrame:
    """:func:`_score_counts`, but with neighbouring scores of a single class counted as one score.

    The order inside such a run says nothing about which class scores higher. Scores
    are cut into narrow ranges, and only ranges that hold both classes keep each
    distinct score, so with few positives most rows never leave their task.
    """
    spot = F.floor(F.signum(score) * F.log1p(F.abs(score) * 1e9) * 500)
    placed = scored.select(*keys, "label", F.col(score).cast("double").alias(score), spot.alias("_range"))
    ranges = stored(placed.groupBy(*keys, "_range").agg(
        F.min(score).alias(score), F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg")), "scores")
    is_mixed = (F.col("pos") > 0) & (F.col("neg") > 0)
    mixed = ranges.where(is_mixed).select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, "_range"]])
    inside = placed.join(mixed, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_range"]], "left_semi")
    return ranges.where(~is_mixed).drop("_range").unionByName(_score_counts(inside, keys, score))


def roc_auc(scored: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    """Exact ROC area per group: P(positive scores higher), ties count one half.

    Columns: keys, n, positives, roc_auc (NULL with a single class).
    """
    counts = running_totals(stored(_class_runs(scored, keys, score), "scores"), keys, score, ["pos"], descending=True)
    return counts.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        F.sum(F.col("neg") * (F.col("pos_before") + 0.5 * F.col("pos"))).alias("_wins"),
        F.sum("neg").alias("_negatives"),
    ).select(*keys, "n", "positives",
             F.try_divide(F.col("_wins"), F.col("positives") * F.col("_negatives")).alias("roc_auc"))


def _pr_points(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Precision and recall at each distinct score, with the previous point."""
    counts = running_totals(_score_counts(scored, keys), keys, "score", ["pos", "neg"], descending=True)
    totals = scored.groupBy(*keys).agg(F.count_if(F.col("label") == 1).alias("positives"))
    pts = counts.join(totals, keys).where(F.col("positives") > 0)
    tp, fp = F.col("pos_through"), F.col("neg_through")
    tp0, fp0 = F.col("pos_before"), F.col("neg_before")
    return pts.select(
        *keys, F.col("score").alias("threshold"),
        (tp / (tp + fp)).alias("precision"),
        (tp / F.col("positives")).alias("recall"),
        F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(F.lit(1.0)).alias("prev_precision"),
        (tp0 / F.col("positives")).alias("prev_recall"),
    ).where(F.col("prev_recall") < 1.0)


def pr_curve(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Points from the highest threshold down to the first with recall 1, plus (recall 0, precision 1)."""
    pts = _pr_points(scored, keys).select(*keys, "threshold", "precision", "recall")
    start = (pts.select(*keys).distinct()
             .select(*keys, F.lit(None).cast("double").alias("threshold"),
                     F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")))
    return pts.unionByName(start)


def pr_auc(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Trapezoid area under the precision-recall curve that starts at precision 1."""
    pts = _pr_points(scored, keys)
    area = pts.groupBy(*keys).agg(F.sum(
        (F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2
    ).alias("pr_auc"))
    groups = scored.select(*keys).distinct()
    return groups.join(area, keys, "left")


def log_loss(scored: DataFrame, keys: list[str]) -> DataFrame:
    p = F.least(F.greatest(F.col("score"), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col("label")
    return scored.groupBy(*keys).agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))


def binary_accuracy(scored: DataFrame, keys: list[str], threshold: float = 0.5) -> DataFrame:
    predicted = (F.col("score") > threshold).cast("int")
    return scored.groupBy(*keys).agg(F.avg((predicted == F.col("label")).cast("double")).alias("accuracy"))


def bucketed_auc(scored: DataFrame, keys: list[str], thresholds: int = 200) -> DataFrame:
    """ROC area after replacing each score by its bucket among evenly spaced thresholds."""
    bucketed = scored.withColumn(
        "bucket", F.greatest(F.lit(1), F.ceil(F.col("score") * (thresholds - 1))).cast("double"))
    return roc_auc(bucketed, keys, "bucket").select(*keys, F.col("roc_auc").alias("bucketed_auc"))


def threshold_metrics(scored: DataFrame, keys: list[str], threshold: float = 0.5) -> DataFrame:
    pred = F.col("score") > threshold
    pos = F.col("label") == 1
    counts = scored.groupBy(*keys).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return (counts.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall"))))


def quality_trend(scored: DataFrame, period: str) -> DataFrame:
    """ROC area, precision and recall per period with the change of ROC area.

    The trend window runs over the periods of the report, one row each, so it
    stays small however many rows feed it.
    """
    auc = roc_auc(scored, [period])
    tm = threshold_metrics(scored, [period]).select(period, "precision", "recall")
    by_period = Window.orderBy(period)
    return (auc.join(tm, period)
            .withColumn("auc_change", F.col("roc_auc") - F.lag("roc_auc").over(by_period))
            .select(period, "n", "roc_auc", "precision", "recall", "auc_change"))


def score_histogram(scores: DataFrame, keys: list[str], bins: int = 20) -> DataFrame:
    """Counts of scores in ``bins`` equal bins of [0, 1]; 1.0 falls in the last bin."""
    b = F.least(F.lit(bins - 1), F.floor(F.col("score") * bins)).cast("int")
    return (scores.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
            .select(*keys, "bin", (F.col("bin") / bins).alias("lower"),
                    ((F.col("bin") + 1) / bins).alias("upper"), "n"))


def fill_outcomes(scores: DataFrame, purchases: DataFrame, as_of: Column, horizon_days: int = 7) -> DataFrame:
    """Fill in NULL labels: 1 if the user bought the product within the horizon after ``served_at``.

    Without such a purchase the label becomes 0 once the horizon has passed, and
    stays NULL until then. ``scores`` holds one row per ``request_id``.

    Time is cut into buckets as long as the horizon, so a horizon reaches into its
    own bucket and the next. A purchase matters there only as the latest of the one
    or the earliest of the other. Each request therefore meets one row at most,
    however often its user bought the product.
    """
    length = horizon_days * 86_400_000_000
    bucket = lambda ts: F.floor(F.unix_micros(ts) / F.lit(length))
    pair = ["user_id", "product_id"]
    bought = (purchases.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy(*pair, bucket(F.col("timestamp")).alias("bucket"))
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    never = F.lit(None).cast("timestamp")
    reach = F.explode(F.array(F.struct("bucket", "last", never.alias("next")),
                              F.struct((F.col("bucket") - 1).alias("bucket"), never.alias("last"), F.col("first").alias("next"))))
    around = bought.select(*pair, reach.alias("_b")).groupBy(*pair, F.col("_b.bucket").alias("bucket")).agg(
        F.max("_b.last").alias("_last"), F.min("_b.next").alias("_next"))

    unknown = stored(scores.where(F.col("label").isNull()).withColumn("bucket", bucket(F.col("served_at"))), "outcomes")
    end = F.timestamp_micros(F.unix_micros("served_at") + length)
    met = F.coalesce((F.col("_last") >= F.col("served_at")) | (F.col("_next") < end), F.lit(False))
    filled = join_lookup(unknown, around, [*pair, "bucket"], ["request_id"]).withColumn(
        "label", F.when(met, 1).when(end <= as_of, 0).cast("int"))
    return scores.where(F.col("label").isNotNull()).unionByName(filled.select(*scores.columns))
