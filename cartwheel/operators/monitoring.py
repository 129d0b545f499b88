"""Service monitoring and data quality as table queries.

Counter rates follow the dashboard's semantics without extrapolation: the
increase between consecutive samples of a series (a drop means the counter
restarted, so the later value itself is the increase) belongs to the window of
the later sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import json as js
from cartwheel.operators.cumulative import exact_percentiles, running_totals
from cartwheel.operators.joins import join_lookup
from cartwheel.sources.lake import stored

SERIES = ["instance", "method", "path", "status"]
# Latency percentiles of the dashboards: median, 95th and 99th.
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DELAY_QUANTILES = {"p50_delay_sec": 0.5, "p95_delay_sec": 0.95}


def filter_series(samples: DataFrame, metric: str, job: str, status_pattern: str | None = None) -> DataFrame:
    """Samples of one counter and job; optionally statuses matching a whole-string pattern."""
    out = samples.where((F.col("metric") == metric) & (F.col("job") == job))
    if status_pattern is not None:
        out = out.where(F.col("status").rlike(f"\\A(?:{status_pattern})\\z"))
    return out


def counter_increases(samples: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Increase of each sample over the previous sample of its series.

    Identical repeated samples count once and NaN samples are skipped. The
    first sample of a series has no increase. A series is handled hour by
    hour, and each hour takes over the last sample of the one before.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("_hour")
    clean = samples.where(~F.isnan("value")).dropDuplicates([*series, "ts", "value"]).select("*", hour)
    lasts = clean.groupBy(*series, "_hour").agg(F.max_by("value", F.struct("ts", "value")).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*series).orderBy("_hour")).alias("_carried")
    carried = lasts.select(*[F.col(c).alias(f"_k_{c}") for c in [*series, "_hour"]], before)
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in [*series, "_hour"]]
    prev = F.lag("value").over(Window.partitionBy(*series, "_hour").orderBy("ts", "value"))
    return (clean.withColumn("_prev", prev).join(carried, same, "left")
            .withColumn("_prev", F.coalesce("_prev", "_carried")).where(F.col("_prev").isNotNull())
            .withColumn("increase", F.when(F.col("value") < F.col("_prev"), F.col("value"))
                        .otherwise(F.col("value") - F.col("_prev")))
            .select(*samples.columns, "increase"))


def counter_rate(samples: DataFrame, window_seconds: int = 60, series: list[str] = SERIES) -> DataFrame:
    """Per-second rate per series and aligned window: sum of increases / window length."""
    inc = counter_increases(samples, series)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / window_seconds) * window_seconds)
    return (inc.groupBy(*series, start.alias("window_start"))
            .agg((F.sum("increase") / window_seconds).alias("per_sec")))


def latency_percentiles(requests: DataFrame, exact: bool = True) -> DataFrame:
    """Median, p95 and p99 latency per service, path and UTC hour.

    The exact form interpolates at position q * (n - 1); the approximate form
    returns a logged latency whose rank is within 0.01% of n of ceil(q * n).
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    rows = (requests.where(F.col("latency_ms").isNotNull()).dropDuplicates(["request_id"])
            .select("service", "path", hour.alias("window_start"), "latency_ms"))
    keys = ["service", "path", "window_start"]
    if exact:
        return exact_percentiles(rows, keys, "latency_ms", LATENCY_QUANTILES)
    qs = list(LATENCY_QUANTILES.values())
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("latency_ms", qs, 10_000).alias("_q"))
            .select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)]))


def latency_by_history(valid: DataFrame, requests: DataFrame, interactions: DataFrame) -> DataFrame:
    """Latency percentiles of valid requests of users with and without any event.

    ``requests`` has the latency of each ``request_id``; repeated log rows count once.
    """
    timed = (requests.where(F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms"))
             .select("request_id", "latency_ms").dropDuplicates(["request_id"]))
    rows = stored(valid.select("request_id", "user_id").dropDuplicates(["request_id"]).join(timed, "request_id"),
                  "latency")
    known = interactions.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_known", F.lit(True))
    kinds = join_lookup(rows, known, ["user_id"], ["request_id"]).select(
        F.col("_known").isNotNull().alias("has_history"), "latency_ms")
    return exact_percentiles(kinds, ["has_history"], "latency_ms", LATENCY_QUANTILES)


def ingest_health(parsed: DataFrame) -> DataFrame:
    """Messages, rejects and delay percentiles per topic and UTC hour of arrival.

    ``parsed`` has every message, with a ``reason`` if it could not be decoded. A
    delay is negative for an event dated after its arrival, and unknown without a date.
    """
    keys = ["topic", "window_start"]
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("broker_ts") / 3600) * 3600)
    delay = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / 1_000_000
    rows = stored(parsed.select("topic", hour.alias("window_start"), F.col("reason").isNotNull().alias("_rejected"),
                                F.when(F.col("reason").isNull(), delay).alias("_delay")), "ingest-health")
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.count_if("_rejected").alias("rejected"))
    return (counts.join(exact_percentiles(rows, keys, "_delay", DELAY_QUANTILES), keys, "left")
            .select(*keys, "messages", "rejected", *DELAY_QUANTILES))


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column."""
    types = dict(df.dtypes)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_e")).select("_e.*").where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = exact_percentiles(long, ["column_name"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    names = df.sparkSession.createDataFrame(
        [(c, types[c]) for c in columns], "column_name string, data_type string")
    return (names.join(stats, "column_name", "left").join(quartiles.drop("n"), "column_name", "left")
            .select("column_name", "data_type", F.coalesce("count", F.lit(0)).alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def invalid_json(col: Column) -> Column:
    """True for non-NULL text that is not valid JSON."""
    return col.isNotNull() & js.parse(col).isNull()


def _unpivot(counts: DataFrame, table: str, checks: list[str]) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                 F.col(c).cast("bigint").alias("violations")) for c in checks
    ])).alias("_c")).select("_c.*")


def _duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, as one grouped count over two 64-bit hashes of every column.

    Tasks hold the hashes in place of long texts; two different rows pass for equal
    with a chance of about 2^-128. A hash skips NULLs, so it also takes where they are.
    """
    values = [value for c in df.columns for value in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_h{seed}") for seed in (1, 2)]
    return (df.groupBy(*hashes).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_rows")))


def _unknown_ids(events: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    # Count per id before the anti join: one row per id crosses the shuffle,
    # however hot the id is among the events.
    per_id = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    known = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return per_id.join(known, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(name))


def data_quality_report(interactions: DataFrame, products: DataFrame, users: DataFrame,
                        max_text: int = 255) -> DataFrame:
    """Violation counts of the warehouse rules, one row per table (under its own name) and check."""
    def too_long(c: str) -> Column:
        return F.coalesce(F.length(c) > max_text, F.lit(False))

    inter = interactions.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(invalid_json(F.col("metadata"))).alias("bad_metadata"),
        F.count_if(too_long("event_type")).alias("long_event_type"),
    )
    prod = products.agg(
        F.count_if(F.col("product_id").isNull()).alias("null_key"),
        (F.count_if(F.col("product_id").isNotNull()) - F.count_distinct("product_id")).alias("duplicate_key"),
        F.count_if(invalid_json(F.col("attributes"))).alias("bad_attributes"),
        F.count_if(too_long("product_name")).alias("long_name"),
    )
    usr = users.agg(
        (F.count_if(F.col("user_id").isNotNull()) - F.count_distinct("user_id")).alias("duplicate_key"),
        F.count_if(invalid_json(F.col("demographics"))).alias("bad_demographics"),
        F.count_if(too_long("email")).alias("long_email"),
    )
    parts = [
        _unpivot(inter, "user_interactions",
                 ["null_user_id", "null_product_id", "null_timestamp", "bad_metadata", "long_event_type"]),
        _unpivot(_unknown_ids(interactions, products, "product_id", "unknown_product"),
                 "user_interactions", ["unknown_product"]),
        _unpivot(_unknown_ids(interactions, users, "user_id", "unknown_user"),
                 "user_interactions", ["unknown_user"]),
        _unpivot(_duplicate_rows(interactions), "user_interactions", ["duplicate_rows"]),
        _unpivot(prod, "products", ["null_key", "duplicate_key", "bad_attributes", "long_name"]),
        _unpivot(usr, "users", ["duplicate_key", "bad_demographics", "long_email"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def decile_edges(base: DataFrame, keys: list[str], value: str, bins: int = 10) -> DataFrame:
    """Edges e_1..e_(bins-1): e_k is the smallest base value with at least k/bins of values <= it."""
    counts = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counts, keys, value, ["_c"])
    totals = ranked.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = ranked.join(totals, keys)
    return ranked.groupBy(*keys).agg(F.array(*[
        F.min(F.when(F.col("_c_through") * bins >= F.col("_n") * k, F.col(value))) for k in range(1, bins)
    ]).alias("edges"))


def population_stability(base: DataFrame, current: DataFrame, keys: list[str], value: str,
                         bins: int = 10, floor_share: float = 1e-4) -> DataFrame:
    """PSI between a base and a current sample with base-decile bins.

    Bin of x: the number of edges below x. Empty bins take ``floor_share``.
    The edges are at most ``bins - 1`` values per key, so joining them back is
    a small broadcast.
    """
    edges = decile_edges(base, keys, value, bins)

    def shares(df: DataFrame, name: str) -> DataFrame:
        binned = (df.join(F.broadcast(edges), keys)
                  .withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col(value)))))
        per_bin = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("_k"))
        total = Window.partitionBy(*keys)
        return per_bin.select(*keys, "bin", (F.col("_k") / F.sum("_k").over(total)).alias(name))

    grid = edges.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    joined = (grid.join(shares(current, "p"), [*keys, "bin"], "left")
              .join(shares(base, "q"), [*keys, "bin"], "left")
              .withColumn("p", F.coalesce(F.when(F.col("p") > 0, F.col("p")), F.lit(floor_share)))
              .withColumn("q", F.coalesce(F.when(F.col("q") > 0, F.col("q")), F.lit(floor_share))))
    return joined.groupBy(*keys).agg(F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi"))
