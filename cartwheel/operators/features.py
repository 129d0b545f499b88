"""Behaviour features of users and products from the interaction lake.

Grains:

* pair measures per ``(user_id, product_id)``: views, purchases, mean dwell;
* dwell per ``(user_id, product_id, session_id)``;
* category activity per ``(user_id, category)``;
* last activity per ``user_id``.

Event types compare exactly: ``'View'`` or ``' view'`` is not a view. Every
aggregate is a grouped aggregate, which Spark plans as a map-side partial
aggregate followed by a final one, so a hot product or crawler user is folded
down inside each task before anything is shuffled. Catalog lookups happen after
the interactions are aggregated to pairs, never on raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import json as js
from cartwheel.functions.time import elapsed_seconds
from cartwheel.sources.lake import stored

VIEW = "view"
PURCHASE = "purchase"
# Event types that mark the start and end of time spent on a product page.
DWELL_MARKERS = ("view_start", "view_end")

PAIR = ["user_id", "product_id"]


def filter_event_type(interactions: DataFrame, event_type: str) -> DataFrame:
    """Rows whose event type equals ``event_type`` exactly; NULL types drop out."""
    return interactions.where(F.col("event_type") == F.lit(event_type))


def filter_event_types(interactions: DataFrame, event_types) -> DataFrame:
    return interactions.where(F.col("event_type").isin(list(event_types)))


def project_product_categories(products: DataFrame) -> DataFrame:
    """``(product_id, category)`` of every catalog row; repeats are kept."""
    return products.select("product_id", "category")


def user_product_views(interactions: DataFrame) -> DataFrame:
    return (filter_event_type(interactions, VIEW)
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("view_count")))


def user_product_purchases(interactions: DataFrame) -> DataFrame:
    return (filter_event_type(interactions, PURCHASE)
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("purchase_count")))


def session_dwell(interactions: DataFrame) -> DataFrame:
    """First to last dwell marker per session; starts and ends are not paired."""
    return (
        filter_event_types(interactions, DWELL_MARKERS)
        .groupBy("user_id", "product_id", "session_id")
        .agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"))
        .withColumn("time_spent", elapsed_seconds(F.col("start_time"), F.col("end_time")))
    )


def user_product_avg_time(dwell: DataFrame) -> DataFrame:
    """Unweighted mean of session dwell per pair, zero-length sessions included."""
    return dwell.groupBy(*PAIR).agg(F.avg("time_spent").alias("avg_time_spent_sec"))


def enrich_with_category(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join to the catalog on product id; one row per matching catalog row.

    The catalog is the hashed side, so the events of a hot product stream
    past it and are never sorted in a task's memory; adaptive execution can
    split their partition.
    """
    return interactions.join(project_product_categories(products).hint("shuffle_hash"), "product_id", "inner").select(
        "user_id", "product_id", "event_type", "timestamp", "session_id", "metadata", "category")


def _category_counts(pair_counts: DataFrame, products: DataFrame, measure: str, out: str) -> DataFrame:
    # Pair counts are already aggregated, so this join sees one row per pair,
    # not one per event; a product listed k times contributes k times.
    return (pair_counts.join(project_product_categories(products), "product_id", "inner")
            .groupBy("user_id", "category").agg(F.sum(measure).alias(out)))


def user_category_views(interactions: DataFrame, products: DataFrame) -> DataFrame:
    return _category_counts(user_product_views(interactions), products,
                            "view_count", "category_view_count")


def user_category_purchases(interactions: DataFrame, products: DataFrame) -> DataFrame:
    return _category_counts(user_product_purchases(interactions), products,
                            "purchase_count", "category_purchase_count")


def user_last_interaction(interactions: DataFrame) -> DataFrame:
    """Latest timestamp per user over every event type."""
    return interactions.groupBy("user_id").agg(F.max("timestamp").alias("last_interaction_time"))


def user_recency(last_interaction: DataFrame, as_of: F.Column) -> DataFrame:
    """Seconds from the last interaction (cut to its whole second) to ``as_of``."""
    return last_interaction.withColumn(
        "recency_sec", F.unix_seconds(as_of) - F.unix_seconds(F.col("last_interaction_time")))


def pair_features(views: DataFrame, purchases: DataFrame, avg_time: DataFrame) -> DataFrame:
    """Full outer join of the three pair measures; absent measures stay NULL.

    Keys match only when both ids are non-NULL and equal, so a NULL-keyed row
    of each input stays a row of its own.
    """
    return (views.join(purchases, PAIR, "full").join(avg_time, PAIR, "full")
            .select(*PAIR, "view_count", "purchase_count", "avg_time_spent_sec"))


def pair_measures(interactions: DataFrame) -> DataFrame:
    """Views, purchases and mean dwell of every non-NULL pair in one pass.

    The fused form of :func:`pair_features` for non-NULL ids: one scan, one
    aggregate per session and one per pair instead of three aggregates and two
    full outer joins. A pair is kept when it has a view, a purchase or a dwell
    session; absent measures are 0, and a pair whose dwell sessions carry no
    timestamps has a NULL mean, as in :func:`user_product_avg_time`.
    """
    is_dwell = F.col("event_type").isin(list(DWELL_MARKERS))
    sessions = (
        interactions
        .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
               & F.col("event_type").isin([VIEW, PURCHASE, *DWELL_MARKERS]))
        .groupBy("user_id", "product_id", "session_id")
        .agg(
            F.count_if(F.col("event_type") == VIEW).alias("views"),
            F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
            F.count_if(is_dwell).alias("markers"),
            F.min(F.when(is_dwell, F.col("timestamp"))).alias("start_time"),
            F.max(F.when(is_dwell, F.col("timestamp"))).alias("end_time"),
        )
    )
    return (
        sessions.groupBy(*PAIR).agg(
            F.sum("views").alias("view_count"),
            F.sum("purchases").alias("purchase_count"),
            F.avg(F.when(F.col("markers") > 0,
                         elapsed_seconds(F.col("start_time"), F.col("end_time"))))
            .alias("avg_time_spent_sec"),
        )
    )


def product_category(products: DataFrame) -> DataFrame:
    """One category per product id: the smallest non-NULL one in code-point order."""
    return (products.groupBy("product_id").agg(F.min("category").alias("category"))
            .where(F.col("product_id").isNotNull()))


def user_product_features(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """One training-grain row per seen non-NULL pair, gaps filled with zeros.

    The category counts are the user's counts for the product's own category,
    so every row stays at the pair grain (no per-user cross product).
    """
    pairs = stored(pair_measures(interactions), "pair_measures")
    return attach_pair_context(pairs, interactions, products, pairs).select(
        *PAIR, "category", "view_count", "purchase_count", "avg_time_spent_sec",
        "category_view_count", "category_purchase_count", "last_interaction_time")


def attach_pair_context(rows: DataFrame, interactions: DataFrame, products: DataFrame,
                        pairs: DataFrame | None = None) -> DataFrame:
    """Add category, pair measures, category counts and last activity to ``rows``.

    ``rows`` holds ``(user_id, product_id, ...)``; ``pairs`` are the pair
    measures of :func:`pair_measures` when already computed. Measures missing
    for a pair are 0; the category counts are those of the user in the
    product's category, present even for a pair never seen together. Lookups
    are the hashed sides of their joins, so the rows of a hot product or user
    are never sorted in a task's memory.
    """
    if pairs is None:
        pairs = pair_measures(interactions)
    cats = project_product_categories(products).hint("shuffle_hash")
    # Category totals derive from the pair measures: no second pass over events.
    category_counts = (
        pairs.join(cats, "product_id", "inner")
        .groupBy("user_id", "category")
        .agg(F.sum("view_count").alias("category_view_count"),
             F.sum("purchase_count").alias("category_purchase_count"))
        .where(F.col("category").isNotNull())
    )
    last = user_last_interaction(interactions.where(F.col("user_id").isNotNull()))
    keep = [c for c in rows.columns if c not in ("view_count", "purchase_count", "avg_time_spent_sec")]
    out = rows.select(*keep)
    if rows is not pairs:
        out = out.join(pairs, PAIR, "left")
    else:
        out = rows
    return (
        out.join(product_category(products).hint("shuffle_hash"), "product_id", "left")
        .join(category_counts.hint("shuffle_hash"), ["user_id", "category"], "left")
        .join(last.hint("shuffle_hash"), "user_id", "left")
        .fillna(0, subset=["view_count", "purchase_count", "avg_time_spent_sec",
                           "category_view_count", "category_purchase_count"])
    )


def user_features_wide(pairs: DataFrame, category_views: DataFrame, category_purchases: DataFrame,
                       last_interaction: DataFrame) -> DataFrame:
    """The per-user wide join of the daily feature job.

    A full outer join on ``user_id`` alone: a user gets pairs x viewed
    categories x bought categories rows (each factor at least 1), and a row
    without a user stays by itself. The categories of a user, no more than the
    catalog has, are gathered in one row first; pairs take that row by a left
    join, which Spark can split for a user with very many pairs.
    """
    lists = {
        "_views": category_views.select("user_id", F.struct(
            F.col("category").alias("view_category"), "category_view_count").alias("_c")),
        "_purchases": category_purchases.select("user_id", F.struct(
            F.col("category").alias("purchase_category"), "category_purchase_count").alias("_c")),
    }
    known = F.col("user_id").isNotNull()
    context = last_interaction.where(known)
    for name, rows in lists.items():
        context = context.join(rows.where(known).groupBy("user_id").agg(F.collect_list("_c").alias(name)), "user_id", "full")

    alone = pairs.join(context, "user_id", "left")
    without_pairs = context.join(pairs.where(known).select("user_id").distinct(), "user_id", "left_anti")
    every = alone.unionByName(without_pairs, allowMissingColumns=True)
    for name, rows in lists.items():  # rows of no user, each with its own category only
        nobody = rows.where(~known).select("user_id", F.array("_c").alias(name))
        every = every.unionByName(nobody, allowMissingColumns=True)
    every = every.unionByName(last_interaction.where(~known), allowMissingColumns=True)
    return (
        every.select("*", F.explode_outer("_views").alias("_v")).select("*", F.explode_outer("_purchases").alias("_p"))
        .select("user_id", "product_id", "view_count", "purchase_count", "avg_time_spent_sec",
                "_v.view_category", "_v.category_view_count", "_p.purchase_category",
                "_p.category_purchase_count", "last_interaction_time")
    )


def metadata_features(interactions: DataFrame) -> DataFrame:
    """Page URL, referrer and its host, device, order id and quantity from event metadata."""
    doc = js.parse(F.col("metadata"))
    referrer = js.json_string(doc, "$.referrer")
    return interactions.select(
        "user_id", "product_id", "event_type", "timestamp", "session_id",
        js.json_string(doc, "$.page_url").alias("page_url"),
        referrer.alias("referrer"),
        js.url_host(referrer).alias("referrer_host"),
        js.json_string(doc, "$.device").alias("device"),
        js.json_integer(doc, "$.order_id", "bigint").alias("order_id"),
        js.json_integer(doc, "$.quantity", "int").alias("quantity"),
    )


def attribute_features(products: DataFrame) -> DataFrame:
    """Colour, size, weight and dimensions from the catalog attributes; price passes through."""
    doc = js.parse(F.col("attributes"))
    return products.select(
        "product_id", "price",
        js.json_string(doc, "$.color").alias("color"),
        js.json_string(doc, "$.size").alias("size"),
        js.json_integer(doc, "$.weight_g").alias("weight_g"),
        js.json_integer(doc, "$.dims.w").alias("dims_w"),
        js.json_integer(doc, "$.dims.h").alias("dims_h"),
    )


def demographic_features(users: DataFrame) -> DataFrame:
    """Age, gender, country and city from the demographics JSON, and the normalised email."""
    doc = js.parse(F.col("demographics"))
    return users.select(
        "user_id",
        js.json_integer_or_digits(doc, "$.age", "int").alias("age"),
        js.json_string(doc, "$.gender").alias("gender"),
        js.json_string(doc, "$.location.country").alias("country"),
        js.json_string(doc, "$.location.city").alias("city"),
        F.lower(F.trim(F.col("email"))).alias("email_norm"),
    )
