"""Behaviour features: a small hand-checked case, and agreement with SQL on the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same, spark_rows
from cartwheel.operators import features as feat
from cartwheel.plans import features as jobs
from cartwheel.schemas import INTERACTIONS, PRODUCTS

UTC = dt.timezone.utc


def _t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01T{hms}").replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        (1, 10, "view", _t("10:00:00"), "s1", None),
        (1, 10, "view_start", _t("10:00:00.900"), "s1", None),
        (1, 10, "view_end", _t("10:00:30.100"), "s1", None),
        (1, 10, "view", _t("10:05:00"), "s1", None),
        (1, 30, "view", _t("10:06:00"), "s1", None),
        (1, 10, "purchase", _t("10:10:00"), "s1", None),
        (1, 10, "view_start", _t("12:00:00"), "s2", None),
        (2, 20, "purchase", _t("11:00:00"), "s3", None),
        (2, 99, "view", _t("11:01:00"), "s3", None),
        (3, 10, "click", _t("09:00:00"), "s4", None),
        # Odd rows: dirty event types and NULL ids never count as views.
        (3, 10, "View", _t("09:01:00"), "s4", None),
        (3, 10, " view", _t("09:02:00"), "s4", None),
        (None, 10, "view", _t("09:03:00"), "s5", None),
        (4, None, "view", None, "s6", None),
    ]
    events = spark.createDataFrame(rows, INTERACTIONS)
    catalog = spark.createDataFrame(
        [(10, "p10", "A", None, None, None), (20, "p20", "A", None, None, None),
         (30, "p30", "B", None, None, None), (40, "p40", "B", None, None, None)], PRODUCTS)
    return events, catalog


def test_user_product_features_small_case(small):
    events, catalog = small
    got = {(r.user_id, r.product_id): r for r in feat.user_product_features(events, catalog).collect()}
    assert set(got) == {(1, 10), (1, 30), (2, 20), (2, 99)}
    r = got[(1, 10)]
    assert (r.category, r.view_count, r.purchase_count, r.avg_time_spent_sec,
            r.category_view_count, r.category_purchase_count) == ("A", 2, 1, 15.0, 2, 1)
    assert (r.last_interaction_time.hour, r.last_interaction_time.minute) == (12, 0)
    assert (got[(2, 99)].category, got[(2, 99)].view_count, got[(2, 99)].category_view_count) == (None, 1, 0)
    assert (got[(2, 20)].purchase_count, got[(2, 20)].category_purchase_count) == (1, 1)


def test_dwell_cuts_each_side_to_whole_seconds(small):
    events, _ = small
    rows = {(r.session_id): r.time_spent for r in feat.session_dwell(events).collect()}
    assert rows["s1"] == 30 and rows["s2"] == 0


def test_pair_features_keep_nulls_apart(small):
    events, _ = small
    pairs = feat.pair_features(feat.user_product_views(events), feat.user_product_purchases(events),
                               feat.user_product_avg_time(feat.session_dwell(events)))
    rows = spark_rows(pairs)
    # Four non-NULL pairs as in the training grain, plus one row per NULL-keyed input row.
    assert sum(1 for r in rows if r[0] is not None and r[1] is not None) == 4
    assert (None, 10, 1, None, None) in rows and (4, None, 1, None, None) in rows


def test_user_features_wide_multiplies_per_user(small):
    events, catalog = small
    wide = jobs.build_user_features_wide(events, catalog)
    by_user = {}
    for r in wide.collect():
        by_user[r.user_id] = by_user.get(r.user_id, 0) + 1
    assert by_user[1] == 4 and by_user[2] == 2 and by_user[3] == 1


def test_fused_pair_measures_equal_the_joined_form(spark, sf_mid):
    events = jobs.scan_interactions(spark, sf_mid)
    fused = spark_rows(feat.pair_measures(events))
    joined = feat.pair_features(feat.user_product_views(events), feat.user_product_purchases(events),
                                feat.user_product_avg_time(feat.session_dwell(events)))
    joined = joined.where("user_id IS NOT NULL AND product_id IS NOT NULL").fillna(
        0, subset=["view_count", "purchase_count"])
    assert fused == spark_rows(joined)


FEATURE_JOBS = [
    "user_product_views", "user_product_purchases", "session_dwell", "user_product_avg_time",
    "enrich_with_category", "user_category_views", "user_category_purchases", "user_last_interaction",
    "user_recency", "pair_features", "user_features_wide", "user_product_features",
    "metadata_features", "attribute_features", "demographic_features",
]


@pytest.mark.parametrize("name", FEATURE_JOBS)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_feature_jobs_match_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, getattr(jobs, f"{name.upper()}_SQL"))


def test_events_of_a_hot_product_are_not_sorted_to_find_its_category(spark):
    events = spark.range(100).selectExpr("id AS user_id", "7L AS product_id", "'view' AS event_type", "now() AS timestamp",
                                         "'s' AS session_id", "'{}' AS metadata")
    products = spark.createDataFrame([(7, "a"), (7, "b"), (8, "a")], "product_id long, category string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = feat.enrich_with_category(events, products)
        assert "Sort" not in joined._jdf.queryExecution().sparkPlan().toString() and joined.count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
