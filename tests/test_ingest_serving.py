"""Message decoding, request validation, ranking, result lists and cache reuse."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import assert_same
from cartwheel.plans import ingest, serving
from cartwheel.schemas import API_REQUESTS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 24, 0, 0, tzinfo=UTC)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_decoding_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(ingest.decode_interaction_messages(spark, data_dir), data_dir, ingest.DECODED_MESSAGES_SQL)
    assert_same(ingest.union_interaction_streams(spark, data_dir), data_dir, ingest.UNION_INTERACTION_STREAMS_SQL)


def _requests(spark, path, bodies):
    rows = [(f"r{i}", T0, "svc", "POST", path, 200, 1.0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, API_REQUESTS)


def test_cache_payloads_parse_as_json(spark, sf_mid):
    rows = serving.export_cache_payloads(spark, sf_mid).collect()
    assert len({r.cache_key for r in rows}) == len(rows)
    for r in rows:
        value = json.loads(r.value)
        if r.cache_key.startswith("recommendations:"):
            assert r.ttl_sec == 300
            scores = [(-x["score"], x["product_id"]) for x in value]
            assert scores == sorted(scores)
        else:
            assert r.ttl_sec == 3600 and isinstance(value, float)


@pytest.mark.parametrize("name", ["drop_failed_scores", "rank_recommendations", "nest_recommendations"])
def test_serving_jobs_match_sql(spark, sf_mid, name):
    assert_same(getattr(serving, name)(spark, sf_mid), sf_mid, getattr(serving, f"{name.upper()}_SQL"))
