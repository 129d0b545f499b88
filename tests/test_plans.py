"""Physical plans: filters reach the scan, no row-at-a-time Python, no cartesian products."""

from __future__ import annotations

import pytest

from cartwheel.plans import evaluation, features, monitoring, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_type_filter_and_projection_reach_the_scan(spark, sf_small):
    plan = _plan(features.user_product_views(spark, sf_small))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,view)]" in plan
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint,event_type:string>" in plan


@pytest.mark.parametrize("job", [
    features.user_product_features, features.metadata_features, evaluation.roc_auc, evaluation.pr_auc,
    monitoring.latency_percentiles, monitoring.data_quality_report, monitoring.feature_drift,
    serving.nest_recommendations, serving.validate_score_requests,
    
])
def test_no_python_rows_or_cartesian_products(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
