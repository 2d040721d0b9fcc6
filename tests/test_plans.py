"""Physical plan checks: pushdown, pruning, no Python evaluation, no Expand."""

import os

import pytest

from audience_engine import jobs
from audience_engine.plans import features
from audience_engine.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_features_plan_has_no_expand_or_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.feature_matrix(spark, root))
    assert "Expand" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for name in ("order_lines", "payments"):
        assert plan.count(f"{name}.parquet") == 1, name


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    plan = _plan(features.traffic_features(t.traffic, jobs.AS_OF))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt," in plan
    plan = _plan(jobs.tag_app_active(spark, root))
    assert "ReadSchema: struct<raw_acct:string,kind:string,dt:date>" in plan


def test_global_rank_avoids_single_partition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.ranked_list(spark, root))
    assert "SinglePartition" not in plan


PLANNED_JOBS = (
    "feature_matrix", "eligible_population", "training_set", "ranked_list", "contact_list_round1",
    "contact_list_round2", "contact_list_round3", "delivery_list", "scoring_population", "spender_control_pool",
    "treatment_any_tag", "treatment_all_tags", "control_arms", "campaign_audience", "tiered_audience",
    "packed_shards", "tag_catalog", "tag_ip_region", "region_activity", "bucket_response", "recall_at_k",
    "tag_backtest", "threshold_backtest", "audience_backtest", "audience_overlap", "campaign_conversions",
    "segment_conversions", "repeat_conversions", "window_conversions", "campaign_funnel", "tag_precision_recall",
    "repeat_and_new_rate", "active_weeks", "tag_combinations", "feature_response", "expand_contact_links",
    "key_spelling_audit", "global_rank", "random_rank", "sample_exact", "segment_price_stats", "minmax_scale",
)


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_pairwise_joins_or_python_in_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node
