"""Each deterministic job against a DuckDB statement of what it returns."""

import os

import pytest

from audience_engine import jobs
from audience_engine.plans import activity, analysis, features, lists, measurement, population, pressure, tags
from oracle import compare

CASES = {
    "eligible_population": (jobs.eligible_population, population.ELIGIBLE_POPULATION_SQL),
    "scoring_population": (jobs.scoring_population, population.SCORING_POPULATION_SQL),
    "personal_accounts": (jobs.personal_accounts, population.PERSONAL_ACCOUNTS_SQL),
    "latest_booking": (jobs.latest_booking, population.LATEST_BOOKING_SQL),
    "holdout_truth": (jobs.holdout_truth, population.HOLDOUT_TRUTH_SQL),
    "profile_features": (jobs.profile_features, features.PROFILE_FEATURES_SQL),
    "prepare_order_lines": (jobs.prepare_order_lines, features.PREPARE_ORDER_LINES_SQL),
    "order_totals": (jobs.order_totals, features.ORDER_TOTALS_SQL),
    "segment_price_stats": (jobs.segment_price_stats, features.SEGMENT_PRICE_STATS_SQL),
    "installment_features": (jobs.installment_features, features.INSTALLMENT_FEATURES_SQL),
    "traffic_features": (jobs.traffic_features, features.TRAFFIC_FEATURES_SQL),
    "tag_catalog": (jobs.tag_catalog, tags.TAG_CATALOG_SQL),
    "peak_daily_total": (jobs.peak_daily_total, tags.PEAK_DAILY_TOTAL_SQL),
    "tag_insurance_count_total": (jobs.tag_insurance_count_total, tags.TAG_INSURANCE_COUNT_TOTAL_SQL),
    "tag_top_holding_band": (jobs.tag_top_holding_band, tags.TAG_TOP_HOLDING_BAND_SQL),
    "activity_history": (jobs.activity_history, activity.ACTIVITY_HISTORY_SQL),
    "traffic_rolling_sums": (jobs.traffic_rolling_sums, features.TRAFFIC_FEATURES_SQL),
    "tag_widening": (jobs.tag_widening, jobs.TAG_WIDENING_SQL),
    "tag_ip_region": (jobs.tag_ip_region, tags.TAG_IP_REGION_SQL),
    "tag_login_high_assets": (jobs.tag_login_high_assets, tags.TAG_LOGIN_HIGH_ASSETS_SQL),
    "tag_cash_contributor": (jobs.tag_cash_contributor, tags.TAG_CASH_CONTRIBUTOR_SQL),
    "region_activity": (jobs.region_activity, lists.REGION_ACTIVITY_SQL),
    "restore_original_key": (jobs.restore_original_key, lists.RESTORE_ORIGINAL_KEY_SQL),
    "global_rank": (jobs.global_rank, jobs.GLOBAL_RANK_SQL),
    "rank_buckets": (jobs.rank_buckets, jobs.RANK_BUCKETS_SQL),
    "ranked_list": (jobs.ranked_list, jobs.RANKED_LIST_SQL),
    "contact_list_round1": (jobs.contact_list_round1, jobs.CONTACT_LIST_ROUND1_SQL),
    "contact_list_round2": (jobs.contact_list_round2, jobs.CONTACT_LIST_ROUND2_SQL),
    "contact_list_round3": (jobs.contact_list_round3, jobs.CONTACT_LIST_ROUND3_SQL),
    "delivery_list": (jobs.delivery_list, jobs.DELIVERY_LIST_SQL),
    "treatment_any_tag": (jobs.treatment_any_tag, jobs.TREATMENT_ANY_TAG_SQL),
    "treatment_all_tags": (jobs.treatment_all_tags, jobs.TREATMENT_ALL_TAGS_SQL),
    "audience_overlap": (jobs.audience_overlap, jobs.AUDIENCE_OVERLAP_SQL),
    "bucket_response": (jobs.bucket_response, jobs.BUCKET_RESPONSE_SQL),
    "recall_at_k": (jobs.recall_at_k, jobs.RECALL_AT_K_SQL),
    "tag_backtest": (jobs.tag_backtest, jobs.TAG_BACKTEST_SQL),
    "threshold_backtest": (jobs.threshold_backtest, jobs.THRESHOLD_BACKTEST_SQL),
    "tag_combinations": (jobs.tag_combinations, jobs.TAG_COMBINATIONS_SQL),
    "spend_distribution": (jobs.spend_distribution, jobs.SPEND_DISTRIBUTION_SQL),
    "category_share": (jobs.category_share, jobs.CATEGORY_SHARE_SQL),
    "feature_response": (jobs.feature_response, jobs.FEATURE_RESPONSE_SQL),
    "load_bookings_upload": (jobs.load_bookings_upload, jobs.LOAD_BOOKINGS_UPLOAD_SQL),
    "campaign_conversions": (jobs.campaign_conversions, measurement.CAMPAIGN_CONVERSIONS_SQL),
    "segment_conversions": (jobs.segment_conversions, measurement.SEGMENT_CONVERSIONS_SQL),
    "repeat_conversions": (jobs.repeat_conversions, measurement.REPEAT_CONVERSIONS_SQL),
    "window_conversions": (jobs.window_conversions, measurement.WINDOW_CONVERSIONS_SQL),
    "campaign_funnel": (jobs.campaign_funnel, measurement.CAMPAIGN_FUNNEL_SQL),
    "contact_frequency_cap": (jobs.contact_frequency_cap, jobs.CONTACT_FREQUENCY_CAP_SQL),
    "contact_fatigue": (jobs.contact_fatigue, pressure.CONTACT_FATIGUE_SQL),
    "booking_attribution": (jobs.booking_attribution, pressure.BOOKING_ATTRIBUTION_SQL),
    "campaign_daily_funnel": (jobs.campaign_daily_funnel, measurement.CAMPAIGN_DAILY_FUNNEL_SQL),
    "streaming_campaign_funnel": (jobs.streaming_campaign_funnel, measurement.CAMPAIGN_FUNNEL_SQL),
    "key_spelling_audit": (jobs.key_spelling_audit, analysis.KEY_SPELLING_AUDIT_SQL),
    "active_weeks": (jobs.active_weeks, analysis.ACTIVE_WEEKS_SQL),
    "repeat_and_new_rate": (jobs.repeat_and_new_rate, analysis.REPEAT_AND_NEW_RATE_SQL),
    "tag_precision_recall": (jobs.tag_precision_recall, analysis.TAG_PRECISION_RECALL_SQL),
    "expand_contact_links": (jobs.expand_contact_links, analysis.EXPAND_CONTACT_LINKS_SQL),
}
for _name, _sql in tags.TAG_SQL.items():
    CASES[_name] = (getattr(jobs, _name), _sql)

DATASETS = ("odd", "sf0.01")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, data_dir, dataset, name):
    root = os.path.join(data_dir, dataset)
    job, sql = CASES[name]
    ok, msg = compare(job(spark, root), root, sql)
    assert ok, msg
