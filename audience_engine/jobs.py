"""Runnable jobs: each takes ``(spark, root)`` where ``root`` is the folder
holding the source tables as ``<name>.parquet``, and returns the job's
DataFrame with the default campaign settings of :mod:`audience_engine.settings`.

These bind the ``DataFrame -> DataFrame`` functions of :mod:`audience_engine.plans`
to the tables; call the plan functions directly to pass other parameters.
"""

from __future__ import annotations

import datetime as _dt
import hashlib as _hashlib
import logging as _logging
import os as _os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.draws import draw_sql as _draw
from audience_engine.functions.keys import normalize_account as _normalize_account
from audience_engine.operators import ranking, sampling
from audience_engine.operators.buckets import store_in_buckets
from audience_engine.operators.joins import keep_members
from audience_engine.operators.lineage import checked_broadcast as _checked_broadcast
from audience_engine.operators.lineage import freeze
from audience_engine.plans import activity, analysis, audiences, calibration, checks, effects, intervals, measurement, tag_sets
from audience_engine.plans import features as feat
from audience_engine.plans import lists, pressure
from audience_engine.plans import population as pop
from audience_engine.plans import tags, traffic_sums
from audience_engine.plans.population import BOOKINGS_CTE as _BK
from audience_engine.plans import history as _history
from audience_engine.plans import model as _model
from audience_engine.session import work_path as _work_path
from audience_engine.sources.bookings import load_bookings_upload as _load_bookings
from audience_engine.sources.tables import Tables
from audience_engine.sources.text import export_tsv as _export_tsv
from audience_engine.sources.text import save_table as _save_table
from audience_engine.streaming.funnel import run_streaming_funnel as _run_streaming_funnel
from audience_engine.streaming.inputs import state_folder as _state_folder
from audience_engine.streaming.tag_catalog import run_streaming_catalog as _run_streaming_catalog

AS_OF = S.AS_OF
TRUTH_END = S.HOLDOUT_DAYS[-1] + _dt.timedelta(days=1)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --------------------------------------------------------------------------- features

def profile_features(spark, root) -> DataFrame:
    return feat.profile_features(_t(spark, root).profiles, AS_OF)


def prepare_order_lines(spark, root) -> DataFrame:
    t = _t(spark, root)
    return feat.prepare_order_lines(t.order_lines, t.luxury_skus, AS_OF, feat.LONG_HORIZON)


def order_totals(spark, root) -> DataFrame:
    t = _t(spark, root)
    return feat.order_totals(t.order_lines, t.luxury_skus, AS_OF, feat.SHORT_HORIZON)


def segment_features(spark, root) -> DataFrame:
    t = _t(spark, root)
    return feat.segment_features(t.order_lines, t.luxury_skus, AS_OF)


def segment_price_stats(spark, root) -> DataFrame:
    t = _t(spark, root)
    return feat.segment_price_stats(t.order_lines, t.luxury_skus, AS_OF)


def installment_features(spark, root) -> DataFrame:
    return feat.installment_features(_t(spark, root).payments, AS_OF)


def traffic_features(spark, root) -> DataFrame:
    return feat.traffic_features(_t(spark, root).traffic, AS_OF)


def feature_matrix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return feat.feature_matrix(t.profiles, t.order_lines, t.luxury_skus, t.payments, t.traffic, AS_OF)


def _features_of(spark, root, accounts: DataFrame) -> DataFrame:
    """Rows of the feature matrix for ``accounts``; what belongs to others is left out before anything is summed."""
    t = _t(spark, root)
    own = _checked_broadcast(accounts.select("acct").distinct())
    profiles, lines, payments, traffic = [
        table.join(own, _normalize_account("raw_acct") == own["acct"], "left_semi")
        for table in (t.profiles, t.order_lines, t.payments, t.traffic)]
    return feat.feature_matrix(profiles, lines, t.luxury_skus, payments, traffic, AS_OF)


def traffic_rolling_sums(spark, root) -> DataFrame:
    """Traffic features of the anchor date: stored as of the day before, then moved on by one day."""
    traffic, folder = _t(spark, root).traffic, _work_path(spark, "traffic-sums")
    traffic_sums.stored_traffic_sums(traffic, folder, AS_OF - _dt.timedelta(days=1))
    return traffic_sums.stored_traffic_sums(traffic, folder, AS_OF)


def feature_blocks(spark, root) -> DataFrame:
    """The feature matrix, put together from blocks that are stored in buckets by account.

    A block can be renewed alone, and the others need not be moved to join it.
    """
    t, folder = _t(spark, root), _work_path(spark, "feature-blocks")
    blocks = feat.feature_blocks(t.profiles, t.order_lines, t.luxury_skus, t.payments, t.traffic, AS_OF)
    name = _os.path.basename(folder).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return feat.join_blocks({part: store_in_buckets(block, f"{name}_{part}", buckets, path=_os.path.join(folder, part))
                             for part, block in blocks.items()})


def feature_drift(spark, root) -> DataFrame:
    """How far order, instalment and traffic features have shifted in the month before the anchor date."""
    t = _t(spark, root)
    before, now = [[feat.order_totals(t.order_lines, t.luxury_skus, day, feat.SHORT_HORIZON),
                    feat.installment_features(t.payments, day), feat.traffic_features(t.traffic, day)]
                   for day in (S.EARLIER_AS_OF, AS_OF)]
    return checks.feature_drift(before, now)


# --------------------------------------------------------------------------- populations

def personal_accounts(spark, root) -> DataFrame:
    t = _t(spark, root)
    return pop.personal_accounts(t.profiles, t.order_lines, AS_OF)


def eligible_population(spark, root) -> DataFrame:
    """Eligible accounts, written once to the work folder; scoring and training read the stored table."""
    t = _t(spark, root)
    return _save_table(pop.eligible_population(t.profiles, t.order_lines, AS_OF), _work_path(spark, "eligible"))


def latest_booking(spark, root) -> DataFrame:
    return pop.latest_booking(_t(spark, root).bookings)


def holdout_truth(spark, root) -> DataFrame:
    return pop.holdout_truth(_t(spark, root).bookings, S.HOLDOUT_DAYS[0], TRUTH_END)


def scoring_population(spark, root, eligible: DataFrame | None = None) -> DataFrame:
    eligible = eligible if eligible is not None else eligible_population(spark, root)
    return _save_table(pop.scoring_population(eligible, _t(spark, root).bookings),
                       _work_path(spark, "scoring-population"))


def _labels(spark, root, eligible: DataFrame | None = None) -> DataFrame:
    eligible = eligible if eligible is not None else eligible_population(spark, root)
    return _save_table(pop.training_set(eligible, _t(spark, root).bookings),
                       _work_path(spark, "training-set"))


def training_set(spark, root) -> DataFrame:
    """Labelled accounts; also writes them with every feature column, as a table and as TSV."""
    labels = _labels(spark, root)
    _labelled(spark, labels, _features_of(spark, root, labels))
    return labels


# --------------------------------------------------------------------------- tags

def tag_app_active(spark, root) -> DataFrame:
    return tags.tag_app_active(_t(spark, root).finance_events, AS_OF)


def tag_high_assets(spark, root) -> DataFrame:
    return tags.tag_high_assets(_t(spark, root).finance_events, AS_OF)


def tag_fund_buyer(spark, root) -> DataFrame:
    return tags.tag_fund_buyer(_t(spark, root).fin_trades, AS_OF)


def tag_fund_plan(spark, root) -> DataFrame:
    return tags.tag_fund_plan(_t(spark, root).finance_events, AS_OF)


def tag_stock_click(spark, root) -> DataFrame:
    return tags.tag_stock_click(_t(spark, root).finance_events, AS_OF)


def tag_page_view(spark, root) -> DataFrame:
    return tags.tag_page_view(_t(spark, root).finance_events, AS_OF)


def tag_wealth_click(spark, root) -> DataFrame:
    return tags.tag_wealth_click(_t(spark, root).finance_events, AS_OF)


def tag_peak_holding(spark, root) -> DataFrame:
    return tags.tag_peak_holding(_t(spark, root).holdings, AS_OF)


def tag_active_wealth_click(spark, root) -> DataFrame:
    return tags.tag_active_wealth_click(_t(spark, root).finance_events, AS_OF)


def tag_protection_spend(spark, root) -> DataFrame:
    return tags.tag_protection_spend(_t(spark, root).finance_events, AS_OF)


def tag_active_insurance_buyer(spark, root) -> DataFrame:
    t = _t(spark, root)
    return tags.tag_active_insurance_buyer(t.finance_events, t.fin_trades, AS_OF)


def tag_brokerage_buyer(spark, root) -> DataFrame:
    return tags.tag_brokerage_buyer(_t(spark, root).fin_trades, AS_OF)


def tag_catalog(spark, root) -> DataFrame:
    t = _t(spark, root)
    return tags.tag_catalog(t.finance_events, t.fin_trades, t.holdings, AS_OF)


def peak_daily_total(spark, root) -> DataFrame:
    return tags.peak_daily_total(_t(spark, root).holdings, AS_OF)


def tag_insurance_count_total(spark, root) -> DataFrame:
    return tags.tag_insurance_count_total(_t(spark, root).fin_trades, AS_OF)


def tag_login_high_assets(spark, root) -> DataFrame:
    return tags.tag_login_high_assets(_t(spark, root).finance_events, AS_OF)


def tag_login_recent(spark, root) -> DataFrame:
    return tags.tag_login_recent(_t(spark, root).finance_events, AS_OF)


def tag_login_peak_holding(spark, root) -> DataFrame:
    t = _t(spark, root)
    return tags.tag_login_peak_holding(t.finance_events, t.holdings, AS_OF)


def tag_search_high_assets(spark, root) -> DataFrame:
    return tags.tag_search_high_assets(_t(spark, root).finance_events, AS_OF)


def tag_cash_trades(spark, root) -> DataFrame:
    return tags.tag_cash_trades(_t(spark, root).fin_trades, AS_OF)


def tag_cash_contributor(spark, root) -> DataFrame:
    t = _t(spark, root)
    return tags.tag_cash_contributor(t.fin_trades, t.finance_events, AS_OF)


def tag_ip_region(spark, root) -> DataFrame:
    t = _t(spark, root)
    return tags.tag_ip_region(t.finance_events, t.ip_ranges, AS_OF)


def tag_top_holding_band(spark, root) -> DataFrame:
    t = _t(spark, root)
    return tags.tag_top_holding_band(t.finance_events, t.holdings, AS_OF)


# --------------------------------------------------------------------------- activity

def activity_history(spark, root) -> DataFrame:
    """A year of active days up to the anchor date: stored as of the day before, then moved on by one day."""
    events, folder = _t(spark, root).finance_events, _work_path(spark, "activity-history")
    activity.stored_history(events, folder, AS_OF - _dt.timedelta(days=1))
    return activity.stored_history(events, folder, AS_OF)


def tag_widening(spark, root) -> DataFrame:
    """Whether behavioural tags deserve longer windows on the third contact list."""
    return activity.tag_widening(activity.build_history(_t(spark, root).finance_events, AS_OF),
                                 _contact_list(spark, root, S.ROUND3), holdout_truth(spark, root))


# --------------------------------------------------------------------------- ranks and lists

def global_rank(spark, root) -> DataFrame:
    return ranking.global_rank(lists.stand_in_scores(scoring_population(spark, root)))


def rank_buckets(spark, root) -> DataFrame:
    return ranking.rank_buckets(global_rank(spark, root), k=10).select("acct", "rn", "bucket")


def random_rank(spark, root) -> DataFrame:
    return ranking.random_rank(scoring_population(spark, root), seed=S.ModelSettings().seed)


def _ranked(spark, root, threshold: float, eligible: DataFrame | None = None) -> DataFrame:
    t = _t(spark, root)
    scores = lists.stand_in_scores(scoring_population(spark, root, eligible))
    return lists.ranked_list(scores, lists.site_visitors(t.finance_events, AS_OF), threshold)


def ranked_list(spark, root, threshold: float = S.ROUND3.score_cutoff) -> DataFrame:
    """The ranked list; also writes it with every feature column attached for review."""
    ranked = _ranked(spark, root, threshold)
    stored = _save_table(ranked.join(feature_matrix(spark, root), "acct", "left"), _work_path(spark, "ranked"))
    return stored.select(*ranked.columns)


def region_activity(spark, root) -> DataFrame:
    return lists.region_activity(_t(spark, root).traffic, AS_OF)


def _contact_list(spark, root, policy, export: bool = False, ranked: DataFrame | None = None) -> DataFrame:
    t = _t(spark, root)
    ranked = ranked if ranked is not None else _ranked(spark, root, policy.score_cutoff)
    out = lists.contact_list(ranked, t.bookings, t.traffic, AS_OF, policy)
    if export:
        cols = ["idx", "acct"] + (["mall_last_visit"] if policy.emit_last_visit else [])
        _export_tsv(out.select(*cols), _work_path(spark, f"contact-{policy.name}"))
    return out


def contact_list_round1(spark, root) -> DataFrame:
    return _contact_list(spark, root, S.ROUND1, export=True)


def contact_list_round2(spark, root) -> DataFrame:
    return _contact_list(spark, root, S.ROUND2, export=True)


def contact_list_round3(spark, root) -> DataFrame:
    return _contact_list(spark, root, S.ROUND3, export=True)


def restore_original_key(spark, root) -> DataFrame:
    from audience_engine.functions.keys import with_account
    from audience_engine.sources.snapshots import read_snapshot
    profiles = _t(spark, root).profiles
    keys = with_account(read_snapshot(profiles, AS_OF)).select("acct").distinct()
    return lists.restore_original_key(keys, profiles, AS_OF)


def delivery_list(spark, root) -> DataFrame:
    """The sending list; also exported as text, one spelling per line, no header."""
    t = _t(spark, root)
    out = lists.delivery_list(_contact_list(spark, root, S.ROUND3), t.bookings, t.profiles, AS_OF)
    out.write.mode("overwrite").text(_work_path(spark, "delivery"))
    return out


def spender_control_pool(spark, root) -> DataFrame:
    t = _t(spark, root)
    return lists.spender_control_pool(eligible_population(spark, root), t.order_lines, t.traffic, AS_OF)


# --------------------------------------------------------------------------- samples

def sample_fraction(spark, root) -> DataFrame:
    return sampling.sample_fraction(eligible_population(spark, root).select("acct"), 0.1)


def sample_about(spark, root) -> DataFrame:
    return sampling.sample_about(tag_app_active(spark, root), 2_000)


def sample_exact(spark, root) -> DataFrame:
    return sampling.sample_exact(tag_high_assets(spark, root), 1_000)


# --------------------------------------------------------------------------- audiences



def _treatments(spark, root, eligible: DataFrame | None = None):
    t, catalog = _t(spark, root), freeze(tag_catalog(spark, root))
    contacts = _contact_list(spark, root, S.ROUND2, ranked=_ranked(spark, root, S.ROUND2.score_cutoff, eligible))
    any_tag = audiences.treatment_any_tag(contacts, catalog, t.sms_sends)
    all_tags = audiences.treatment_all_tags(contacts, catalog, t.sms_sends)
    return t, catalog, any_tag, all_tags


def treatment_any_tag(spark, root) -> DataFrame:
    t, contacts, catalog = _t(spark, root), _contact_list(spark, root, S.ROUND2), tag_catalog(spark, root)
    return audiences.treatment_any_tag(contacts, catalog, t.sms_sends)


def treatment_all_tags(spark, root) -> DataFrame:
    t, contacts, catalog = _t(spark, root), _contact_list(spark, root, S.ROUND2), tag_catalog(spark, root)
    return audiences.treatment_all_tags(contacts, catalog, t.sms_sends)


def _round2_arms(spark, root, eligible: DataFrame | None = None):
    eligible = eligible if eligible is not None else eligible_population(spark, root)
    t, catalog, any_tag, all_tags = _treatments(spark, root, eligible)
    any_tag, all_tags = freeze(any_tag), freeze(all_tags)
    pool = lists.spender_control_pool(eligible, t.order_lines, t.traffic, AS_OF)
    controls = audiences.control_arms(catalog, pool, any_tag, all_tags)
    return any_tag, all_tags, controls


def control_arms(spark, root) -> DataFrame:
    return _round2_arms(spark, root)[2]


def campaign_audience(spark, root) -> DataFrame:
    """The round-2 audience, written to the work folder for delivery."""
    any_tag, all_tags, controls = _round2_arms(spark, root)
    return _save_table(audiences.campaign_audience(any_tag, all_tags, controls), _work_path(spark, "audience"))


def tiered_audience(spark, root) -> DataFrame:
    return audiences.tiered_audience(_contact_list(spark, root, S.ROUND3), freeze(tag_catalog(spark, root)))


def packed_shards(spark, root) -> DataFrame:
    return audiences.packed_shards(tiered_audience(spark, root), k=2)


def matched_control_arm(spark, root) -> DataFrame:
    """An untreated account of like score and spend for each one treated in the second campaign."""
    t, contacts = _t(spark, root), freeze(_contact_list(spark, root, S.ROUND2))
    catalog = freeze(tag_catalog(spark, root))
    arms = [f(contacts, catalog, t.sms_sends) for f in (audiences.treatment_any_tag, audiences.treatment_all_tags)]
    treated = freeze(arms[0].select("acct").unionByName(arms[1].select("acct")).distinct())
    spend = order_totals(spark, root).select("acct", analysis.band_of("order_amt", analysis.SPEND_EDGES).alias("spend_band"))
    banded = freeze(lists.stand_in_scores(contacts.select("acct")).join(spend, "acct", "left").select(
        "acct", F.floor(F.col("prob1") * 20).cast("int").alias("score_band"), "spend_band"))
    sent = audiences.campaign_recipients(t.sms_sends, S.FIRST_CAMPAIGN_TASK)
    pool = banded.join(treated, "acct", "left_anti").join(sent, "acct", "left_anti")
    matched = _save_table(audiences.matched_controls(banded.join(treated, "acct", "left_semi"), pool,
                                                     ["score_band", "spend_band"]), _work_path(spark, "matched-controls"))
    matched.where("control is not null").select("control").write.text(_work_path(spark, "matched-controls-delivery"))
    return matched


def arm_balance_report(spark, root) -> DataFrame:
    """Whether treatments and control arms are alike in score, spend and member level, before they are sent."""
    eligible = eligible_population(spark, root)
    any_tag, all_tags, controls = _round2_arms(spark, root, eligible)
    arms = {"treatment_any": any_tag, "treatment_all": all_tags,
            **{f"control_{i}": controls.where(F.col("arm") == i) for i in range(1, 5)}}
    return checks.arm_balance(arms, lists.stand_in_scores(scoring_population(spark, root, eligible)),
                              order_totals(spark, root), profile_features(spark, root))


def delivery_packs(spark, root) -> DataFrame:
    """The tiered audience in packs of a thousand accounts, written for hand-over."""
    return _save_table(audiences.delivery_packs(tiered_audience(spark, root)), _work_path(spark, "delivery-packs"))


def contact_frequency_cap(spark, root) -> DataFrame:
    """Accounts to spare in the latest campaign, as more than one has messaged them in the month before."""
    return pressure.contact_frequency_cap(_t(spark, root).sms_sends, S.CAMPAIGNS[-1].send_day)


def one_message_per_person(spark, root) -> DataFrame:
    t = _t(spark, root)
    return lists.one_message_per_person(freeze(_contact_list(spark, root, S.ROUND3)), t.profiles, t.bookings)


# --------------------------------------------------------------------------- measurement

def bucket_response(spark, root) -> DataFrame:
    return measurement.bucket_response(_ranked(spark, root, S.ROUND3.score_cutoff))


def recall_at_k(spark, root) -> DataFrame:
    truth = holdout_truth(spark, root)
    ranked = _ranked(spark, root, S.ROUND3.score_cutoff)
    stages = {"ranked": ranked.select("acct", "rn"),
              "contact": _contact_list(spark, root, S.ROUND3, ranked=ranked).select("acct", "idx")}
    return measurement.recall_at_k(truth, stages, k=300_000)


def tag_backtest(spark, root) -> DataFrame:
    return measurement.tag_backtest(_contact_list(spark, root, S.ROUND3), tag_catalog(spark, root),
                                    holdout_truth(spark, root), tags.TAG_NAMES)


def tier_backtest(spark, root) -> DataFrame:
    """Backtest of the third round's rank tiers, their tags and the audience made of them."""
    contacts, catalog = freeze(_contact_list(spark, root, S.ROUND3)), freeze(tag_catalog(spark, root))
    tiers = dict(zip(("tier_1m", "tier_3_5m", "tier_all"), audiences.TIERS))
    parts = {tag: ((tag,), most) for names, most in audiences.TIERS if most for tag in names}
    parts["tag_app_active"] = (("tag_app_active",), audiences.EXPLORE_RANK)
    return measurement.tier_backtest(contacts, catalog, freeze(audiences.tiered_audience(contacts, catalog)),
                                     holdout_truth(spark, root), parts | tiers, list(tiers), S.HOLDOUT_DAYS)


def threshold_backtest(spark, root) -> DataFrame:
    return measurement.threshold_backtest(_contact_list(spark, root, S.ROUND3), peak_daily_total(spark, root),
                                          holdout_truth(spark, root), (100_000, 400_000, 500_000))


def audience_backtest(spark, root) -> DataFrame:
    any_tag, all_tags, controls = _round2_arms(spark, root)
    arms = {"treatment_any": any_tag, "treatment_all": all_tags}
    for i in range(1, 5):
        arms[f"control_{i}"] = controls.where(F.col("arm") == i)
    arms["audience"] = audiences.campaign_audience(any_tag, all_tags, controls)
    return measurement.audience_backtest(arms, holdout_truth(spark, root))


def tag_backtest_intervals(spark, root) -> DataFrame:
    """Which tags' listed accounts book more often than the whole list, and whether that could be chance."""
    contacts = freeze(_contact_list(spark, root, S.ROUND3).select("acct"))
    tagged = keep_members(tag_catalog(spark, root), contacts).select("acct", F.col("tag").alias("part"))
    return intervals.backtest_intervals(tagged.unionByName(contacts.withColumn("part", F.lit("listed"))),
                                        holdout_truth(spark, root), ["listed", *tags.TAG_NAMES], against="listed")


def audience_backtest_intervals(spark, root) -> DataFrame:
    """Whether treated accounts book more often than the control arms, all together and one by one."""
    any_tag, all_tags, controls = _round2_arms(spark, root)
    members = (controls.select("acct", F.explode(F.array(F.lit("controls"), F.concat(F.lit("control_"), F.col("arm")))).alias("part"))
               .unionByName(any_tag.select("acct", F.lit("treatment_any").alias("part")))
               .unionByName(all_tags.select("acct", F.lit("treatment_all").alias("part"))))
    return intervals.backtest_intervals(
        members, holdout_truth(spark, root),
        ["controls", "treatment_any", "treatment_all", *[f"control_{i}" for i in range(1, 5)]], against="controls")


def audience_overlap(spark, root) -> DataFrame:
    _, _, any_tag, all_tags = _treatments(spark, root)
    return measurement.audience_overlap(any_tag, all_tags)


def campaign_conversions(spark, root) -> DataFrame:
    t = _t(spark, root)
    return measurement.campaign_conversions(t.sms_sends, t.bookings)


def segment_conversions(spark, root) -> DataFrame:
    t = _t(spark, root)
    return measurement.segment_conversions(t.sms_sends, t.bookings, t.finance_events)


def repeat_conversions(spark, root) -> DataFrame:
    t = _t(spark, root)
    return measurement.repeat_conversions(t.sms_sends, t.bookings, 40562, 41093)


def window_conversions(spark, root) -> DataFrame:
    t = _t(spark, root)
    return measurement.window_conversions(t.sms_sends, t.bookings)


def delivery_effect(spark, root) -> DataFrame:
    """How much more often reached recipients booked than alike ones whose messages failed, with an interval."""
    t = _t(spark, root)
    return effects.delivery_effect(t.sms_sends, t.bookings, t.finance_events)


def contact_fatigue(spark, root) -> DataFrame:
    t = _t(spark, root)
    return pressure.contact_fatigue(t.sms_sends, t.bookings)


def booking_attribution(spark, root) -> DataFrame:
    t = _t(spark, root)
    return pressure.booking_attribution(t.sms_sends, t.bookings)


def campaign_daily_funnel(spark, root) -> DataFrame:
    t = _t(spark, root)
    return measurement.campaign_daily_funnel(t.sms_sends, t.sms_clicks, t.bookings)


def campaign_funnel(spark, root) -> DataFrame:
    t = _t(spark, root)
    return measurement.campaign_funnel(t.sms_sends, t.sms_clicks, t.bookings)


# --------------------------------------------------------------------------- analyses

def spend_distribution(spark, root) -> DataFrame:
    return analysis.spend_distribution(order_totals(spark, root))


def category_share(spark, root) -> DataFrame:
    return analysis.category_share(profile_features(spark, root))


def tag_precision_recall(spark, root) -> DataFrame:
    t = _t(spark, root)
    return analysis.tag_precision_recall(t.finance_events, t.bookings, _dt.date(2026, 6, 1), _dt.date(2026, 7, 31))


def repeat_and_new_rate(spark, root) -> DataFrame:
    return analysis.repeat_and_new_rate(_t(spark, root).finance_events, AS_OF)


def active_weeks(spark, root) -> DataFrame:
    return analysis.active_weeks(_t(spark, root).finance_events, AS_OF)


def tag_combinations(spark, root) -> DataFrame:
    return analysis.tag_combinations(tag_catalog(spark, root), holdout_truth(spark, root), tags.TAG_NAMES)


def frequent_tag_sets(spark, root) -> DataFrame:
    return tag_sets.frequent_tag_sets(freeze(tag_catalog(spark, root)), holdout_truth(spark, root))


def feature_response(spark, root) -> DataFrame:
    t = _t(spark, root)
    values = {"peak_holding": tags.peak_daily_total(t.holdings, AS_OF).select("acct", "peak"),
              "inst1_1825_amt": feat.installment_features(t.payments, AS_OF).select("acct", "inst1_1825_amt")}
    return analysis.feature_response(values, t.bookings, AS_OF)


def expand_contact_links(spark, root) -> DataFrame:
    t = _t(spark, root)
    return analysis.expand_links(t.bookings, t.profiles, t.order_lines, AS_OF)


def key_spelling_audit(spark, root) -> DataFrame:
    """Key statistics per source; the rows with blank or NULL keys are written out for review."""
    t = _t(spark, root)
    sources = {name: t.get(name) for name in analysis.AUDITED_TABLES}
    blanks = None
    for name, df in sources.items():
        part = analysis.blank_key_rows(df.select("raw_acct")).select(F.lit(name).alias("table_name"), "raw_acct")
        blanks = part if blanks is None else blanks.unionByName(part)
    _save_table(blanks, _work_path(spark, "blank-keys"))
    return analysis.key_spelling_audit(sources)


def load_bookings_upload(spark, root) -> DataFrame:
    """Typed bookings, written with a quarantine table of the unreadable rows and their reasons."""
    return _load_bookings(_t(spark, root).bookings, _work_path(spark, "bookings-typed"),
                          _work_path(spark, "bookings-quarantine"))


# --------------------------------------------------------------------------- model

_log = _logging.getLogger("audience_engine")
MODEL = S.ModelSettings()


def _local_path(path: str) -> str | None:
    """The local filesystem path of ``path``, or None for remote storage."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def _source_key(root: str) -> str:
    """A name for the source folder that is the same in every application."""
    return _hashlib.md5((_os.path.abspath(root) if _local_path(root) else root).encode()).hexdigest()[:12]


def stored_feature_matrix(spark, root) -> DataFrame:
    """The feature matrix of the tables as they are now, stored for a job that reads it several times."""
    return _save_table(feature_matrix(spark, root), _work_path(spark, "feature-matrix"))


def _labelled(spark, labels: DataFrame, matrix: DataFrame) -> DataFrame:
    """Labels with every feature column, stored and exported as TSV with a header."""
    path = _work_path(spark, "training-table")
    stored = _save_table(labels.join(matrix, "acct", "inner"), path)
    _export_tsv(stored, path + "-tsv", header=True)
    return stored


def labelled_table(spark, root, matrix: DataFrame | None = None, eligible: DataFrame | None = None) -> DataFrame:
    labels = _labels(spark, root, eligible)
    return _labelled(spark, labels, matrix if matrix is not None else _features_of(spark, root, labels))


def _model_path(spark, root) -> str:
    key = _hashlib.md5(f"{_source_key(root)}|{AS_OF}|{MODEL}".encode()).hexdigest()[:12]
    return _work_path(spark, f"propensity-{key}", unique=False)


def _fit_and_save(spark, root, labelled: DataFrame):
    names = _model.feature_names(labelled)
    split = _model.split_train_test(labelled, MODEL.test_fraction, MODEL.seed).persist()
    model = _model.train_propensity(split.where(F.col("split") == "train"), names, MODEL)
    test = split.where(F.col("split") == "test")
    scored = _model.score_accounts(model, test).join(test.select("acct", "label"), "acct")
    metrics = _model.evaluate(scored)
    _log.info("test split: %s", metrics)
    _model.save_model(model, _model_path(spark, root))
    spark.createDataFrame([(metrics["rows"], metrics["auc"], metrics["precision"], metrics["recall"])],
                          "rows bigint, auc double, precision double, recall double") \
        .write.mode("overwrite").parquet(_model_path(spark, root) + "-test-metrics")
    split.unpersist()
    return model, names


def _saved_model(spark, root, labelled: DataFrame):
    """The stored model; without one, a model is fitted to ``labelled`` and stored."""
    path = _model_path(spark, root)
    return _model.load_model(path) if _model.model_exists(spark, path) else _fit_and_save(spark, root, labelled)[0]


def train_propensity_model(spark, root) -> DataFrame:
    model, names = _fit_and_save(spark, root, labelled_table(spark, root))
    return _model.feature_importance(model, names)


def score_population(spark, root) -> DataFrame:
    matrix = stored_feature_matrix(spark, root)
    eligible = eligible_population(spark, root)
    labelled = labelled_table(spark, root, matrix, eligible)
    model = _saved_model(spark, root, labelled)
    _save_table(_model.check_model(model, labelled), _work_path(spark, "in-sample-check"))
    population = matrix.join(scoring_population(spark, root, eligible), "acct", "left_semi")
    return _save_table(_model.score_accounts(model, population), _work_path(spark, "scores"))


def calibrated_scores(spark, root) -> DataFrame:
    """The model's scores with the booking rate to expect at each, learned from holdout bookers."""
    return calibration.calibrated_scores(score_population(spark, root), holdout_truth(spark, root))


def model_gains(spark, root) -> DataFrame:
    """How many of the holdout bookers each tenth of the scored population captures."""
    ranked = ranking.rank_buckets(ranking.global_rank(score_population(spark, root)), k=10)
    return measurement.model_gains(ranked, holdout_truth(spark, root))


def model_self_check(spark, root) -> DataFrame:
    labelled = labelled_table(spark, root)
    return _model.check_model(_saved_model(spark, root, labelled), labelled)


def cross_validated_auc(spark, root) -> DataFrame:
    labelled = labelled_table(spark, root)
    return _model.cross_validate(labelled, _model.feature_names(labelled), 5, MODEL)


def split_train_test(spark, root) -> DataFrame:
    return _model.split_train_test(_labels(spark, root), MODEL.test_fraction, MODEL.seed).select(
        "acct", "label", "split")


def minmax_scale(spark, root) -> DataFrame:
    return _model.minmax_scale(stored_feature_matrix(spark, root))


def _stand_in_labelled(spark, root) -> DataFrame:
    scores = lists.stand_in_scores(scoring_population(spark, root))
    truth = holdout_truth(spark, root).select("acct").distinct().withColumn("label", F.lit(1))
    return scores.join(truth, "acct", "left").fillna(0, ["label"])


def roc_auc(spark, root) -> DataFrame:
    return _model.roc_auc(_stand_in_labelled(spark, root))


def precision_recall(spark, root) -> DataFrame:
    labelled = _stand_in_labelled(spark, root).withColumn(
        "prediction", F.when(F.col("prob1") > 0.5, 1).otherwise(0))
    return _model.precision_recall(labelled)


# --------------------------------------------------------------------------- history and streams

def sent_history_merge(spark, root) -> DataFrame:
    """Extends the history that earlier calls over the same folder have stored."""
    path = _work_path(spark, f"send-history-{_source_key(root)}", unique=False)
    return _history.merge_all(spark, path, _t(spark, root).sms_sends)


def streaming_campaign_funnel(spark, root) -> DataFrame:
    """Resumes where the last call over the same folder ended, also one of an earlier application."""
    path = _work_path(spark, f"streaming-funnel-{_source_key(root)}", unique=False)
    return _run_streaming_funnel(spark, root,
                                 _state_folder(spark, root, ["sms_sends", "sms_clicks", "bookings"], path))


def streaming_tag_catalog(spark, root) -> DataFrame:
    """Runs of days on which accounts have a tag; resumes like the funnel."""
    path = _work_path(spark, f"streaming-tags-{_source_key(root)}", unique=False)
    return _run_streaming_catalog(spark, root, _state_folder(spark, root, ["finance_events"], path))


# --------------------------------------------------------------------------- oracle SQL
# DuckDB statements over the same tables that state what the composed jobs
# return at the default settings; the tests compare each job with its query.


_SCORING = pop.SCORING_POPULATION_SQL
RANKED_LIST_SQL = lists.ranked_list_sql(_SCORING, S.ROUND3.score_cutoff)
CONTACT_LIST_ROUND1_SQL = lists.contact_list_sql(lists.ranked_list_sql(_SCORING, S.ROUND1.score_cutoff), S.ROUND1)
CONTACT_LIST_ROUND2_SQL = lists.contact_list_sql(lists.ranked_list_sql(_SCORING, S.ROUND2.score_cutoff), S.ROUND2)
CONTACT_LIST_ROUND3_SQL = lists.contact_list_sql(RANKED_LIST_SQL, S.ROUND3)


GLOBAL_RANK_SQL = f"""
WITH pop AS ({_SCORING}), s AS (SELECT acct, {_draw('score')} AS prob1 FROM pop)
SELECT acct, prob1, CAST(row_number() OVER (ORDER BY prob1 DESC, acct) AS BIGINT) AS rn FROM s
"""

RANK_BUCKETS_SQL = f"""
WITH g AS ({GLOBAL_RANK_SQL}), n AS (SELECT count(*) n FROM g)
SELECT acct, rn, CAST(floor((rn * 10 + n.n - 1) / n.n) AS INT) AS bucket FROM g CROSS JOIN n
"""

DELIVERY_LIST_SQL = f"""
WITH c AS ({CONTACT_LIST_ROUND3_SQL}),
k AS (SELECT acct FROM c WHERE acct NOT IN (SELECT lower(trim(raw_acct, ' ')) FROM bookings WHERE raw_acct IS NOT NULL)),
sp AS ({lists.RESTORE_ORIGINAL_KEY_SQL})
SELECT sp.raw_acct FROM k JOIN sp ON k.acct = sp.acct
"""

_CATALOG = f"cat AS ({tags.TAG_CATALOG_SQL})"
_SENT1 = (f"sent AS (SELECT DISTINCT lower(trim(raw_acct, ' ')) AS acct FROM sms_sends "
          f"WHERE task_id = {S.FIRST_CAMPAIGN_TASK})")

TREATMENT_ANY_TAG_SQL = f"""
WITH c AS ({CONTACT_LIST_ROUND2_SQL}), {_CATALOG}, {_SENT1}
SELECT acct, idx FROM c
WHERE acct IN (SELECT acct FROM cat WHERE tag IN ('tag_fund_buyer', 'tag_fund_plan', 'tag_stock_click',
                                                  'tag_page_view', 'tag_peak_holding'))
  AND acct NOT IN (SELECT acct FROM sent WHERE acct IS NOT NULL)
"""

TREATMENT_ALL_TAGS_SQL = f"""
WITH c AS ({CONTACT_LIST_ROUND2_SQL}), {_CATALOG}, {_SENT1}
SELECT acct, idx FROM c
WHERE acct IN (SELECT acct FROM cat WHERE tag = 'tag_app_active')
  AND acct IN (SELECT acct FROM cat WHERE tag = 'tag_high_assets')
  AND acct NOT IN (SELECT acct FROM sent WHERE acct IS NOT NULL)
ORDER BY idx LIMIT 20000
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH a AS ({TREATMENT_ANY_TAG_SQL}), b AS ({TREATMENT_ALL_TAGS_SQL}),
s AS (SELECT count(DISTINCT acct) AS size_a, count(DISTINCT acct) FILTER (WHERE acct IN (SELECT acct FROM b)) AS in_b FROM a)
SELECT CAST(size_a AS BIGINT) size_a, CAST(in_b AS BIGINT) in_b, CASE WHEN size_a > 0 THEN in_b / size_a END AS share FROM s
"""

BUCKET_RESPONSE_SQL = f"""
WITH r AS ({RANKED_LIST_SQL})
SELECT CAST(group_no AS INT) group_no, CAST(count(*) AS BIGINT) accounts,
  CAST(count(*) FILTER (WHERE is_visitor = 1) AS BIGINT) visitors
FROM r GROUP BY ROLLUP (group_no)
"""

RECALL_AT_K_SQL = f"""
WITH {_BK}, t AS ({pop.HOLDOUT_TRUTH_SQL}), r AS ({RANKED_LIST_SQL}), c AS ({CONTACT_LIST_ROUND3_SQL})
SELECT 'ranked' AS stage, t.booked_day, CAST(count(*) AS BIGINT) bookers,
  CAST(count(*) FILTER (WHERE r.rn <= 300000) AS BIGINT) hits
FROM t LEFT JOIN r ON t.acct = r.acct GROUP BY t.booked_day
UNION ALL
SELECT 'contact', t.booked_day, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE c.idx <= 300000) AS BIGINT)
FROM t LEFT JOIN c ON t.acct = c.acct GROUP BY t.booked_day
"""

_TAG_VALUES = ", ".join(f"('{n}')" for n in tags.TAG_NAMES)

TAG_BACKTEST_SQL = f"""
WITH {_BK}, c AS ({CONTACT_LIST_ROUND3_SQL}), {_CATALOG}, t AS ({pop.HOLDOUT_TRUTH_SQL}),
names(tag) AS (VALUES {_TAG_VALUES}),
m AS (SELECT DISTINCT cat.acct, cat.tag FROM cat JOIN c ON cat.acct = c.acct)
SELECT names.tag, CAST(count(m.acct) AS BIGINT) AS size,
  CAST(count(m.acct) FILTER (WHERE m.acct IN (SELECT acct FROM t)) AS BIGINT) AS bookers
FROM names LEFT JOIN m ON names.tag = m.tag GROUP BY names.tag
"""

THRESHOLD_BACKTEST_SQL = f"""
WITH {_BK}, c AS ({CONTACT_LIST_ROUND3_SQL}), p AS ({tags.PEAK_DAILY_TOTAL_SQL}), t AS ({pop.HOLDOUT_TRUTH_SQL}),
th(threshold) AS (VALUES (100000.0), (400000.0), (500000.0)),
l AS (SELECT DISTINCT c.acct, p.peak, c.acct IN (SELECT acct FROM t) AS booked FROM c JOIN p ON c.acct = p.acct)
SELECT CAST(th.threshold AS DOUBLE) threshold, CAST(count(l.acct) AS BIGINT) size,
  CAST(count(l.acct) FILTER (WHERE l.booked) AS BIGINT) bookers
FROM th LEFT JOIN l ON l.peak > th.threshold GROUP BY th.threshold
"""

CONTACT_FREQUENCY_CAP_SQL = pressure.contact_frequency_cap_sql(S.CAMPAIGNS[-1].send_day)

TAG_COMBINATIONS_SQL = f"""
WITH {_BK}, {_CATALOG}, t AS ({pop.HOLDOUT_TRUTH_SQL}),
k AS (SELECT acct, string_agg(DISTINCT tag, ',' ORDER BY tag) AS combination FROM cat
      WHERE tag IN ({', '.join(repr(n) for n in tags.TAG_NAMES)}) GROUP BY acct)
SELECT combination, CAST(count(*) AS BIGINT) accounts,
  CAST(count(*) FILTER (WHERE acct IN (SELECT acct FROM t)) AS BIGINT) bookers,
  count(*) FILTER (WHERE acct IN (SELECT acct FROM t)) / count(*) AS booking_rate
FROM k GROUP BY combination
"""

TAG_WIDENING_SQL = activity.tag_widening_sql(CONTACT_LIST_ROUND3_SQL, pop.HOLDOUT_TRUTH_SQL)

SPEND_DISTRIBUTION_SQL = f"""
WITH o AS ({feat.ORDER_TOTALS_SQL}),
b AS (SELECT CASE WHEN order_amt >= 200000 THEN 200000.0 WHEN order_amt >= 50000 THEN 50000.0
                  WHEN order_amt >= 20000 THEN 20000.0 WHEN order_amt >= 5000 THEN 5000.0
                  WHEN order_amt >= 1000 THEN 1000.0 WHEN order_amt >= 0 THEN 0.0 END AS band_lo FROM o)
SELECT CAST(band_lo AS DOUBLE) band_lo, CAST(count(*) AS BIGINT) accounts FROM b GROUP BY band_lo
"""

CATEGORY_SHARE_SQL = f"""
WITH p AS ({feat.PROFILE_FEATURES_SQL}), n AS (SELECT count(*) AS n FROM p),
l AS (SELECT 'reg_user_type_cd' AS dimension, reg_user_type_cd AS code FROM p
      UNION ALL SELECT 'user_lv_cd', user_lv_cd FROM p)
SELECT dimension, CAST(code AS INT) code, CAST(count(*) AS BIGINT) accounts, count(*) / any_value(n.n) AS share
FROM l CROSS JOIN n GROUP BY dimension, code
"""

FEATURE_RESPONSE_SQL = f"""
WITH {_BK}, p AS ({tags.PEAK_DAILY_TOTAL_SQL}), i AS ({feat.INSTALLMENT_FEATURES_SQL}),
bk2 AS (SELECT DISTINCT acct FROM b WHERE booked_day BETWEEN DATE '2026-07-01' AND DATE '2026-07-01' + 59),
v AS (SELECT acct, 'peak_holding' AS feature, peak AS x FROM p
      UNION ALL SELECT acct, 'inst1_1825_amt', inst1_1825_amt FROM i),
bd AS (SELECT acct, feature, CASE WHEN x >= 500000 THEN 500000.0 WHEN x >= 400000 THEN 400000.0
                WHEN x >= 100000 THEN 100000.0 WHEN x >= 50000 THEN 50000.0 WHEN x >= 10000 THEN 10000.0
                WHEN x >= 0 THEN 0.0 END AS band_lo FROM v)
SELECT feature, CAST(band_lo AS DOUBLE) band_lo, CAST(count(*) AS BIGINT) accounts,
  CAST(count(*) FILTER (WHERE acct IN (SELECT acct FROM bk2)) AS BIGINT) bookers,
  count(*) FILTER (WHERE acct IN (SELECT acct FROM bk2)) / count(*) AS rate
FROM bd GROUP BY feature, band_lo
"""

LOAD_BOOKINGS_UPLOAD_SQL = """
SELECT lower(trim(raw_acct, ' ')) AS acct, channel,
  CAST(try_strptime(substr(booked_ts, 1, 10), '%Y-%m-%d') AS DATE) AS booked_day,
  try_strptime(booked_ts, '%Y-%m-%d %H:%M:%S') AS booked_at
FROM bookings
WHERE length(lower(trim(raw_acct, ' '))) > 0 AND try_strptime(substr(booked_ts, 1, 10), '%Y-%m-%d') IS NOT NULL
"""

