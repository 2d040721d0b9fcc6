"""Hand-made cases for the rules the generated tables rarely hit."""

import datetime as dt

from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.operators.ranking import global_rank, rank_buckets
from audience_engine.plans import audiences, features, lists, measurement, population, tags
from tables import AS_OF, d, line, money, table, ts


def test_key_spellings_collapse_and_restore(spark):
    profiles = table(spark, "profiles", [
        dict(raw_acct=" Ab ", dt=d(1)), dict(raw_acct="AB", dt=d(1)), dict(raw_acct="", dt=d(1)),
        dict(raw_acct="  ", dt=d(1)), dict(raw_acct=None, dt=d(1)), dict(raw_acct="ab\t", dt=d(1)),
    ])
    keys = features.profile_features(profiles, AS_OF).select("acct").collect()
    assert sorted(r.acct for r in keys) == ["ab", "ab\t"]
    restored = lists.restore_original_key(spark.createDataFrame([("ab",)], "acct string"), profiles, AS_OF)
    assert [r.raw_acct for r in restored.collect()] == [" Ab "]


def test_window_ends(spark):
    traffic = table(spark, "traffic", [dict(raw_acct="a", dt=d(n), pv=1) for n in (0, 1, 7, 8)])
    row = features.traffic_features(traffic, AS_OF).first()
    assert row.pv_7 == 2 and row.pv_1 == 1 and row.pv_365 == 3 and row.last_visit_days == 1


def test_last_day_payment_counts(spark):
    payments = table(spark, "payments", [
        dict(raw_acct="a", installments=3, amount=money(10), pay_ts=ts(1, 10), state="ACTIVE", dt=d(1)),
        dict(raw_acct="a", installments=3, amount=money(5), pay_ts=ts(0, 0), state="ACTIVE", dt=d(0)),
        dict(raw_acct="a", installments=3, amount=money(7), pay_ts=ts(2), state="active", dt=d(2)),
    ])
    row = features.installment_features(payments, AS_OF).first()
    assert row.inst1_365_amt == 10.0 and row.inst1_365_cnt == 1


def test_instalment_levels(spark):
    payments = table(spark, "payments", [
        dict(raw_acct="a", installments=k, amount=money(1), pay_ts=ts(5), state="HISTORY", dt=d(5))
        for k in (0, 1, 2, 5, 6)])
    row = features.installment_features(payments, AS_OF).first()
    assert (row.inst1_365_cnt, row.inst2_365_cnt, row.inst6_365_cnt) == (4, 3, 1)


def test_profile_codes(spark):
    profiles = table(spark, "profiles", [
        dict(raw_acct="a", gender=7, birthday=d(0), user_lv_cd=11, dt=d(1)),
        dict(raw_acct="b", gender=1, birthday=d(365 * 99), user_lv_cd=90, dt=d(1)),
        dict(raw_acct="c", gender=None, birthday=None, user_lv_cd=None, dt=d(1)),
        dict(raw_acct="d", gender=0, birthday=d(3650), user_lv_cd=33, reg_user_type_cd=9, dt=d(1)),
    ])
    got = {r.acct: r for r in features.profile_features(profiles, AS_OF).collect()}
    assert (got["a"].gender, got["a"].age, got["a"].user_lv_cd) == (2, -1.0, -1)
    assert (got["b"].age, got["b"].user_lv_cd) == (-1.0, 90)
    assert (got["c"].gender, got["c"].reg_days, got["c"].last_ord_days, got["c"].reg_user_type_cd) == (2, 36500, -1, -99)
    assert got["d"].age == 10.0


def test_unknown_last_order_is_eligible(spark):
    profiles = table(spark, "profiles", [dict(raw_acct="a", last_order_ts=None, dt=d(1))])
    lines = table(spark, "order_lines", [line("a", 1, 10)])
    got = population.eligible_population(profiles, lines, AS_OF).collect()
    assert [(r.acct, r.last_ord_days) for r in got] == [("a", -1)]


def test_enterprise_rules(spark):
    profiles = table(spark, "profiles", [
        dict(raw_acct=n, dt=d(1), reg_source=src, user_lv_cd=lv, reg_user_type_cd=rt)
        for n, src, lv, rt in [("p", "app", 10, 1), ("q", " Enterprise_Portal ", 10, 1), ("r", "app", 90, 1),
                               ("s", "app", 10, 9), ("t", "app", 10, 1)]])
    flags = "0" * 39 + "3" + "0" * 24
    lines = table(spark, "order_lines", [line(a, 1, 10) for a in "pqrs"] + [line("t", 2, 10, order_flags=flags)])
    got = sorted(r.acct for r in population.personal_accounts(profiles, lines, AS_OF).collect())
    assert got == ["p"]


def test_invalid_line_and_null_order(spark):
    lines = table(spark, "order_lines", [line("a", 1, 100), line("a", 1, 50, valid=0), line("a", None, 30)])
    lux = table(spark, "luxury_skus", [])
    row = features.order_totals(lines, lux, AS_OF).first()
    assert (row.order_amt, row.order_cnt, row.goods_max) == (130.0, 1, 100.0)
    assert abs(row.goods_mean - 130 / 3) < 1e-9
    assert (row.valid_cnt, row.invalid_cnt) == (2, 1)


def test_luxury_lookup_never_adds_rows(spark):
    lines = table(spark, "order_lines", [line("a", 1, 10, sku=7), line("a", 2, 10, sku=8)])
    lux = table(spark, "luxury_skus", [dict(sku_id=7, luxury_brand="X"), dict(sku_id=7, luxury_brand="X"),
                                       dict(sku_id=8, luxury_brand=None)])
    got = sorted((r.sku_id, r.is_luxury) for r in features.prepare_order_lines(lines, lux, AS_OF).collect())
    assert got == [(7, 1), (8, 0)]


def test_invalid_auction_counts_but_adds_no_amount(spark):
    lines = table(spark, "order_lines", [line("a", 1, 80, valid=0, cat1="Auctions")])
    row = features.segment_features(lines, table(spark, "luxury_skus", []), AS_OF).first()
    assert (row.auction_cnt_365, row.auction_amt_365) == (1, 0.0)


def test_peak_holding_same_day_only(spark):
    holdings = table(spark, "holdings", [
        dict(raw_acct="a", amount=money(60000), dt=d(3)), dict(raw_acct="a", amount=money(60000), dt=d(3)),
        dict(raw_acct="b", amount=money(60000), dt=d(3)), dict(raw_acct="b", amount=money(60000), dt=d(4)),
        dict(raw_acct="c", amount=None, dt=d(4))])
    assert [r.acct for r in tags.tag_peak_holding(holdings, AS_OF).collect()] == ["a"]
    peaks = {r.acct: r for r in tags.peak_daily_total(holdings, AS_OF).collect()}
    assert peaks["b"].peak_day == d(4) and peaks["c"].peak is None and peaks["c"].peak_day is None


def test_tied_scores_rank_by_account_and_bucket(spark):
    scores = spark.createDataFrame([(f"a{i}", 0.5) for i in (7, 3, 5, 1, 2, 6, 4)], "acct string, prob1 double")
    ranked = rank_buckets(global_rank(scores), k=5).orderBy("rn").collect()
    assert [r.acct for r in ranked] == [f"a{i}" for i in range(1, 8)]
    assert [r.bucket for r in ranked] == [1, 2, 3, 3, 4, 5, 5]


def _contact(spark, policy, with_traffic):
    ranked = spark.createDataFrame([("a", 0.9, 1)], "acct string, prob1 double, rn bigint")
    traffic = table(spark, "traffic", [dict(raw_acct="a", dt=d(40), province="X")] +
                    ([dict(raw_acct="a", dt=d(3), province="X")] if with_traffic else []))
    return lists.contact_list(ranked, table(spark, "bookings", []), traffic, AS_OF, policy).count()


def test_trafficless_account_kept_only_in_round3(spark):
    assert [_contact(spark, p, False) for p in (S.ROUND1, S.ROUND2, S.ROUND3)] == [0, 0, 1]
    assert [_contact(spark, p, True) for p in (S.ROUND1, S.ROUND2, S.ROUND3)] == [1, 1, 1]


def test_holdout_bookers(spark):
    eligible = spark.createDataFrame([("h",), ("p",), ("n",)], "acct string")
    bookings = table(spark, "bookings", [
        dict(raw_acct="h", booked_ts="2026-07-02 09:00:00"),
        dict(raw_acct="p", booked_ts="2026-07-02 09:00:00"), dict(raw_acct="p", booked_ts="2026-07-03"),
        dict(raw_acct="p", booked_ts="2026-06-01 10:00:00"),
        dict(raw_acct="x", booked_ts="N/A")])
    scoring = sorted(r.acct for r in population.scoring_population(eligible, bookings).collect())
    assert scoring == ["h", "n", "p"]  # p's latest booking is a holdout day too
    train = {r.acct: r.label for r in population.training_set(eligible, bookings, neg_rate=1.0).collect()}
    assert train == {"n": 0}  # holdout bookers are in neither class
    later = bookings.unionByName(table(spark, "bookings", [dict(raw_acct="h", booked_ts="2026-07-04 08:00:00")]))
    end = dt.date(2026, 7, 5)
    train = {r.acct: r.label for r in population.training_set(eligible, later, label_end=end, neg_rate=1.0).collect()}
    assert train == {"h": 1, "n": 0}
    scoring = sorted(r.acct for r in population.scoring_population(eligible, later, label_end=end).collect())
    assert scoring == ["n", "p"]


def test_double_booking_counts_once_per_day(spark):
    bookings = table(spark, "bookings", [dict(raw_acct="a", booked_ts="2026-07-02 10:00:00"),
                                         dict(raw_acct="a", booked_ts="2026-07-03 10:00:00"),
                                         dict(raw_acct="a", booked_ts="2026-07-03 11:00:00")])
    truth = population.holdout_truth(bookings, dt.date(2026, 7, 2), dt.date(2026, 7, 4))
    ranks = spark.createDataFrame([("a", 1)], "acct string, rn bigint")
    got = sorted((r.booked_day, r.bookers, r.hits) for r in measurement.recall_at_k(truth, {"ranked": ranks}, 10).collect())
    assert got == [(dt.date(2026, 7, 2), 1, 1), (dt.date(2026, 7, 3), 1, 1)]
    contacts = spark.createDataFrame([("a", 1)], "acct string, idx bigint")
    catalog = spark.createDataFrame([("a", "tag_app_active")], "acct string, tag string")
    row = measurement.tag_backtest(contacts, catalog, truth, ["tag_app_active"]).first()
    assert (row.size, row.bookers) == (1, 1)


def test_attribution_window(spark):
    day = S.CAMPAIGNS[0].send_day
    sends = table(spark, "sms_sends", [dict(raw_acct="a", task_id=S.CAMPAIGNS[0].task_id, status=1,
                                            send_ts=dt.datetime.combine(day, dt.time(9)), dt=day)])
    bookings = table(spark, "bookings", [
        dict(raw_acct="A ", channel="sms_ai", booked_ts=(day + dt.timedelta(days=k)).isoformat() + " 12:00:00")
        for k in (-1, 0, 2, 3)])
    row = {r.task_id: r for r in measurement.window_conversions(sends, bookings).collect()}[S.CAMPAIGNS[0].task_id]
    assert (row.delivered, row.converters, row.bookings) == (1, 1, 2)
    conv = {r.task_id: r for r in measurement.campaign_conversions(sends, bookings).collect()}
    assert conv[S.CAMPAIGNS[0].task_id].channel_bookings == 2


def test_short_pool_gives_smaller_disjoint_arms(spark):
    catalog = spark.createDataFrame([("a", "tag_app_active"), ("a", "tag_high_assets"), ("b", "tag_high_assets"),
                                     ("c", "tag_app_active"), ("d", "tag_app_active")], "acct string, tag string")
    pool = spark.createDataFrame([("d", 1), ("e", 2)], "acct string, rand_rank bigint")
    treated = spark.createDataFrame([("c", 1)], "acct string, idx bigint")
    arms = {r.acct: r.arm for r in audiences.control_arms(catalog, pool, treated, size=10).collect()}
    assert arms == {"a": 1, "b": 2, "d": 3, "e": 4}


def test_empty_audience_reports_zero(spark):
    empty = spark.createDataFrame([], "acct string")
    truth = spark.createDataFrame([], "acct string, booked_day date")
    rows = measurement.audience_backtest({"x": empty}, truth).collect()
    assert [(r.arm, r.size, r.bookers) for r in rows] == [("x", 0, 0)]
    ov = measurement.audience_overlap(empty, empty).first()
    assert (ov.size_a, ov.in_b, ov.share) == (0, 0, None)


def test_ip_region_bounds(spark):
    ranges = table(spark, "ip_ranges", [dict(lo=167772160, hi=167837695, region="Calder"),  # 10.0.0.0-10.0.255.255
                                        dict(lo=167837696, hi=167903231, region="Other")])
    events = table(spark, "finance_events", [
        dict(raw_acct=a, kind="login", ip=ip, ts=ts(2), dt=d(2)) for a, ip in
        [("a", "10.0.255.255"), ("b", "10.1.0.0"), ("c", "10.0.0.256"), ("d", "unknown"), ("e", ""),
         ("f", "10.0.3.4 ")]])
    assert [r.acct for r in tags.tag_ip_region(events, ranges, AS_OF).collect()] == ["a"]


def test_compound_tags(spark):
    events = table(spark, "finance_events", [
        dict(raw_acct="a", kind="login", ts=ts(15), dt=d(15)),
        dict(raw_acct="a", kind="asset_estimate", amount=money(500000), ts=ts(30), dt=d(30)),
        dict(raw_acct="b", kind="login", ts=ts(16), dt=d(16)),
        dict(raw_acct="b", kind="asset_estimate", amount=money(900000), ts=ts(2), dt=d(2)),
        dict(raw_acct="c", kind="login", ts=ts(3), dt=d(3)),
        dict(raw_acct="c", kind="asset_estimate", amount=money(499999.99), ts=ts(2), dt=d(2)),
    ])
    assert [r.acct for r in tags.tag_login_high_assets(events, AS_OF).collect()] == ["a"]
    trades = table(spark, "fin_trades", [
        dict(raw_acct="c", product_line="cash", tx_type="purch", trade_ts=ts(5), amount=money(200), dt=d(1)),
        dict(raw_acct="c", product_line="cash", tx_type="purch", trade_ts=ts(30), amount=money(50), dt=d(1)),
        dict(raw_acct="c", product_line="cash", tx_type="purch", trade_ts=ts(31), amount=money(900), dt=d(1)),
        dict(raw_acct="a", product_line="cash", tx_type="purch", trade_ts=ts(5), amount=money(300), dt=d(1)),
        dict(raw_acct="b", product_line="cash", tx_type="PURCH", trade_ts=ts(5), amount=money(300), dt=d(1)),
    ])
    assert [r.acct for r in tags.tag_cash_contributor(trades, events, AS_OF).collect()] == ["c"]


def test_custom_event_tag_specs(spark):
    events = table(spark, "finance_events", [
        dict(raw_acct="a", kind="login", ts=ts(3), dt=d(3)), dict(raw_acct="b", kind="login", ts=ts(20), dt=d(20)),
        dict(raw_acct="b", kind="wealth_search", ts=ts(2), dt=d(2))])
    specs = [tags.EventTag("login_7d", "login", 7), tags.EventTag("login_30d", "login", 30),
             tags.EventTag("search_7d", "wealth_search", 7)]
    got = sorted(tuple(r) for r in tags.event_tags(events, AS_OF, specs).collect())
    assert got == [("a", "login_30d"), ("a", "login_7d"), ("b", "login_30d"), ("b", "search_7d")]


def test_treatments_on_hand_built_lists(spark):
    contacts = spark.createDataFrame([(f"a{i}", i) for i in range(1, 7)], "acct string, idx bigint")
    catalog = spark.createDataFrame(
        [(f"a{i}", "tag_app_active") for i in (1, 2, 3, 4, 6)] + [(f"a{i}", "tag_high_assets") for i in (2, 3, 4, 5, 6)]
        + [("a1", "tag_fund_plan"), ("a5", "tag_peak_holding"), ("a6", "tag_stock_click")], "acct string, tag string")
    sends = table(spark, "sms_sends", [dict(raw_acct=" A2", task_id=S.FIRST_CAMPAIGN_TASK, status=0,
                                            send_ts=ts(1), dt=d(1))])
    best = audiences.treatment_all_tags(contacts, catalog, sends, k=2).collect()
    assert sorted((r.acct, r.idx) for r in best) == [("a3", 3), ("a4", 4)]
    any_tag = sorted(r.acct for r in audiences.treatment_any_tag(contacts, catalog, sends).collect())
    assert any_tag == ["a1", "a5", "a6"]
