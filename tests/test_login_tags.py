"""Tags on logins, searches and cash trades, on hand-built rows."""

from audience_engine.plans import measurement, tags
from tables import AS_OF, d, money, table


def accounts(df):
    return sorted(r["acct"] for r in df.collect())


def event(acct, kind, days, amount=None):
    return dict(raw_acct=acct, kind=kind, dt=d(days), amount=None if amount is None else money(amount))


def test_login_search_and_cash_tags(spark):
    events = table(spark, "finance_events", [
        event(" A ", "login", 15), event("b", "login", 16), event("c", "app_open", 1), event("a", "login", 1),
        event("s", "wealth_search", 30), event("s", "asset_estimate", 1, 500_000),
        event("t", "wealth_search", 2), event("t", "asset_estimate", 2, 499_999), event("t", "asset_estimate", 3)])
    holdings = table(spark, "holdings", [
        dict(raw_acct="a", product_id=1, amount=money(300_000), dt=d(9)),
        dict(raw_acct="a", product_id=2, amount=money(200_000), dt=d(9)),
        dict(raw_acct="b", product_id=1, amount=money(900_000), dt=d(9))])
    trades = table(spark, "fin_trades", [
        dict(raw_acct="x", product_line="cash", dt=d(1)), dict(raw_acct="X", product_line="cash", dt=d(1)),
        dict(raw_acct="y", product_line="cash", dt=d(2)), dict(raw_acct="z", product_line="fund", dt=d(1))])
    assert accounts(tags.tag_login_recent(events, AS_OF)) == ["a"]
    assert accounts(tags.tag_login_peak_holding(events, holdings, AS_OF)) == ["a"]
    assert accounts(tags.tag_search_high_assets(events, AS_OF)) == ["s"]
    assert accounts(tags.tag_cash_trades(trades, AS_OF)) == ["x"]


def test_bucket_response_has_a_total_for_an_empty_list(spark):
    empty = spark.createDataFrame([], "group_no int, is_visitor int")
    assert [tuple(r) for r in measurement.bucket_response(empty).collect()] == [(None, 0, 0)]


def test_address_with_a_line_break_is_no_address(spark):
    rows = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",)], "ip string")
    assert [r[0] for r in rows.select(tags.ipv4_number("ip")).collect()] == [16909060, None]
