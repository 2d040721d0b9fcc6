"""Contact pressure, attribution, packs, persons, tiers and gains, on hand-built rows."""

import datetime as dt

from audience_engine.plans import audiences, lists, measurement, pressure
from audience_engine.settings import Campaign
from tables import AS_OF, table

DAY = dt.date(2026, 8, 3)


def send(acct, task, days_before, status=1, hour=9):
    day = DAY - dt.timedelta(days=days_before)
    return dict(raw_acct=acct, task_id=task, status=status, dt=day, send_ts=dt.datetime.combine(day, dt.time(hour)))


def booking(acct, day, token=None):
    return dict(raw_acct=acct, channel="web", booked_ts=day if isinstance(day, str) else f"{day} 12:00:00",
                contact_token=token)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_frequency_cap_counts_campaigns_not_sends(spark):
    sends = table(spark, "sms_sends", [
        send(" A", 1, 1), send("a", 1, 2), send("a", 2, 30, status=0), send("b", 1, 1), send("b", 1, 1),
        send("c", 1, 31), send("c", 2, 1), send("d", 1, 0), send("d", 2, 1), send(None, 1, 1), send(" ", 2, 1)])
    assert rows(pressure.contact_frequency_cap(sends, DAY)) == [("a", 2, DAY - dt.timedelta(days=1))]
    assert {r[0] for r in rows(pressure.contact_frequency_cap(sends, DAY, n=0))} == {"a", "b", "c", "d"}


def test_fatigue_looks_back_from_each_send_day(spark):
    sends = table(spark, "sms_sends", [
        send("a", 9, 0), send("a", 9, 0), send("a", 1, 1, status=0), send("a", 2, 30), send("a", 3, 31), send("a", 9, 5),
        send("b", 9, 0), send("c", 9, 0, status=0)])
    bookings = table(spark, "bookings", [booking("A ", DAY + dt.timedelta(days=2)), booking("a", DAY),
                                         booking("b", DAY + dt.timedelta(days=3)), booking("b", "soon")])
    found = pressure.contact_fatigue(sends, bookings, [Campaign(9, DAY)])
    assert rows(found) == [(9, 0, 1, 0, 0.0), (9, 2, 1, 1, 1.0)]


def test_a_booking_goes_to_the_latest_message(spark):
    sends = table(spark, "sms_sends", [
        send("a", 1, 2), send("a", 2, 1), send("a", 3, 1), send("a", 4, 0, status=0), send("a", 5, 3)])
    bookings = table(spark, "bookings", [booking("a", DAY), booking(" A", DAY), booking("b", DAY), booking("b", "?")])
    assert rows(pressure.booking_attribution(sends, bookings)) == [("a", DAY, 2, 3, 3), ("b", DAY, 1, None, 0)]


def test_packs_are_bounded_and_hold_every_account_once(spark):
    audience = spark.createDataFrame([(f"u{i:03}",) for i in range(25)] + [("u001",)], "acct string")
    packs = audiences.delivery_packs(audience, size=10).collect()
    assert sorted(p["pack"] for p in packs) == [1, 2, 3] and all(1 <= p["n"] <= 10 for p in packs)
    assert sorted(a for p in packs for a in p["packed"].split("&,")) == [f"u{i:03}" for i in range(25)]
    assert audiences.delivery_packs(audience.limit(0)).count() == 0


def test_linked_accounts_get_one_message(spark):
    profiles = table(spark, "profiles", [
        dict(raw_acct=a, contact_token=t, dt=AS_OF) for a, t in
        [("d", "x"), ("C", "x"), ("c", "y"), ("e", " "), ("f", " "), ("null", "x"), ("null", "z"), ("g", "z"), ("h", None)]])
    bookings = table(spark, "bookings", [booking("b", DAY, "y")])
    contacts = spark.createDataFrame([(1, "d"), (2, "c"), (3, "e"), (4, "f"), (5, "g"), (6, "new")], "idx int, acct string")
    found = rows(lists.one_message_per_person(contacts, profiles, bookings))
    assert found == [("c", "b", 2, 0), ("d", "b", 2, 1), ("e", "e", 1, 1), ("f", "f", 1, 1), ("g", "g", 1, 1),
                     ("new", "new", 1, 1)]


def test_tier_backtest_keeps_explored_accounts_apart(spark):
    contacts = spark.createDataFrame([(i, a) for i, a in enumerate("abcd", 1)], "idx int, acct string")
    catalog = spark.createDataFrame([("a", "t"), ("a", "u"), ("b", "u"), ("c", "t"), ("z", "t")], "acct string, tag string")
    audience = spark.createDataFrame([("a",), ("b",), ("d",)], "acct string")
    days = (DAY, DAY + dt.timedelta(days=1))
    truth = spark.createDataFrame([("a", days[0]), ("a", days[1]), ("b", days[1]), ("d", days[0])],
                                  "acct string, booked_day date")
    parts = {"first": (("t",), 2), "all": (("u",), None), "none": (("v",), None)}
    found = measurement.tier_backtest(contacts, catalog, audience, truth, parts, ["first", "all"], days)
    assert rows(found) == [("all", 2, 1, 2, 0, 0), ("audience", 2, 1, 2, 1, 1), ("first", 1, 1, 1, 0, 0),
                           ("none", 0, 0, 0, 0, 0)]
    nobody = measurement.tier_backtest(contacts.limit(0), catalog, audience.limit(0), truth, parts, ["first", "all"], days)
    assert {r[1:] for r in rows(nobody)} == {(0, 0, 0, 0, 0)} and nobody.count() == 4


def test_gains_end_at_one(spark):
    ranked = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 2)], "acct string, bucket int")
    truth = spark.createDataFrame([("a", DAY), ("a", AS_OF), ("b", DAY), ("c", DAY), ("x", DAY)],
                                  "acct string, booked_day date")
    assert [tuple(round(x, 3) for x in r) for r in rows(measurement.model_gains(ranked, truth))] == [
        (1, 2, 2, 0.667, 1.333), (2, 2, 1, 1.0, 0.667)]
    assert {tuple(r[3:]) for r in rows(measurement.model_gains(ranked, truth.limit(0)))} == {(None, None)}
