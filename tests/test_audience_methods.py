"""Stored activity, tag sets, matched controls, calibration, delivery effects and exact ranks on small rows made up for the tests."""

import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from audience_engine.operators.ranking import rank_within, values_at_ranks
from audience_engine.operators.sampling import first_drawn, sample_exact
from audience_engine.plans import activity, audiences, calibration, effects, intervals, tag_sets, tags
from audience_engine.settings import Campaign
from audience_engine.sources.tables import Tables
from tables import AS_OF, d, money, table

RANDOM = random.Random(4)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_moves_on_day_by_day(spark, data_dir, scratch):
    events = Tables(spark, os.path.join(data_dir, "odd")).finance_events.cache()
    for ago in (3, 2, 1, 1, 0):  # the second last day comes twice
        moved = activity.stored_history(events, scratch, d(ago))
    want = rows(activity.build_history(events, AS_OF))
    assert rows(moved) == want and want
    # Only the new day is read: an event of an older day that is added later changes nothing.
    late = table(spark, "finance_events", [dict(raw_acct="late", kind="login", dt=d(5))])
    assert rows(activity.stored_history(events.unionByName(late), scratch, AS_OF)) == want
    windows = activity.build_history(events, AS_OF).where("kind = 'login'").where(activity.active_within(15))
    assert rows(windows.select("acct")) == rows(tags.tag_login_recent(events, AS_OF))


def test_history_holds_the_edges_of_the_year(spark):
    events = table(spark, "finance_events", [dict(raw_acct=a, kind="login", dt=d(n)) for a, n in
                                             [("A ", 1), ("a", 365), ("a", 60), ("a", 61), ("b", 366), ("c", 0), ("", 3)]])
    (row,) = activity.build_history(events, AS_OF).collect()
    assert [i + 1 for i, x in enumerate(row.history) if x == "1"] == [1, 60, 61, 365]
    assert (row.acct, len(row.history), row.active_days, row.last_day) == ("a", 365, 4, d(1))


def test_tag_sets_equal_brute_force(spark):
    held = {f"a{i}": {t for t, p in zip("dcba", (0.9, 0.5, 0.3, 0.02)) if RANDOM.random() < p} for i in range(300)}
    catalog = spark.createDataFrame([(a, t) for a, ts in held.items() for t in ts], "acct string, tag string")
    booked = {f"a{i}" for i in range(0, 300, 7)}
    truth = spark.createDataFrame([(a,) for a in booked for _ in range(2)], "acct string")
    tagged, want = [a for a in held if held[a]], []
    for size in range(1, 5):
        for tag_set in itertools.combinations("abcd", size):
            own = [a for a in tagged if held[a] >= set(tag_set)]
            if own and len(own) * 100 >= 3 * len(tagged):
                bookers = len(booked.intersection(own))
                want.append((",".join(tag_set), size, len(own), bookers, bookers / len(own)))
    assert rows(tag_sets.frequent_tag_sets(catalog, truth, least_percent=3)) == sorted(want, key=str)
    assert tag_sets.frequent_tag_sets(catalog.where("tag = 'x'"), truth).collect() == []


def test_controls_lie_in_the_same_bands(spark):
    def accounts(name, n):
        return [(f"{name}{i}", RANDOM.choice([0, 1, 2]), RANDOM.choice([None, 0.0, 1000.0])) for i in range(n)]

    treated, pool = accounts("t", 60), accounts("p", 70) + [("alone", 9, None)]
    schema = "acct string, x int, y double"
    got = audiences.matched_controls(spark.createDataFrame(treated, schema), spark.createDataFrame(pool, schema), ["x", "y"])
    got, bands = got.collect(), {a: (x, y) for a, x, y in treated + pool}
    used = [r.control for r in got if r.control]
    assert len(got) == 60 and len(used) == len(set(used))
    assert all(bands[r.acct] == (r.x, r.y) == bands[r.control or r.acct] for r in got)
    for band in set(bands.values()):
        sides = [sum((x, y) == band for _, x, y in side) for side in (treated, pool)]
        assert sum(bands[c] == band for c in used) == min(sides)


def test_rates_never_fall_and_match_bookers(spark):
    scores = [(f"a{i}", round(RANDOM.random(), 2)) for i in range(500)]
    booked = {a for a, p in scores if RANDOM.random() < p * p}
    got = calibration.calibrated_scores(spark.createDataFrame(scores, "acct string, prob1 double"),
                                        spark.createDataFrame([(a,) for a in booked], "acct string")).collect()
    # Pool neighbouring scores until their rates rise.
    blocks = []
    for score in sorted({p for _, p in scores}):
        own = [a in booked for a, p in scores if p == score]
        blocks.append([sum(own), len(own), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    want = {score: hits / n for hits, n, covered in blocks for score in covered}
    assert len(got) == 500 and all(abs(r.rate - want[r.prob1]) < 1e-9 for r in got)


def test_delivery_effect_compares_like_with_like(spark):
    day, sends, bookings, events = d(-10), [], [], []
    for i in range(2400):
        active, reached, acct = i % 2, i % 3 > 0, f"a{i}"
        sends.append(dict(raw_acct=acct, task_id=1, status=int(reached), dt=day))
        if i % 4 == 0:
            sends.append(dict(raw_acct=acct, task_id=2, status=1, dt=d(1)))
        if active:
            events.append(dict(raw_acct=acct, kind="app_open", dt=d(-9)))
        if RANDOM.random() < 0.1 + 0.3 * active + 0.2 * reached:
            bookings.append(dict(raw_acct=acct, channel="app", booked_ts=f"{d(-11)} 10:00:00"))
    sends.append(dict(raw_acct="pending", task_id=1, status=2, dt=day))
    got = effects.delivery_effect(table(spark, "sms_sends", sends), table(spark, "bookings", bookings),
                                  table(spark, "finance_events", events), [Campaign(1, day), Campaign(3, day)]).collect()
    one, none = sorted(got)
    assert (one.reached, one.failed) == (1600, 800) and tuple(none) == (3, 0, 0, *[None] * 5)
    # The same with every account drawn anew, one redraw after the other.
    booked = {b["raw_acct"] for b in bookings}
    people = np.array([[2 * (i % 2) + (i % 4 == 0), i % 3 > 0, f"a{i}" in booked] for i in range(2400)])

    def extra(p):
        groups = [p[p[:, 0] == g] for g in np.unique(p[:, 0])]
        reached = [g[g[:, 1] == 1][:, 2] for g in groups]
        return (sum(r.sum() for r in reached) - sum(g[g[:, 1] == 0][:, 2].mean() * len(r) for g, r in zip(groups, reached))
                ) / sum(map(len, reached))

    draw = np.random.default_rng(1)
    lo, hi = np.quantile([extra(people[draw.integers(0, 2400, 2400)]) for _ in range(2000)], (0.025, 0.975))
    assert abs(one.extra - extra(people)) < 1e-9
    assert abs(one.lo - lo) < (hi - lo) / 20 and abs(one.hi - hi) < (hi - lo) / 20


def test_ranks_of_groups_and_exact_edges(spark):
    df = spark.createDataFrame([(f"a{i:03}", i % 3 or None, float(i // 4)) for i in range(200)], "acct string, g int, v double")
    for group in (None, 1, 2):
        own = rank_within(df, ["g"], [F.desc("v"), F.col("acct")]).where(F.col("g").eqNullSafe(F.lit(group)))
        assert [r.rn for r in own.orderBy(F.desc("v"), "acct").collect()] == list(range(1, own.count() + 1))
    assert values_at_ranks(df, "v", [1, 4, 5, 200, 201]) == [49.0, 49.0, 48.0, 0.0, None]
    assert sample_exact(df, 20).count() == 20 and sample_exact(df, 201).count() == 200
    spread = df.withColumn("u", F.lit(0.999) - F.rand(1) / 1000)  # a bound by chance leaves too few here
    assert first_drawn(spread, 10, "u").count() == 10


def test_holding_bands_end_where_the_share_does(spark):
    rows_ = [dict(raw_acct=f"h{i}", amount=money(max(1, 200 - i)), dt=d(2)) for i in range(200)]
    rows_ += [dict(raw_acct="h150", amount=money(900), dt=d(3)), dict(raw_acct="h3", amount=None, dt=d(2)),
              dict(raw_acct="gone", amount=money(900), dt=d(3)), dict(raw_acct="gone", amount=money(0), dt=d(2))]
    got = {r.acct: r.band for r in tags.holding_bands(table(spark, "holdings", rows_), AS_OF).collect()}
    assert got == {f"h{i}": 1 if i < 2 else 2 if i < 10 else 3 if i < 20 else 4 for i in range(40)}


def test_backtest_intervals_agree_with_redrawn_accounts(spark):
    accounts = [f"a{i}" for i in range(600)]
    held = {"all": accounts, "few": accounts[:150], "half": accounts[100:400], "none": []}
    booked = {a for i, a in enumerate(accounts) if i % (3 if i < 150 else 10) == 0}
    members = spark.createDataFrame([(a, part) for part, own in held.items() for a in own] + [("a1", "all"), ("a1", "other")],
                                    "acct string, part string")
    truth = spark.createDataFrame([(a,) for a in [*booked, "a0", "elsewhere"]], "acct string")
    found = intervals.backtest_intervals(members, truth, list(held), against="all")
    got = {r["part"]: r for r in found.collect()}

    drawn = np.random.default_rng(1).poisson(1, (4_000, len(accounts)))
    outcome = np.array([a in booked for a in accounts])

    def rates(part):
        own = np.isin(accounts, held[part])
        return (drawn * (own & outcome)).sum(axis=1) / (drawn * own).sum(axis=1)

    for part in ("all", "few", "half"):
        own = set(held[part])
        assert (got[part]["size"], got[part]["bookers"]) == (len(own), len(own & booked))
        for name, values in (("rate", rates(part)), ("extra", rates(part) - rates("all"))):
            want = np.quantile(values, intervals.MIDDLE)
            assert np.allclose([got[part][f"{name}_lo"], got[part][f"{name}_hi"]], want, atol=0.012)
    assert got["few"]["extra_lo"] > 0 == got["all"]["extra_hi"]
    assert tuple(got["none"])[1:] == (0, 0) + (None,) * 6
    assert rows(intervals.backtest_intervals(members.repartition(7), truth, list(held), against="all")) == rows(found)
    empty = intervals.backtest_intervals(members.limit(0), truth.limit(0), ["x"], against="x")
    assert rows(empty) == [("x", 0, 0) + (None,) * 6]
