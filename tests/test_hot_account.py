"""Order measures with one account holding a third of all lines, against plain Python.

The lines are made up by the test: many orders of one hot account, repeated
lines, invalid and cancelled lines, NULL orders and blank keys.
"""

import random
from collections import defaultdict

from audience_engine.plans import features
from tables import AS_OF, line, table


def _lines():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        acct = " HOT " if i % 3 == 0 else rng.choice(["a", "B", "c ", "", None, "d\t"])
        order = None if i % 97 == 0 else rng.randrange(400)
        row = line(acct, order, rng.randrange(1, 5000) / 100, n_days=rng.randrange(0, 800),
                   valid=rng.choice([1, 1, 1, 0, None]), cancel_flag=rng.choice([0, 1]))
        rows.append(row)
        if i % 50 == 0:
            rows.append(dict(row))
    return rows


def _expected(rows, h):
    out = defaultdict(lambda: dict(amt=0.0, orders=set(), lines=0, valid=0, invalid=0, cancel=0, good=[]))
    for r in rows:
        key = (r["raw_acct"] or "").strip(" ").lower()
        days = (AS_OF - r["order_date"]).days
        if not key or not (1 <= days <= h):
            continue
        e = out[key]
        valid = r["valid_flag"] == 1
        e["lines"] += 1
        e["valid" if valid else "invalid"] += 1
        e["cancel"] += r["cancel_flag"] == 1
        e["amt"] += float(r["paid"]) if valid else 0.0
        e["good"].append(float(r["paid"]) if valid else 0.0)
        if r["parent_order_id"] is not None:
            e["orders"].add(r["parent_order_id"])
    return out


def test_order_totals_with_a_hot_account(spark):
    rows = _lines()
    lines = table(spark, "order_lines", rows)
    lux = table(spark, "luxury_skus", [])
    for h in (365, 1825):
        got = {r.acct: r for r in features.order_totals(lines, lux, AS_OF, h).collect()}
        want = _expected(rows, h)
        assert set(got) == set(want)
        for acct, e in want.items():
            g = got[acct]
            assert abs(g.order_amt - e["amt"]) < 1e-6
            assert g.order_cnt == len(e["orders"])
            assert (g.valid_cnt, g.invalid_cnt, g.cancel_cnt) == (e["valid"], e["invalid"], e["cancel"])
            assert abs(g.goods_mean - sum(e["good"]) / len(e["good"])) < 1e-6
            assert abs(g.goods_max - max(e["good"])) < 1e-9
    assert got["hot"].valid_cnt + got["hot"].invalid_cnt > len(rows) // 4
