"""Arm balance and feature drift, on hand-built rows."""

import math

from audience_engine.plans import checks


def test_arm_shares_add_up(spark):
    def accounts(names):
        return spark.createDataFrame([(n,) for n in names], "acct string")

    found = checks.arm_balance(
        {"a": accounts("xy"), "b": accounts("yz"), "c": accounts("")},
        spark.createDataFrame([("x", 0.05), ("y", 0.99)], "acct string, prob1 double"),
        spark.createDataFrame([("x", -1.0), ("y", 1000.0)], "acct string, order_amt double"),
        spark.createDataFrame([("x", 10), ("z", -1)], "acct string, user_lv_cd int")).collect()
    shares = {(r["measure"], r["band"]): (r["a"], r["b"]) for r in found}
    assert len(found) == len(shares) == 11 + 7 + 12 and {r["c"] for r in found} == {None}
    assert {k: v for k, v in shares.items() if v != (0, 0)} == {
        ("score", 0): (.5, 0), ("score", 9): (.5, .5), ("score", None): (0, .5), ("spend", None): (.5, .5),
        ("spend", 1000): (.5, .5), ("level", 10): (.5, 0), ("level", -1): (0, .5), ("level", None): (.5, .5)}


def test_drift_compares_bands_of_magnitude(spark):
    schema = "acct string, same double, moved double, gone double"
    before = spark.createDataFrame([("a", 0.0, 9.99, 1.0), ("b", -5.0, 0.5, None)], schema)
    now = spark.createDataFrame([("a", -1.0, 10.0, None), ("c", 0.0, 0.1, None)], schema)
    found = {r["feature"]: tuple(r)[1:] for r in checks.feature_drift([before], [now]).collect()}
    assert found["same"] == (2, 2, -2.5, -0.5, 0.0)
    assert found["gone"] == (1, 0, 1.0, None, None)
    assert math.isclose(found["moved"][4], 2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001))
    assert [tuple(r)[1:] for r in checks.feature_drift([before.limit(0)], [now.limit(0)]).collect()] == [
        (0, 0, None, None, None)] * 3
