"""Reusable operators on small inputs built by the tests."""

from audience_engine.operators import joins, sets
from audience_engine.operators.sampling import random_shards, sample_about, top_k
from audience_engine.operators.shaping import (
    distinct_accounts, fill_defaults, pack_keys, project_columns, rank_cutoff, score_cutoff, total_above,
)


def test_project_and_defaults(spark):
    df = spark.createDataFrame([("a", None, 2.0), ("b", 3, None)], "acct string, n int, x double")
    out = project_columns(df, drop=["x"], constants={"label": 1}, rename={"n": "count"})
    assert out.columns == ["acct", "count", "label"]
    filled = fill_defaults(df, {"n": -1, "x": 0.0}, casts={"n": "bigint"})
    assert sorted(tuple(r) for r in filled.collect()) == [("a", -1, 2.0), ("b", 3, 0.0)]
    assert dict(filled.dtypes)["n"] == "bigint"


def test_cutoffs_and_totals(spark):
    df = spark.createDataFrame([("a", 0.4, 1, 30.0), ("b", 0.41, 2, 20.0), ("a", 0.4, 1, 15.0)],
                               "acct string, prob1 double, idx bigint, amount double")
    assert [r.acct for r in score_cutoff(df, 0.40).collect()] == ["b"]
    assert rank_cutoff(df, 1).count() == 2
    assert [r.acct for r in total_above(df, "amount", 40).collect()] == ["a"]
    assert distinct_accounts(df).count() == 2


def test_pack_keys_sorted_by_code_point(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "B"), (1, "a"), (2, "　z")], "g int, acct string")
    got = {r.g: r.packed for r in pack_keys(df, "g").collect()}
    assert got == {1: "B&,a&,b", 2: "　z"}


def test_set_operations(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",)], "acct string")
    b = spark.createDataFrame([("y",), ("z",)], "acct string")
    assert sorted(r.acct for r in sets.any_of(a, b).collect()) == ["x", "y", "z"]
    assert [r.acct for r in sets.all_of(a, b).collect()] == ["y"]
    assert [r.acct for r in sets.difference(a, b).collect()] == ["x"]
    assert sets.union_all(a, b).count() == 5
    assert [r.acct for r in joins.exclude_members(a.distinct(), b).collect()] == ["x"]
    flagged = {r.acct: r.m for r in joins.membership_flag(a.distinct(), b, "m").collect()}
    assert flagged == {"x": 0, "y": 1}


def test_samples_and_shards(spark):
    df = spark.range(1000).selectExpr("CAST(id AS STRING) AS acct", "id AS idx")
    assert sample_about(df, 2000).count() == 1000
    n = sample_about(df, 100).count()
    assert abs(n - 100) <= 5 * (100 * 0.9) ** 0.5
    first = [r.acct for r in top_k(df, 3, by="idx").collect()]
    assert first == ["0", "1", "2"]
    shards = random_shards(df, 4)
    assert shards.where("shard < 1 OR shard > 4").count() == 0 and shards.count() == 1000


def test_repeat_recipients(spark):
    sends = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 1)], "acct string, task_id bigint")
    assert [r.acct for r in joins.repeat_recipients(sends, 1, 2).collect()] == ["a"]
