"""Properties of the random and ranked jobs over the generated tables."""

import math
import os

from pyspark.sql import functions as F

from audience_engine import jobs
from audience_engine.operators.ranking import global_rank, random_rank
from audience_engine.plans import audiences


def _root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ranks_are_a_permutation(spark, data_dir):
    df = jobs.random_rank(spark, _root(data_dir))
    n = df.count()
    assert sorted(r.rand_rank for r in df.collect()) == list(range(1, n + 1))


def test_random_rank_depends_on_seed(spark, data_dir):
    pop = jobs.scoring_population(spark, _root(data_dir))
    a = {r.acct: r.rand_rank for r in random_rank(pop, seed=1).collect()}
    b = {r.acct: r.rand_rank for r in random_rank(pop, seed=2).collect()}
    assert a != b and sorted(a.values()) == sorted(b.values())


def test_global_rank_matches_across_partitionings(spark):
    scores = spark.range(5000).select(F.col("id").cast("string").alias("acct"),
                                      (F.col("id") % 17 / 17.0).alias("prob1"))
    a = {r.acct: r.rn for r in global_rank(scores, num_partitions=3).collect()}
    b = {r.acct: r.rn for r in global_rank(scores.repartition(7), num_partitions=11).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


def test_control_arms_disjoint_and_apart_from_treatments(spark, data_dir):
    root = _root(data_dir)
    any_tag, all_tags, controls = jobs._round2_arms(spark, root)
    rows = controls.collect()
    accts = [r.acct for r in rows]
    assert len(accts) == len(set(accts))
    treated = {r.acct for r in any_tag.collect()} | {r.acct for r in all_tags.collect()}
    assert not treated & set(accts)


def test_shards_cover_and_unpack(spark, data_dir):
    audience = jobs.tiered_audience(spark, _root(data_dir))
    packed = audiences.packed_shards(audience, k=3)
    back = audiences.unpack_shards(packed).collect()
    assert sorted(r.acct for r in back) == sorted(r.acct for r in audience.collect())
    for row in packed.collect():
        parts = row.packed.split("&,")
        assert parts == sorted(parts) and len(parts) == row.n


def test_holdout_accounts_never_train(spark, data_dir):
    root = _root(data_dir)
    train = {r.acct for r in jobs.training_set(spark, root).collect()}
    truth = jobs.holdout_truth(spark, root)
    latest = jobs.latest_booking(spark, root).where(F.col("latest_day").isin(list(jobs.S.HOLDOUT_DAYS)))
    assert not train & {r.acct for r in latest.join(truth, "acct", "left_semi").collect()}


def test_sample_sizes_within_bounds(spark, data_dir):
    root = _root(data_dir)
    n = jobs.eligible_population(spark, root).count()
    k = jobs.sample_fraction(spark, root).count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    high = jobs.tag_high_assets(spark, root).count()
    assert jobs.sample_exact(spark, root).count() == min(1000, high)
    split = jobs.split_train_test(spark, root)
    assert split.count() == jobs.training_set(spark, root).count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = _root(data_dir)
    before = sorted(tuple(r) for r in jobs.feature_matrix(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(tuple(r) for r in jobs.feature_matrix(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_wide_segment_features_agree_with_long_price_stats(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    wide = {r.acct: r for r in jobs.segment_features(spark, root).collect()}
    checked = 0
    for r in jobs.segment_price_stats(spark, root).collect():
        w = wide[r.acct]
        assert abs(getattr(w, f"{r.segment}_amt_365") - r.amt) < 1e-6
        assert getattr(w, f"{r.segment}_cnt_365") == r.cnt
        for wide_col, value in (("max_price", r.max_price), ("mean_price", r.mean_price)):
            got = getattr(w, f"{r.segment}_{wide_col}_365")
            assert (got is None and value is None) or abs(got - value) < 1e-6
        checked += 1
    assert checked > 0


def test_feature_matrix_has_no_nulls_and_one_row_per_account(spark, data_dir):
    matrix = jobs.feature_matrix(spark, os.path.join(data_dir, "odd"))
    nulls = matrix.selectExpr(*[f"count_if(`{c}` IS NULL) AS `{c}`" for c in matrix.columns]).first()
    assert all(v == 0 for v in nulls.asDict().values())
    assert matrix.count() == matrix.select("acct").distinct().count() > 0
