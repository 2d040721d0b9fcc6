"""Model tests on a planted signal (made-up features built by the test)."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from audience_engine import jobs
from audience_engine.plans import features, model
from audience_engine.settings import ModelSettings
from tables import d, line, money, table, ts

FAST = ModelSettings(trees=10, depth=3)


def _planted(spark, n=400):
    df = spark.range(n).select(
        F.concat(F.lit("u"), F.col("id").cast("string")).alias("acct"),
        (F.col("id") % 10).cast("double").alias("signal"),
        ((F.col("id") * 7919) % 13).cast("double").alias("noise_a"),
        ((F.col("id") * 104729) % 11).cast("double").alias("noise_b"))
    return df.withColumn("label", (F.col("signal") >= 5).cast("int"))


def test_planted_feature_ranks_first(spark):
    data = _planted(spark)
    names = model.feature_names(data)
    assert names == ["signal", "noise_a", "noise_b"]
    fitted = model.train_propensity(data, names, FAST)
    imp = model.feature_importance(fitted, names).orderBy("rank").collect()
    assert imp[0].feature == "signal" and imp[0].rank == 1
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    check = model.check_model(fitted, data).first()
    assert check.auc > 0.95 and check.rows == 400


def test_saved_model_scores_the_same(spark, scratch):
    data = _planted(spark, 200)
    names = model.feature_names(data)
    fitted = model.train_propensity(data, names, FAST)
    path = model.save_model(fitted, scratch + "/m")
    a = sorted(tuple(r) for r in model.score_accounts(fitted, data).collect())
    b = sorted(tuple(r) for r in model.score_accounts(model.load_model(path), data).collect())
    assert a == b
    assert all(abs(r[2] + r[3] - 1) < 1e-9 and r[1] == int(r[3] > r[2]) for r in a)


def test_exact_auc_counts_ties_half(spark):
    rows = [("a", 0.9, 1), ("b", 0.5, 1), ("c", 0.5, 0), ("d", 0.1, 0)]
    df = spark.createDataFrame(rows, "acct string, prob1 double, label int")
    got = model.roc_auc(df).first()
    assert (got.positives, got.negatives) == (2, 2) and abs(got.auc - 0.875) < 1e-12
    one_class = model.roc_auc(df.where("label = 1")).first()
    assert one_class.auc is None


def test_cross_validation_folds_cover_rows(spark):
    data = _planted(spark, 200)
    folds = model.cross_validate(data, model.feature_names(data), 5, FAST).collect()
    assert sum(r.rows for r in folds) == 200 and sorted(r.fold for r in folds) == [1, 2, 3, 4, 5]


def test_minmax_scale_range(spark):
    data = _planted(spark, 50).drop("label")
    scaled = model.minmax_scale(data).agg(*[F.min(c).alias(f"lo_{c}") for c in ("signal", "noise_a")],
                                          *[F.max(c).alias(f"hi_{c}") for c in ("signal", "noise_a")]).first()
    assert scaled.lo_signal == 0.0 and scaled.hi_signal == 1.0 and scaled.hi_noise_a == 1.0


def test_single_class_training_is_rejected(spark):
    data = _planted(spark, 20).where("label = 1")
    with pytest.raises(ValueError, match="both labels"):
        model.train_propensity(data, model.feature_names(data), FAST)


def test_training_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(model, "TRAINING_ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(model, "propensity_pipeline", lambda *_: SimpleNamespace(fit=lambda rows: rows))
    data = _planted(spark).coalesce(1)
    rows = model.train_propensity(data, model.feature_names(data), FAST)
    sizes = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert rows.count() == 400 and sizes <= 110


@pytest.fixture()
def shop(spark, scratch):
    """Made-up tables of 2,000 buyers, of whom every fortieth has booked."""
    n = range(2000)
    for name, rows in {
        "profiles": [dict(raw_acct=f"U{i} ", gender=i % 2, last_order_ts=ts(9), dt=d(1)) for i in n],
        "order_lines": [line(f"u{i}", i, 10 + i % 90) for i in n], "luxury_skus": [],
        "payments": [dict(raw_acct=f"u{i}", installments=3, amount=money(i), pay_ts=ts(5), state="ACTIVE", dt=d(5)) for i in n],
        "traffic": [dict(raw_acct=f"u{i}", dt=d(3), pv=i % 7) for i in n],
        "bookings": [dict(raw_acct=f"u{i}", booked_ts="2026-06-01 10:00:00") for i in n if i % 40 == 0],
    }.items():
        table(spark, name, rows).coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


@pytest.mark.parametrize("job, seed", [("model_self_check", 101), ("score_population", 102)])
def test_fitting_and_scoring_share_one_feature_matrix(spark, shop, monkeypatch, job, seed):
    built, build = [], features.feature_matrix
    monkeypatch.setattr(jobs, "MODEL", ModelSettings(trees=2, depth=2, seed=seed))
    monkeypatch.setattr(features, "feature_matrix", lambda *a, **k: built.append(1) or build(*a, **k))
    assert getattr(jobs, job)(spark, shop).count() and len(built) == 1


def test_training_table_sums_only_rows_of_labelled_accounts(spark, shop, monkeypatch):
    seen, build = [], features.feature_matrix
    monkeypatch.setattr(features, "feature_matrix", lambda *a, **k: seen.append(a[1]) or build(*a, **k))
    stored = jobs.labelled_table(spark, shop)
    lines = seen[0].select(F.lower(F.trim("raw_acct")).alias("acct")).distinct()
    assert lines.join(jobs.training_set(spark, shop), "acct", "left_anti").isEmpty()
    whole = jobs.feature_matrix(spark, shop).join(stored.select("acct", "label"), "acct").select(*stored.columns)
    assert stored.count() and stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
