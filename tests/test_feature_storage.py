"""Feature tables that are stored: traffic sums moved on by a day, and blocks in buckets by account."""

import os

from audience_engine import jobs
from audience_engine.plans import features, traffic_sums
from audience_engine.sources.tables import Tables
from tables import AS_OF, d, table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_traffic_sums_move_on_day_by_day(spark, data_dir, scratch):
    traffic = Tables(spark, os.path.join(data_dir, "odd")).traffic.cache()
    for ago in (4, 3, 2, 1, 1, 0):  # the second last day comes twice
        moved = traffic_sums.stored_traffic_sums(traffic, scratch, d(ago))
        assert rows(moved) == rows(features.traffic_features(traffic, d(ago)))
    assert moved.columns == features.traffic_features(traffic, AS_OF).columns and moved.count()


def test_only_days_at_window_edges_are_read(spark):
    visits = [("a", 1), ("A ", 2), ("a", 8), ("a", 9), ("edge", 366), ("new", 1), ("old", 365), ("", 1), (None, 1)]
    traffic = table(spark, "traffic", [dict(raw_acct=a, pv=10 + n, clicks=None, dt=d(n)) for a, n in visits])
    before = features.traffic_features(traffic, d(1))
    edges = traffic.where(traffic.dt.isin([d(1), *(d(w + 1) for w in features.TRAFFIC_WINDOWS)]))
    want = rows(features.traffic_features(traffic, AS_OF))
    assert rows(traffic_sums.next_day(before, edges, AS_OF)) == want
    assert [r[0] for r in want] == ["a", "new", "old"]


def test_blocks_in_buckets_join_without_a_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matrix = jobs.feature_blocks(spark, root)
        plan = matrix._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
    assert rows(matrix) == rows(jobs.feature_matrix(spark, root)) and matrix.count()
