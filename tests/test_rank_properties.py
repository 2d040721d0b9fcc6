"""Distributed ranks against a plain sort, on generated scores with many ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audience_engine.operators.ranking import bucket_of, global_rank

scores = st.lists(st.tuples(st.text(alphabet="abcAB \t", min_size=1, max_size=4),
                            st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0])),
                  min_size=1, max_size=60, unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=scores, parts=st.integers(min_value=1, max_value=6))
def test_global_rank_equals_sorted_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "acct string, prob1 double")
    got = {r.acct: r.rn for r in global_rank(df, num_partitions=parts).collect()}
    expected = {acct: i + 1 for i, (acct, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0].encode())))}
    assert got == expected


@given(n=st.integers(min_value=1, max_value=500), k=st.integers(min_value=1, max_value=12))
def test_bucket_formula_covers_one_to_k(n, k):
    buckets = [(rn * k + n - 1) // n for rn in range(1, n + 1)]
    assert buckets == sorted(buckets) and buckets[-1] == k and buckets[0] >= 1
    if n >= k:
        assert set(buckets) == set(range(1, k + 1))


def test_bucket_column_matches_formula(spark):
    df = spark.range(1, 8).withColumnRenamed("id", "rn")
    got = [r.b for r in df.select(bucket_of("rn", 7, 5).alias("b")).orderBy("rn").collect()]
    assert got == [1, 2, 3, 3, 4, 5, 5]
