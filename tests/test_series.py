"""The distributed series helpers against plain Python over the whole series."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from speedwatch.operators.series import greatest_before, over_lookback, with_series_index

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=120))
def test_index_and_lookback_match_python(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k int, v double").repartition(5)
    indexed = with_series_index(df, [F.col("k").asc()])
    assert sorted((r.k, r._idx) for r in indexed.collect()) == [(i, i) for i in range(len(values))]
    out = over_lookback(
        indexed, 3, lambda w: {"m": F.avg("v").over(w.rowsBetween(-3, 0)), "p": F.lag("v", 1).over(w)},
        block_rows=7,
    ).orderBy("k").collect()
    for i, r in enumerate(out):
        window = values[max(0, i - 3): i + 1]
        assert abs(r.m - sum(window) / len(window)) < 1e-9
        assert r.p == (None if i == 0 else float(values[i - 1]))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(min_value=-9, max_value=9)),
                  st.one_of(st.none(), st.integers(min_value=0, max_value=100))),
        min_size=1, max_size=80,
    )
)
def test_greatest_before_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(4)
    keyed = {(r.k, r.t): (r.v, r.before) for r in greatest_before(df, "t", "v", 4, key="k").collect()}
    overall = {r.t: (r.v, r.before) for r in greatest_before(df, "t", "v", 4).collect()}
    top = lambda values: max((v for v in values if v is not None), default=None)
    placed = [r for r in rows if r[1] is not None]
    assert keyed == {
        (k, t): (top(v for a, b, v in placed if (a, b) == (k, t)), top(v for a, b, v in placed if a == k and b < t))
        for k, t, _ in placed
    }
    assert overall == {t: (top(v for _, b, v in placed if b == t), top(v for _, b, v in placed if b < t)) for _, t, _ in placed}
