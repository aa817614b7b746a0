"""The slotted interval join against all pairs, with times on and around slot edges."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from speedwatch.operators.detection import interval_join

GAP = dt.timedelta(minutes=10)
BASE = dt.datetime(2026, 3, 2)
# Offsets in microseconds near multiples of the bound, where slots begin and pairs end.
EDGES = st.builds(
    lambda k, d: k * 600_000_000 + d,
    st.integers(min_value=0, max_value=12),
    st.sampled_from([-1, 0, 1, 299_999_999, 300_000_000]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["P", "Q"]), EDGES), min_size=1, max_size=25),
    st.lists(st.tuples(st.sampled_from(["P", "Q", None]), EDGES), min_size=1, max_size=25),
    st.sampled_from([1, 2, 4]),
)
def test_interval_join_equals_all_pairs(spark, left, right, factor):
    lrows = [(f"l{i}", k, BASE + dt.timedelta(microseconds=us)) for i, (k, us) in enumerate(left)]
    rrows = [(f"r{i}", k, BASE + dt.timedelta(microseconds=us)) for i, (k, us) in enumerate(right)]
    lhs = spark.createDataFrame(lrows, "id_l string, car_plate string, t_l timestamp")
    rhs = spark.createDataFrame(rrows, "id_r string, car_plate string, t_r timestamp")
    got = sorted((r.id_l, r.id_r) for r in interval_join(lhs, rhs, "t_l", "t_r", GAP, slot_factor=factor).collect())
    expected = sorted(
        (a, b) for a, ka, ta in lrows for b, kb, tb in rrows if ka is not None and ka == kb and ta < tb <= ta + GAP
    )
    assert got == expected
