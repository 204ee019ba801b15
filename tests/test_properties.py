"""Property tests over generated arrival rows: validation splits the input exactly, reasons
match a plain-Python reading of the rules, and lookups never change the row count."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.functions import to_int
from starforge.operators.cleaning import filter_valid, rejected_rows
from starforge.operators.lookup import conform
from starforge.plans.inputs import arrival_rules

days = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.floats(min_value=-3.0, max_value=3.0, allow_nan=False),
    st.floats(min_value=-1e11, max_value=1e11, allow_nan=False),
    st.integers(min_value=-40000, max_value=40000).map(float),
)
rows = st.lists(st.tuples(days, days, st.sampled_from([None, "M", "F", "X", ""])), min_size=1, max_size=40)


def _whole(x):
    if x is None or math.isnan(x):
        return None
    v = math.trunc(x)
    return v if -(2**31) <= v < 2**31 else None


def _reasons(arr, dep, gender):
    out = []
    if _whole(arr) is None or _whole(arr) < 0:
        out.append("arrival")
    if _whole(dep) is None or _whole(dep) < 0:
        out.append("departure")
    if gender is None:
        out.append("gender")
    return ",".join(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_validation_matches_the_rules(spark, data):
    keyed = [(i, a, d, g) for i, (a, d, g) in enumerate(data)]
    df = spark.createDataFrame(keyed, "k int, arrdate double, depdate double, gender string")
    rules = arrival_rules()
    valid = {r.k for r in filter_valid(df, rules).collect()}
    rejected = {r.k: r.reasons for r in rejected_rows(df, rules).collect()}
    assert valid.isdisjoint(rejected) and valid | set(rejected) == set(range(len(data)))
    for k, a, d, g in keyed:
        expected = _reasons(a, d, g)
        assert (k in valid) == (expected == "")
        if expected:
            assert rejected[k] == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)),
                      min_size=1, max_size=30),
       known=st.sets(st.integers(min_value=-5, max_value=5), max_size=6))
def test_conform_keeps_rows_and_maps_unknown_to_sentinel(spark, codes, known):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "k int, code double")
    lookup_rows = spark.createDataFrame([(c,) for c in sorted(known)] or [(None,)], "country_code int")
    out = conform(df, to_int("code"), lookup_rows, "country_code", 9999, "clean").collect()
    assert len(out) == len(codes)
    for r in out:
        w = _whole(r.code)
        assert r.clean == (w if w in known else 9999)
