"""Property tests: Spark grading and rounding agree with a plain Python model."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ragline.functions import grade, parse_threshold, r2

values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.integers(-50, 50).map(float))
thresholds = st.tuples(st.integers(-20, 60), st.integers(-20, 60)).map(lambda t: (min(t), max(t)))


def model_grade(v, amber, red):
    if v is None:
        return "Green"
    if v >= red:
        return "Red"
    if v >= amber:
        return "Amber"
    return "Green"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(values, thresholds), min_size=1, max_size=40))
def test_grade_matches_model(spark, rows):
    data = [(v, a, r) for v, (a, r) in rows]
    df = spark.createDataFrame(data, "v double, a bigint, r bigint")
    got = [x[0] for x in df.select(grade("v", "a", "r")).collect()]
    assert got == [model_grade(v, a, r) for v, a, r in data]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(1, 10_000)), min_size=1, max_size=40))
def test_percent_rounding_matches_numpy(spark, pairs):
    df = spark.createDataFrame([(float(n), float(d)) for n, d in pairs], "n double, d double")
    got = [x[0] for x in df.select(r2(100.0 * (df.n / df.d))).collect()]
    assert got == [float(np.round(100.0 * (n / d), 2)) for n, d in pairs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-10**6, 10**6).map(str), st.text(max_size=6)), min_size=1, max_size=30))
def test_threshold_parse_matches_model(spark, texts):
    def model(t):
        body = t[1:] if t[:1] in "+-" else t
        if body and all(c in "0123456789" for c in body):
            value = int(t)
            return value if -(2**63) <= value < 2**63 else None
        return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [x[0] for x in df.select(parse_threshold("t")).collect()]
    assert got == [model(t) for t in texts]
