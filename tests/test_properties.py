"""Properties checked on generated inputs against brute-force versions."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventide.operators import patterns

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keyed_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                                st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                                st.integers(0, 50)), min_size=1, max_size=60)


events = st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["F", "S", "X"]),
                            st.integers(0, 30)), min_size=1, max_size=50)


@SETTINGS
@given(rows=events, bucket=st.sampled_from([1, 2, 5, 1000]), busy=st.sampled_from([0, 15, 1000]))
def test_consecutive_matches_brute_force(spark, rows, bucket, busy):
    data = [(i, u, s, t) for i, (u, s, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, user string, status string, t long")
    steps = [F.col("status") == "F", F.col("status") == "F", F.col("status") == "S"]
    got = sorted((r.e1.seq, r.e2.seq, r.e3.seq) for r in patterns.consecutive_matches(
        df, "user", "t", "seq", steps, carry=["status"], bucket_ms=bucket,
        busy_events=busy).collect())
    want = []
    for user, group in itertools.groupby(sorted(data, key=lambda r: (r[1], r[3], r[0])),
                                         key=lambda r: r[1]):
        g = list(group)
        for a, b, c in zip(g, g[1:], g[2:]):
            if (a[2], b[2], c[2]) == ("F", "F", "S"):
                want.append((a[0], b[0], c[0]))
    assert got == sorted(want)


@SETTINGS
@given(rows=events, bucket=st.sampled_from([1, 7, 1000]), limit=st.sampled_from([1, 2, 5, 40]))
def test_matches_within_a_limit_brute_force(spark, rows, bucket, limit):
    data = [(i, u, s, t - 15) for i, (u, s, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, user string, status string, t long")
    steps = [F.col("status") == "F", F.col("status") == "F", F.col("status") == "S"]
    got = sorted((r.e1.seq, r.e2.seq, r.e3.seq) for r in patterns.consecutive_matches(
        df, "user", "t", "seq", steps, carry=["status"], bucket_ms=bucket, within_ms=limit)
        .where(F.col("e3.t") - F.col("e1.t") < limit).collect())
    want = []
    for user in ("u", "v"):
        g = sorted((r for r in data if r[1] == user), key=lambda r: (r[3], r[0]))
        want += [(a[0], b[0], c[0]) for a, b, c in zip(g, g[1:], g[2:])
                 if (a[2], b[2], c[2]) == ("F", "F", "S") and c[3] - a[3] < limit]
    assert got == sorted(want)
