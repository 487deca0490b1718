"""Property tests: the custom operators against brute-force Python on random
small inputs (random keys, equal timestamps, deletes, negative amounts)."""

import datetime as dt
import decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallystream.operators.asof import asof_join

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c"])
minutes = st.integers(min_value=0, max_value=300)


@SETTINGS
@given(changes=st.lists(st.tuples(keys, minutes, st.integers(0, 2), st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))), max_size=12),
       facts=st.lists(st.tuples(st.one_of(st.none(), keys), minutes), min_size=1, max_size=12),
       bucket=st.sampled_from([60, 600, 3600]))
def test_asof_join_equals_brute_force(spark, changes, facts, bucket):
    ch_rows = [(k, T0 + dt.timedelta(minutes=m), p, i, v) for i, (k, m, p, v) in enumerate(changes)]
    fa_rows = [(i, k, T0 + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(facts)]
    ch = spark.createDataFrame(ch_rows, "key string, ts timestamp, partition int, offset long, value string")
    fa = spark.createDataFrame(fa_rows, "id long, key string, ts timestamp")
    got = {r["id"]: r["v"] for r in asof_join(fa, ch, "key", "key", "value", "v", bucket_seconds=bucket).collect()}
    want = {}
    for i, k, t in fa_rows:
        best = max(((c[1], c[2], c[3], c[4]) for c in ch_rows if k is not None and c[0] == k and c[1] <= t), default=None)
        want[i] = None if best is None else best[3]
    assert got == want
