"""Randomised checks: pair statistics and realignment against brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reconcile import Comparison
from reconcile.operators import pairstats
from tests.conftest import rows_of

# Small made-up tables: few keys and values so repeats and nulls are common.
KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
VALUES = st.one_of(st.none(), st.sampled_from(["", "x", "X", " x"]))
ROWS = st.lists(st.tuples(KEYS, VALUES, VALUES), max_size=14)


def brute_pairs(left, right):
    stats = {}
    for lk, l1, l2 in left:
        for rk, r1, r2 in right:
            if lk is None or rk is None or lk != rk:
                continue
            s = stats.setdefault(lk, [0, 0, 0, 0])
            d1, d2 = int(l1 != r1), int(l2 != r2)
            s[0] += 1
            s[1] += d1
            s[2] += d2
            s[3] += int(d1 or d2)
    return {k: tuple(v) for k, v in stats.items()}


def brute_realigned(left, right):
    total = [0, 0]
    for key in {r[0] for r in left if r[0] is not None} & {r[0] for r in right if r[0] is not None}:
        for j in (1, 2):
            a = sorted((r[j] for r in left if r[0] == key), key=lambda v: (v is None, v or ""))
            b = sorted((r[j] for r in right if r[0] == key), key=lambda v: (v is None, v or ""))
            total[j - 1] += sum(1 for x, y in zip(a, b) if x != y)
    return tuple(total)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=ROWS, right=ROWS)
def test_pair_statistics_and_realignment_equal_brute_force(spark, left, right):
    schema = "k string, v1 string, v2 string"
    ldf, rdf = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    want = brute_pairs(left, right)
    got = pairstats.pair_stats(ldf, rdf, ["k"], ["v1", "v2"])
    assert {r[0]: tuple(r[1:]) for r in rows_of(got)} == want
    comp = Comparison(ldf, rdf, ["k"])
    assert rows_of(comp.realigned_counts())[0] == brute_realigned(left, right)
    one_sided = Counter(rows_of(comp.left_only())) + Counter(rows_of(comp.right_only()))
    keyed = {r[0] for r in left if r[0] is not None} & {r[0] for r in right if r[0] is not None}
    assert one_sided == Counter([r for r in left + right if r[0] not in keyed])


def test_results_do_not_depend_on_partition_count(spark, folder):
    from pyspark.sql import functions as F

    from reconcile.plans.feeds import SEND_KEY, sent_tables

    origin, staging = sent_tables(spark, folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            comp = Comparison(origin.repartition(int(n)), staging, SEND_KEY)
            results.append((rows_of(comp.report()), sorted(rows_of(comp.realigned_counts())), comp.unmatched_keys().count()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(results[0][0]) == sorted(results[1][0])
    assert results[0][1:] == results[1][1:]
    # A table realigned against a shuffled copy of itself has no differences.
    shuffled = origin.orderBy(F.rand(11))
    assert all(v == 0 for v in rows_of(Comparison(origin, shuffled, SEND_KEY).realigned_counts())[0])
