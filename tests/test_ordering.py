"""Lag checks against a plain Python version that builds and sorts every pair."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reconcile.operators import ordering
from reconcile.operators.comparison import Comparison
from tests.conftest import rows_of

SCHEMA = "k string, a string, b string"


def first(value):
    return (value is not None, value or "")


def made_up_rows(seed: int, n: int) -> list[tuple]:
    # Few values, so that keys, rows and ties repeat a lot.
    rng = random.Random(seed)
    return [(rng.choice([None, "p", "q", "q", "r", "s"]), rng.choice([None, "", "x"]), rng.choice(["x", "y", None])) for _ in range(n)]


def expected_flags(left, right, offset):
    pairs = [(l[0], l[1:], r[1:]) for l in left for r in right if l[0] is not None and l[0] == r[0]]
    pairs.sort(key=lambda p: (p[0], [first(v) for v in p[1]], [first(v) for v in p[2]]))
    out = []
    for i, (key, now, other) in enumerate(pairs):
        earlier = pairs[i - offset][1] if i >= offset else (None, None)
        out.append((key, *[int(not ((o is not None and o == e) or (o is None and n is None))) for n, o, e in zip(now, other, earlier)]))
    return out


@pytest.mark.parametrize("copies, seed, size", [(2, 1, 0), (10_000, 3, 12), (2, 4, 40)])
def test_lags_equal_sorted_pairs(spark, monkeypatch, copies, seed, size):
    monkeypatch.setattr(ordering, "COPIES", copies)
    left, right = made_up_rows(seed, size), made_up_rows(seed + 100, size)
    comp = Comparison(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["k"])
    found = {(r.column_name, r.offset): r.mismatches for r in comp.shift_search((1, 2, 3)).collect()}
    for offset in (1, 3):
        want = expected_flags(left, right, offset)
        assert Counter(rows_of(comp.lag_match_flags(offset))) == Counter(want)
        sums = tuple(sum(r[j] for r in want) for j in (1, 2))
        assert rows_of(comp.lag_match_counts(offset)) == [sums]
        assert (found["a", offset], found["b", offset]) == sums


@pytest.mark.parametrize("offset", [1, 3])
def test_changes_equal_sorted_rows(spark, monkeypatch, offset):
    monkeypatch.setattr(ordering, "COPIES", 2)
    rows = sorted(made_up_rows(5, 60), key=lambda r: [first(v) for v in r])
    want = []
    for i, row in enumerate(rows):
        earlier = rows[i - offset] if i >= offset else (None, None, None)
        want.append((row[0], *[int(now is not None and now != e) for now, e in zip(row[1:], earlier[1:])]))
    got = ordering.change_flags(spark.createDataFrame(rows, SCHEMA), ["k"], ["a", "b"], offset)
    assert Counter(rows_of(got)) == Counter(want)


def test_earlier_values_need_no_second_shuffle(spark, monkeypatch):
    """Also where a slice comes in many batches."""
    monkeypatch.setattr(ordering, "COPIES", 2)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        df = spark.createDataFrame([(i, i % 3 + 1) for i in range(40)], "v int, n bigint")
        got = ordering.with_earlier(df, ["v"], ["v"], "n", 4)
        found = {r["v"]: [e["v"] for e in r["_earlier"]] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    places = [i for i in range(40) for _ in range(i % 3 + 1)]
    assert found == {i: places[: places.index(i)][::-1][:4] for i in range(40)}
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "_slice" in plan and plan.count("Window") == 1  # over the few last rows of each slice


def test_offsets_count_from_one(spark):
    df = spark.createDataFrame(made_up_rows(6, 3), SCHEMA)
    with pytest.raises(ValueError, match="from 1"):
        Comparison(df, df, ["k"]).lag_match_counts(0)
