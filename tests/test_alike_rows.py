"""Keys on which both tables agree are told from the others before rows are shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reconcile import Comparison
from reconcile.operators import pairstats

SCHEMA = "k string, a string, b string"
# Made-up rows: agreeing, differing, repeated, one-sided and null keys.
LEFT = [("1", "x", None), ("2", "x", "y"), ("3", "p", "q"), ("3", "p", "q"), ("4", "x", "y"), (None, "x", "y"), ("6", None, ""), ("7", "m", "n")]
RIGHT = [("1", "x", None), ("2", "x", "z"), ("3", "p", "q"), ("5", "x", "y"), (None, "x", "y"), ("6", None, None), ("7", "m", "n"), ("7", "o", "n")]


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_split_alike(tables):
    alike, left, right = pairstats.split_alike(*tables, ["k"], ["a", "b"])
    assert _rows(alike) == [("1", "x", None)]
    assert _rows(left.select("k")) == [("2",), ("3",), ("3",), ("4",), ("6",), ("7",)]
    assert _rows(right.select("k")) == [("2",), ("3",), ("6",), ("7",), ("7",)]


def test_partners_add_up_to_pairs(tables):
    rows = tables[0].where("k is not null").select(F.col("k").alias("_k0"))
    sums = pairstats.with_partners(rows, *tables, ["k"], ["a", "b"]).groupBy("_k0").agg(F.sum("_partners"))
    assert _rows(sums) == [("1", 1), ("2", 1), ("3", 2), ("4", 0), ("6", 1), ("7", 2)]


@pytest.mark.parametrize("name, value", [("FILTER_BITS", 1), ("LIGHT_PAIRS", 1)])
@pytest.mark.parametrize("job", ["realigned", "value_rewrites", "lag_match_flags", "shift_search", "diff_counts_by_key", "difference_causes"])
def test_same_result_when_keys_share_bits_or_are_heavy(tables, monkeypatch, job, name, value):
    usual = _rows(getattr(Comparison(*tables, ["k"]), job)())
    monkeypatch.setattr(pairstats, name, value)
    assert usual and _rows(getattr(Comparison(*tables, ["k"]), job)()) == usual


def test_report_with_null_repeated_and_one_sided_keys(tables):
    got = {r["metric"]: r["value"] for r in Comparison(*tables, ["k"]).report().collect()}
    assert got == {"left_rows": 8, "right_rows": 8, "matched_pairs": 7, "a": 1, "b": 2}


def test_realigned_lists_agreeing_keys(tables):
    got = _rows(Comparison(*tables, ["k"]).realigned().where("k in ('1', '3')"))
    assert got == [("1", "a", 1, "x", "x", 0), ("1", "b", 1, None, None, 0), ("3", "a", 1, "p", "p", 0), ("3", "b", 1, "q", "q", 0)]


def test_only_columns_that_vary_within_a_key_are_unfolded(tables):
    values = pairstats.changed_values(*tables, ["k"], ["a", "b"]).select("_k0", "_column", "_value", "_l", "_r")
    assert _rows(values) == [
        ("2", 1, "y", 1, 0), ("2", 1, "z", 0, 1), ("6", 1, "", 1, 0), ("6", 1, None, 0, 1), ("7", 0, "m", 1, 1), ("7", 0, "o", 0, 1)
    ]


def test_differences_remain_without_agreeing_keys(tables):
    comp = Comparison(*tables, ["k"])
    rest = comp.without_alike()
    assert "1" not in {r["k"] for r in rest.left.collect() + rest.right.collect()}
    for job in ("diff_counts", "realigned_counts", "difference_causes"):
        assert _rows(getattr(rest, job)()) == _rows(getattr(comp, job)())
