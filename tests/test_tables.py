"""Table operators: n-way join and union, key counts, schema alignment."""

from __future__ import annotations

import pytest

from reconcile import SchemaError, align_schema
from reconcile.operators.schema import resolve_names
from reconcile.operators.tables import counts_by_key_across, join_all, key_counts, union_all
from reconcile.sources.delimited import csv_scan
from tests.conftest import rows_of


def test_join_all_full_outer_by_default(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    b = spark.createDataFrame([(2, "p"), (3, "q")], "k int, b string")
    c = spark.createDataFrame([(2, 20)], "k int, c int")
    got = sorted(rows_of(join_all([a, b, c], ["k"])), key=repr)
    assert got == sorted([(1, "x", None, None), (2, "y", "p", 20), (3, None, "q", None)], key=repr)
    assert rows_of(join_all([a, b], ["k"], "inner")) == [(2, "y", "p")]
    with pytest.raises(ValueError):
        join_all([a, a], ["k"])
    with pytest.raises(ValueError):
        join_all([], ["k"])


def test_union_all_by_position_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "id int, other string")
    got = union_all([a, b])
    assert got.columns == ["k", "a"]
    assert sorted(rows_of(got)) == [(1, "x"), (1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        union_all([])


def test_key_counts_count_null_parts_as_zero(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, "a")], "k int, j string")
    got = sorted(rows_of(key_counts(df, ["k", "j"])), key=repr)
    assert got == sorted([(1, None, 2, 0), (1, "a", 1, 1), (None, "a", 0, 1)], key=repr)


def test_counts_across_tables_are_null_where_absent(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    b = spark.createDataFrame([(2,)], "k int")
    got = sorted(rows_of(counts_by_key_across({"a": a, "b": b}, ["k"])), key=repr)
    assert got == [(1, 2, None), (2, None, 1)]


def test_align_and_resolve(spark):
    df = spark.createDataFrame([(1, 2, 3)], "ClientId int, keep int, drop_me int")
    out = align_schema(df, drop=["drop_me", "absent"], rename={"ClientId": "AccountID"})
    assert out.columns == ["AccountID", "keep"]
    with pytest.raises(SchemaError):
        align_schema(df, rename={"nope": "x"})
    assert resolve_names(["accountid", "keep"], ["AccountID", "keep"]) == ["AccountID", "keep"]
    with pytest.raises(SchemaError):
        resolve_names(["ab"], ["AB", "Ab"])
    with pytest.raises(SchemaError):
        resolve_names(["x"], ["A", "a"])


def test_csv_scan_reads_text_without_inference(spark, tmp_path):
    (tmp_path / "f.csv").write_text("id,amount,flag\n007,1.50,True\n")
    df = csv_scan(spark, str(tmp_path))
    assert rows_of(df) == [("007", "1.50", "True")]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 3
