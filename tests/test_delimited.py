"""Delimited files: lossless round trips, header validation, quarantine."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from reconcile.operators.schema import SchemaError
from reconcile.session import run_folder
from reconcile.sources.delimited import export_diffs, ingest_delimited, read_diffs, write_delimited
from tests.conftest import rows_of

# Made-up rows for the test, with awkward values on purpose.
ODD_ROWS = [
    ("k1", " lead", "trail ", "plain"),
    ("k2", "", None, "null beside empty"),
    ("k3", "has|pipe", 'q"uote', "<>;"),
    ("k4", "multi\nline\r\nvalue", "back\\slash\"", "x"),
    ("k5", "\\N", "NULL", "é ü 漢字 😀"),
    ("k6", None, None, None),
    ("k6", None, None, None),
]
SCHEMA = "k string, a string, b string, c string"


def test_ingest_round_trip_is_exact(spark):
    run = run_folder(spark, "ingest-test")
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    write_delimited(df, f"{run}/raw", files=3)
    stats = ingest_delimited(spark, f"{run}/raw", df.columns, f"{run}/table", f"{run}/bad").first()
    assert (stats["rows_read"], stats["columns_read"], stats["lines_quarantined"]) == (len(ODD_ROWS), 4, 0)
    back = spark.read.parquet(f"{run}/table")
    assert sorted(rows_of(back), key=repr) == sorted(ODD_ROWS, key=repr)


def test_ingest_rejects_header_without_expected_column(spark, tmp_path):
    (tmp_path / "x.csv").write_text("k|a|zz\n1|2|3\n")
    with pytest.raises(SchemaError, match="b"):
        ingest_delimited(spark, str(tmp_path), ["k", "a", "b"], str(tmp_path / "t"), str(tmp_path / "q"))


def test_ingest_quarantines_wrong_field_counts(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    # A made-up extract with two malformed lines.
    (src / "x.csv").write_text('k|a|b\n1|x|y\n2|x\n3|x|y|z\n4|"multi\nline"|q\n')
    stats = ingest_delimited(spark, str(src), ["k", "a", "b"], str(tmp_path / "t"), str(tmp_path / "q")).first()
    assert (stats["rows_read"], stats["lines_quarantined"]) == (2, 2)
    good = sorted(rows_of(spark.read.parquet(str(tmp_path / "t"))))
    assert good == [("1", "x", "y"), ("4", "multi\nline", "q")]


def test_export_round_trip_and_directories(spark):
    run = run_folder(spark, "export-test")
    rows = [("k1", "a", " x", "x"), ("k2", "a", "", None), ("k3", "b", "p|q\nr", "p|q")]
    diffs = spark.createDataFrame(rows, "key string, column_name string, left_value string, right_value string")
    export_diffs(diffs, run)
    export_diffs(diffs, run)
    back = read_diffs(spark, run, ["key"])
    assert back.columns == ["key", "column_name", "left_value", "right_value"]
    assert sorted(rows_of(back)) == sorted(rows)
    import os

    assert sorted(d for d in os.listdir(run) if d.startswith("column_name=")) == ["column_name=a", "column_name=b"]


@pytest.mark.parametrize(("delimiter", "header"), [("|", True), (",", False), ("\t", True), (";", False), (" ", True)])
def test_every_value_reads_back(spark, delimiter, header):
    # Made-up values with awkward characters on purpose.
    values = [None, "", " ", "\0", "\0\0", "\0a", "a\0", '"', '""', "a,b", "a|b", "a;b", "a\tb", "a b ", "x\n\ny", "x\r\ny", "#", "\\", '\\"', "left_value", "null"]
    rows = [(a, "c", a, b) for a in values[1:] for b in values]
    run = run_folder(spark, "export-values")
    export_diffs(spark.createDataFrame(rows, "key string, column_name string, left_value string, right_value string"), run, 2, "overwrite", delimiter, header)
    assert Counter(rows_of(read_diffs(spark, run, ["key"], delimiter, header))) == Counter(rows)


def test_save_modes(spark):
    run = run_folder(spark, "export-modes")
    diffs = lambda column: spark.createDataFrame([("k", column, "x", "y")], "key string, column_name string, left_value string, right_value string")
    columns = lambda: sorted(r.column_name for r in read_diffs(spark, run, ["key"]).collect())
    for mode, column, want in [("error", "a", ["a"]), ("append", "b", ["a", "b"]), ("ignore", "c", ["a", "b"]), ("overwrite", "d", ["d"])]:
        export_diffs(diffs(column), run, mode=mode)
        assert columns() == want
    with pytest.raises(AnalysisException):
        export_diffs(diffs("e"), run, mode="error")


def test_report_text_layout(spark):
    from reconcile.sources.report_text import BANNER, RULE, write_report_text

    run = run_folder(spark, "report-text-test")
    report = spark.createDataFrame(
        [(1, "rows", "left_rows", 5), (2, "rows", "right_rows", 4), (3, "rows", "matched_pairs", 3),
         (4, "diffs", "a", 0), (5, "diffs", "b", 2)],
        "position int, section string, metric string, value bigint",
    ).repartition(3)
    write_report_text(report, run)
    lines = [r[0] for r in spark.read.text(run).collect()]
    assert lines == [BANNER, "Left rows: 5", "Right rows: 4", "Matched pairs: 3", RULE, "a: 0", "b: 2", RULE]
    import os

    assert len([f for f in os.listdir(run) if f.startswith("part-")]) == 1
