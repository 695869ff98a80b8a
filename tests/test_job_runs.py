"""Jobs in a plain session, over clean pairs, and run again over the same folders."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from reconcile.operators.comparison import Comparison
from reconcile.plans import manifest, sent, streams
from tests.conftest import data_dir, rows_of

MANIFEST_SCHEMA = (
    "dataset string, origin_table string, staging_table string, key_columns array<string>, "
    "origin_renames array<struct<from_name:string,to_name:string>>, drop_columns array<string>, extract_date string"
)
PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from reconcile.operators.profile import minimal_keys
from reconcile.plans import sent
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert minimal_keys(spark.range(3).toDF("n")) == [["n"]]
assert sent.reconcile_report(spark, sys.argv[1]).count() > 0
"""


def test_jobs_run_without_any_settings(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION, data_dir("sf0.001")], env=settings, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


@pytest.mark.parametrize("rows", [1, 40])
def test_numbers_of_different_types_compare_as_numbers(spark, rows):
    left = spark.createDataFrame([("k", 5)] * rows, "key string, n int")
    right = spark.createDataFrame([("k", 5.0)] * 3 + [("k", 6.5)], "key string, n double")
    comparison = Comparison(left, right, ["key"])
    assert comparison.diff_counts().first()["n_diff"] == rows
    assert comparison.key_lookup(key=["k", "other"]).count() == 4 * rows


def test_clean_pair_leaves_no_rows(spark, tmp_path):
    rows = spark.createDataFrame([("s", "b", "j", "x")], "SubscriberKey string, BatchID string, JobID string, Domain string")
    rows.write.parquet(str(tmp_path / "sent_origin.parquet"))
    rows.selectExpr("*", "'2026' FileYear", "'11' FileMonth").write.parquet(str(tmp_path / "sent_staging.parquet"))
    assert sent.presence_audit(spark, str(tmp_path)).collect() == []
    for _ in range(2):
        assert sent.diff_export(spark, str(tmp_path), f"{tmp_path}/export").collect() == []


def test_second_stream_run_resumes(spark, tmp_path):
    places = {"output": f"{tmp_path}/report", "checkpoint": f"{tmp_path}/checkpoint"}
    first = sorted(rows_of(streams.sent_staging_stream_report(spark, data_dir("sf0.001"), **places)), key=str)
    assert sorted(rows_of(streams.sent_staging_stream_report(spark, data_dir("sf0.001"), **places)), key=str) == first


def test_manifest_renames_first_and_contains_errors(spark, tmp_path):
    # A made-up manifest: numeric-looking name, a dropped renamed column, and a dataset that cannot align.
    spark.createDataFrame([("1", "a", "b")], "id string, old string, extra string").write.parquet(str(tmp_path / "left.parquet"))
    spark.createDataFrame([("1", "b")], "id string, extra string").write.parquet(str(tmp_path / "right.parquet"))
    spark.createDataFrame(
        [("007", "left", "right", ["id"], [("old", "new")], ["new"], "x"), ("bad", "left", "right", ["id"], [], [], "x")], MANIFEST_SCHEMA
    ).write.parquet(str(tmp_path / "feed_manifest.parquet"))
    with pytest.warns(UserWarning, match="bad"):
        assert {r.dataset for r in manifest.reconcile_manifest(spark, str(tmp_path)).collect()} == {"007"}
    checks = {(r.dataset, r.check_name): r.passed for r in manifest.check_manifest(spark, str(tmp_path)).collect()}
    assert checks["007", "drops_valid"] and checks["007", "columns_align"] and not checks["bad", "columns_align"]
