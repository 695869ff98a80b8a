"""Repair changes, value rewrites, profiles and key trials against SQL, and on rows made up to be odd."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reconcile.operators.changes import apply_changes, row_changes
from reconcile.operators.column_profiles import compare_profiles
from reconcile.operators.comparison import Comparison
from reconcile.operators.key_trial import key_trial
from reconcile.plans import bounce, manifest, sent, sent_sql
from reconcile.plans.feeds import sent_tables
from tests.conftest import assert_same, duck, rows_of

JOBS = {
    "diff_export": (manifest.diff_export, manifest.MANIFEST_DIFF_EXPORT),
    "staging_repair": (sent.staging_repair, sent_sql.SENT_STAGING_REPAIR),
    "value_rewrites": (manifest.value_rewrites, manifest.FEED_VALUE_REWRITES),
    "profile_compare": (manifest.profile_compare, manifest.FEED_PROFILE_COMPARE),
    "key_trial": (bounce.key_trial, bounce.BOUNCE_KEY_TRIAL),
}


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, request, which, job):
    folder = request.getfixturevalue(which)
    run, sql = JOBS[job]
    assert_same(run(spark, folder), *duck(folder, sql))


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_repair_gives_origin_exactly(spark, request, which):
    origin, staging = sent_tables(spark, request.getfixturevalue(which))
    assert Counter(rows_of(apply_changes(staging, row_changes(origin, staging)))) == Counter(rows_of(origin))
    back = {r[2:]: r[:2] for r in rows_of(row_changes(staging.select(origin.columns), origin))}
    assert back == {r[2:]: ({"insert": "delete", "delete": "insert"}[r[0]], r[1]) for r in rows_of(row_changes(origin, staging))}
    assert row_changes(origin, origin.orderBy("EventDate")).count() == 0


def test_rewrites_of_a_key_with_many_rows(spark):
    many = lambda shift: spark.range(100_000).select(F.lit("k").alias("k"), F.when((F.col("id") + shift) % 4 > 0, F.concat(F.lit("v"), (F.col("id") + shift) % 4)).alias("v"))
    got = {(r.left_value, r.right_value): (r.pairs, r.left_pairs) for r in Comparison(many(0), many(1), ["k"]).value_rewrites().collect()}
    values = [None, "v1", "v2", "v3"]
    assert got == {(a, b): (25_000**2, 25_000 * 100_000) for a in values for b in values if a != b}


def test_values_of_one_changed_key_spread_over_tasks(spark):
    many = lambda n: spark.range(50_000).select(F.lit("k").alias("k"), F.when(F.col("id") > 0, F.col("id")).otherwise(n).alias("v"))
    comp = Comparison(many(-1), many(-2), ["k"])
    from reconcile.operators.pairstats import changed_values

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = changed_values(comp.left, comp.right, ["k"], ["v"]).groupBy(F.spark_partition_id().alias("part")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(parts) == 8 and max(r["count"] for r in parts) < 12_000
    assert rows_of(comp.diff_counts()) == [(50_000**2 - 49_999,)]


def test_changed_keys_take_no_join(spark, folder):
    plan = sent.changed_keys(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_profiles_of_unlike_and_empty_tables(spark):
    left = spark.createDataFrame([("a", None), ("", "é"), ("a", "Z")], "x string, y string")
    right = spark.createDataFrame([(None, 5)], "x string, z int").limit(0)
    got = {r.column_name: tuple(r)[1:] for r in compare_profiles(left, right).collect()}
    assert got == {
        "x": (0, 0, 2, 0, 0, "", None, "a", None),
        "y": (1, None, 2, None, None, "Z", None, "é", None),
        "z": (None, 0, None, 0, None, None, None, None, None),
    }


def test_key_trial_of_empty_tables(spark, folder):
    left, right = bounce.bounce_tables(spark, folder)
    got = key_trial(left.limit(0), right.limit(0), [["JobID"], ["JobID", "BatchID"], ["BatchID", "JobID"]])
    assert rows_of(got) == [(k, 0, 0, 0, 0, 0) for k in (("JobID",), ("JobID", "BatchID"), ("BatchID", "JobID"))]
