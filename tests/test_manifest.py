"""Manifest-driven jobs: reference SQL, validation and restart behaviour."""

from __future__ import annotations

import pytest

from reconcile.plans import manifest
from reconcile.session import run_folder
from tests.conftest import assert_same, duck, rows_of


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_manifest_reconcile_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = duck(folder, manifest.MANIFEST_RECONCILE)
    assert_same(manifest.reconcile_manifest(spark, folder), names, rows)


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_scorecard_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = duck(folder, manifest.FEED_RECONCILE_SCORECARD)
    assert_same(manifest.scorecard(spark, folder), names, rows)


def test_restart_equals_clean_run(spark, folder):
    names, rows = duck(folder, manifest.MANIFEST_RECONCILE)
    out = run_folder(spark, "restart-test")
    for _ in range(2):
        with pytest.raises(manifest.ManifestStop):
            manifest.run_manifest_restartable(spark, folder, out, stop_after=1)
    # A stale partial write of an unfinished dataset is replaced on restart.
    spark.createDataFrame([(99, "rows", "junk", 1)], "position int, section string, metric string, value bigint").write.mode(
        "append"
    ).parquet(f"{out}/reports/dataset=sent")
    assert_same(manifest.run_manifest_restartable(spark, folder, out), names, rows)
    assert_same(manifest.run_manifest_restartable(spark, folder, out), names, rows)
    assert_same(manifest.reconcile_manifest_with_restart(spark, folder), names, rows)


def test_check_passes_on_the_feeds(spark, folder):
    got = rows_of(manifest.check_manifest(spark, folder))
    assert len(got) == 15
    assert all(r[2] for r in got), got


def test_check_reports_bad_entries(spark, folder, tmp_path):
    import shutil

    for name in ["sent_origin", "sent_staging", "job_origin", "job_staging", "bounce_origin"]:
        shutil.copy(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    # A made-up manifest with deliberate mistakes, written for this test.
    spark.createDataFrame(
        [
            ("sent", "sent_origin", "sent_staging", ["subscriberKEY", "BatchID", "Nope"], [], ["FileYear", "Ghost"], "x"),
            ("bounces", "bounce_origin", "bounce_staging", ["SubscriberKey"], [], [], "x"),
            ("jobs", "job_origin", "job_staging", ["JobID"], [("Missing", "Other")], ["CampaignID"], "x"),
        ],
        "dataset string, origin_table string, staging_table string, key_columns array<string>, "
        "origin_renames array<struct<from_name:string,to_name:string>>, drop_columns array<string>, extract_date string",
    ).write.parquet(str(tmp_path / "feed_manifest.parquet"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in manifest.check_manifest(spark, str(tmp_path)).collect()}
    assert got[("sent", "keys_resolve")] == (False, "Nope")
    assert got[("sent", "drops_valid")] == (False, "Ghost")
    assert got[("sent", "columns_align")] == (False, "drops_valid")
    assert got[("bounces", "tables_exist")] == (False, "bounce_staging")
    assert got[("bounces", "columns_align")] == (False, "tables_exist")
    assert got[("jobs", "renames_valid")] == (False, "Missing")
    assert got[("jobs", "columns_align")] == (False, "renames_valid")


def manifest_folder(spark, folder, tmp_path, rows):
    """The feed tables with another manifest."""
    import os

    for name in ["sent_origin", "sent_staging", "job_origin", "job_staging"]:
        os.symlink(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.createDataFrame(
        rows,
        "dataset string, origin_table string, staging_table string, key_columns array<string>, "
        "origin_renames array<struct<from_name:string,to_name:string>>, drop_columns array<string>, extract_date string",
    ).write.parquet(str(tmp_path / "feed_manifest.parquet"))
    return str(tmp_path)


def test_restart_with_a_bad_dataset_equals_clean_run(spark, folder, tmp_path):
    # A made-up manifest: one dataset lacks its staging table, another has a column that staging lacks.
    good = ("sent", "sent_origin", "sent_staging", ["SubscriberKey", "BatchID", "JobID"], [], [], "x")
    bad = [("bounces", "sent_origin", "gone", ["JobID"], [], [], "x"), ("jobs", "job_origin", "job_staging", ["JobID"], [], [], "x")]
    made = manifest_folder(spark, folder, tmp_path, [good, *bad])
    clean = sorted(rows_of(manifest.reconcile_manifest(spark, made, str(tmp_path / "reports"))))
    assert {r[0] for r in clean} == {"sent"}
    out = run_folder(spark, "restart-bad")
    for _ in range(2):
        assert sorted(rows_of(manifest.run_manifest_restartable(spark, made, out))) == clean
    for place in (out, str(tmp_path / "reports")):
        errors = {r.dataset: r.error for r in spark.read.parquet(f"{place}/errors").collect()}
        assert set(errors) == {"bounces", "jobs"} and "CampaignID" in errors["jobs"]


def test_empty_and_wholly_bad_manifests(spark, folder, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    jobs = [manifest.reconcile_manifest, manifest.reconcile_manifest_with_restart, manifest.scorecard, manifest.value_rewrites, manifest.profile_compare]
    empty = manifest_folder(spark, folder, tmp_path / "a", [])
    full = {job: job(spark, folder).columns for job in jobs}
    assert all((job(spark, empty).columns, job(spark, empty).count()) == (full[job], 0) for job in jobs)
    bad = manifest_folder(spark, folder, tmp_path / "b", [("bounces", "sent_origin", "gone", ["JobID"], [], [], "x")])
    for job in jobs:
        with pytest.raises(manifest.SchemaError, match="bounces"):
            job(spark, bad)

