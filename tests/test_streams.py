"""Streaming reconciliation equals the batch results, across stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reconcile.operators.comparison import Comparison
from reconcile.plans import bounce, sent, streams
from reconcile.plans.feeds import SEND_KEY, sent_tables
from reconcile.session import run_folder
from reconcile.streaming import reconcile_stream as rs
from tests.conftest import rows_of


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_stream_report_equals_batch(spark, folder):
    assert _sorted(streams.sent_staging_stream_report(spark, folder)) == _sorted(sent.reconcile_report(spark, folder))


def test_stream_right_only_equals_batch(spark, folder):
    assert _sorted(streams.sent_staging_stream_right_only(spark, folder)) == _sorted(sent.right_only_rows(spark, folder))


def test_stream_presence_by_job_equals_batch(spark, folder):
    from reconcile.plans import sent_insights

    batch = sent_insights.presence_by_job(spark, folder).where(F.col("right_rows") > 0)
    want = _sorted(batch.select("JobID", "right_rows", "right_only_rows"))
    assert _sorted(streams.sent_stream_presence_by_job(spark, folder)) == want


def test_bounce_stream_equals_batch(spark, folder):
    assert _sorted(streams.bounce_staging_stream_diff_counts(spark, folder)) == _sorted(bounce.diff_counts(spark, folder))


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_many_batches_with_stops_equal_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    run = run_folder(spark, "stream-test")
    origin, staging = sent_tables(spark, folder)
    # The test lays the staging rows out as several shuffled files.
    staging.orderBy(F.rand(7)).repartition(6).write.parquet(f"{run}/source")
    columns = [c for c in origin.columns if c not in SEND_KEY]
    seen = []

    def stop_at(n):
        def hook(batch_id):
            seen.append(batch_id)
            assert rs.published(spark, f"{run}/out").count() == 3 + len(columns)
            if batch_id >= n:
                raise Stop()
        return hook

    for n in (0, 2):
        stream = rs.staging_stream(spark, f"{run}/source", staging.schema, max_files_per_trigger=1)
        with pytest.raises((StreamingQueryException, Stop)):
            rs.stream_report(origin, stream, SEND_KEY, columns, f"{run}/out", f"{run}/ckpt", stop_at(n))
    stream = rs.staging_stream(spark, f"{run}/source", staging.schema, max_files_per_trigger=1)
    got = rs.stream_report(origin, stream, SEND_KEY, columns, f"{run}/out", f"{run}/ckpt")
    assert _sorted(got) == _sorted(sent.reconcile_report(spark, folder))
    assert max(seen) >= 2


def test_right_only_rows_arrive_in_waves_exactly_once(spark, folder):
    run = run_folder(spark, "stream-waves")
    origin, staging = sent_tables(spark, folder)
    # The test delivers the staging rows as two waves of files.
    first, second = staging.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{run}/source")
    stream = rs.staging_stream(spark, f"{run}/source", staging.schema, max_files_per_trigger=1)
    rs.stream_right_only(origin, stream, SEND_KEY, f"{run}/out", f"{run}/ckpt")
    second.repartition(3).write.mode("append").parquet(f"{run}/source")
    for _ in range(2):
        stream = rs.staging_stream(spark, f"{run}/source", staging.schema, max_files_per_trigger=1)
        got = rs.stream_right_only(origin, stream, SEND_KEY, f"{run}/out", f"{run}/ckpt")
    assert _sorted(got) == _sorted(sent.right_only_rows(spark, folder))


def test_presence_by_job_across_waves(spark, folder):
    from reconcile.plans import sent_insights

    run = run_folder(spark, "stream-waves-jobs")
    origin, staging = sent_tables(spark, folder)
    # The test delivers the staging rows as two waves of files.
    first, second = staging.randomSplit([0.6, 0.4], seed=5)
    first.write.parquet(f"{run}/source")
    rs.stream_presence_by_group(
        origin, rs.staging_stream(spark, f"{run}/source", staging.schema), SEND_KEY, "JobID", f"{run}/out", f"{run}/ckpt"
    )
    second.write.mode("append").parquet(f"{run}/source")
    got = rs.stream_presence_by_group(
        origin, rs.staging_stream(spark, f"{run}/source", staging.schema), SEND_KEY, "JobID", f"{run}/out", f"{run}/ckpt"
    )
    batch = sent_insights.presence_by_job(spark, folder).where(F.col("right_rows") > 0)
    assert _sorted(got) == _sorted(batch.select("JobID", "right_rows", "right_only_rows"))


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_changed_keys_across_waves_and_stops(spark, request, which):
    run = run_folder(spark, "stream-keys")
    origin, staging = sent_tables(spark, request.getfixturevalue(which))
    columns = [c for c in origin.columns if c not in SEND_KEY]
    # The test delivers the staging rows as three waves of files and tries to stop the stream within each.
    for k, wave in enumerate(staging.randomSplit([0.4, 0.4, 0.2], seed=9)):
        wave.repartition(3).write.mode("append").parquet(f"{run}/source")
        stream = rs.staging_stream(spark, f"{run}/source", staging.schema, max_files_per_trigger=1)
        if k == 1:
            broken = F.when(F.col("ListID").isNotNull(), F.raise_error(F.lit("stop")).cast("string"))
            with pytest.raises(StreamingQueryException):
                rs.stream_changed_keys(origin, stream.withColumn("ListID", broken), SEND_KEY, columns, f"{run}/out", f"{run}/ckpt")
        got = rs.stream_changed_keys(origin, stream, SEND_KEY, columns, f"{run}/out", f"{run}/ckpt")
        so_far = Comparison(origin, spark.read.schema(staging.schema).parquet(f"{run}/source"), SEND_KEY).changed_keys()
        assert _sorted(got) == _sorted(so_far) != []
    assert not spark.sql("SHOW DATABASES LIKE 'reconcile_run_*'").count()


def test_changed_keys_without_input(spark, folder):
    origin, staging = sent_tables(spark, folder)
    run = run_folder(spark, "stream-no-keys")
    staging.limit(0).write.parquet(f"{run}/source")
    stream = rs.staging_stream(spark, f"{run}/source", staging.schema)
    assert rs.stream_changed_keys(origin, stream, SEND_KEY, ["Domain"], f"{run}/out", f"{run}/ckpt").count() == 0


@pytest.mark.parametrize("partitioned", [[], ["JobID"]])
def test_staging_table_of_several_files(spark, folder, partitioned):
    run = run_folder(spark, "stream-parts")
    origin, staging = (t.limit(3000) for t in sent_tables(spark, folder))
    origin.write.parquet(f"{run}/sent_origin.parquet")
    staging.repartition(3).write.partitionBy(*partitioned).parquet(f"{run}/sent_staging.parquet")
    bounce_origin, bounce_staging = (spark.read.parquet(f"{folder}/bounce_{side}.parquet") for side in ("origin", "staging"))
    bounce_origin.write.parquet(f"{run}/bounce_origin.parquet")
    bounce_staging.repartition(3).write.parquet(f"{run}/bounce_staging.parquet")
    assert _sorted(streams.sent_staging_stream_report(spark, run)) == _sorted(sent.reconcile_report(spark, run))
    assert _sorted(streams.sent_staging_stream_right_only(spark, run)) == _sorted(sent.right_only_rows(spark, run))
    assert _sorted(streams.sent_stream_changed_keys(spark, run)) == _sorted(sent.changed_keys(spark, run))
    assert sum(r["right_rows"] for r in streams.sent_stream_presence_by_job(spark, run).collect()) == staging.count()
    assert _sorted(streams.bounce_staging_stream_diff_counts(spark, run)) == _sorted(bounce.diff_counts(spark, run))


def test_only_keys_with_differing_origin_rows_are_kept_by_value(spark):
    # Made-up rows: a single one, equal ones, differing ones and a null key.
    rows = [("1", "x", None), ("2", "x", None), ("2", "x", None), ("3", "x", "y"), ("3", "x", None), (None, "x", "y")]
    origin = spark.createDataFrame(rows, "k string, a string, b string")
    per_key = rs.origin_keys(origin, ["k"], ["a", "b"])
    assert _sorted(per_key) == [("1", 1, True, "x", None), ("2", 2, True, "x", None), ("3", 2, False, None, None)]
    per_value = rs.origin_values(origin, per_key.where("not _alike"), ["k"], ["a", "b"])
    assert _sorted(per_value) == [("3", 0, "1x", 2), ("3", 1, "0", 1), ("3", 1, "1y", 1)]


def test_a_batch_reads_the_table_of_keys_once(spark, folder):
    origin, staging = sent_tables(spark, folder)
    columns = [c for c in origin.columns if c not in SEND_KEY]
    with rs.StaticTables(spark, run_folder(spark, "stream-reads")) as static:
        plan = rs.running_totals(origin, staging, SEND_KEY, columns, static)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("side_1[") == 1, plan
        keys = spark.table(f"{static.database}.side_1")
        assert spark.table(f"{static.database}.side_2").count() == keys.where("not _alike").count() > 0


def test_batches_with_and_without_mixed_keys_count_alike(spark):
    # Made-up rows: null and repeated keys, null and empty values.
    origin = spark.createDataFrame([("1", "x"), ("2", "x"), ("2", None), ("3", ""), (None, "x")], "k string, a string")
    staging = spark.createDataFrame([("1", None), ("2", None), ("2", "y"), ("3", ""), ("4", "x"), (None, "x")], "k string, a string")
    for rows, want in ((origin, {-2: 6, -1: 6, 0: 4}), (origin.where("a = 'x'"), {-2: 6, -1: 3, 0: 3}), (origin.limit(0), {-2: 6, -1: 0, 0: 0})):
        with rs.StaticTables(spark, run_folder(spark, "stream-mixed")) as static:
            assert dict(rows_of(rs.running_totals(rows, staging, ["k"], ["a"], static))) == want
