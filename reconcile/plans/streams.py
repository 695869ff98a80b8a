"""Streaming reconciliation jobs: the staging copy arrives as a stream.

The staging table, one Parquet file or a folder of them, is read by a file
stream source, so new files dropped into the folder are picked up by the next
run from the same checkpoint.
Each job takes the folders for its output and its checkpoint and returns the
final written result; run again with the same two, it resumes.  By default
both lie in a fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcile.plans.feeds import BOUNCE_STAGING, SEND_KEY, SENT_STAGING, bounce_tables, sent_tables
from reconcile.session import run_folder
from reconcile.sources.tables import table_path
from reconcile.streaming import reconcile_stream as rs


def _stream_of(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """The table in ``folder`` as a file stream, whether it is one Parquet file or a folder of them.

    A stream source takes a single file only by a pattern; this one matches nothing but the table.
    """
    return rs.staging_stream(spark, table_path(folder, f"{{{table}}}"), schema, base_path=folder)


def _sent_columns(origin: DataFrame) -> list[str]:
    return [c for c in origin.columns if c not in SEND_KEY]


def sent_staging_stream_report(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Summary report of staging sent rows streamed against origin."""
    origin, staging = sent_tables(spark, folder)
    out = run_folder(spark, "sent_stream_report")
    stream = _stream_of(spark, folder, SENT_STAGING, staging.schema)
    return rs.stream_report(origin, stream, SEND_KEY, _sent_columns(origin), output or f"{out}/report", checkpoint or f"{out}/checkpoint")


def sent_staging_stream_right_only(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Staging sent rows with a send key unknown to origin, appended as they stream in."""
    origin, staging = sent_tables(spark, folder)
    out = run_folder(spark, "sent_stream_right_only")
    stream = _stream_of(spark, folder, SENT_STAGING, staging.schema)
    return rs.stream_right_only(origin, stream, SEND_KEY, output or f"{out}/rows", checkpoint or f"{out}/checkpoint")


def sent_stream_changed_keys(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Send keys with a differing pair, listed as soon as a staging row shows the difference."""
    origin, staging = sent_tables(spark, folder)
    out = run_folder(spark, "sent_stream_changed_keys")
    stream = _stream_of(spark, folder, SENT_STAGING, staging.schema)
    return rs.stream_changed_keys(origin, stream, SEND_KEY, _sent_columns(origin), output or f"{out}/keys", checkpoint or f"{out}/checkpoint")


def sent_stream_presence_by_job(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per send job: staging rows arrived and rows without an origin partner."""
    origin, staging = sent_tables(spark, folder)
    out = run_folder(spark, "sent_stream_presence")
    stream = _stream_of(spark, folder, SENT_STAGING, staging.schema)
    return rs.stream_presence_by_group(origin, stream, SEND_KEY, "JobID", output or f"{out}/table", checkpoint or f"{out}/checkpoint")


def bounce_staging_stream_diff_counts(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per-column differing bounce pairs, kept current as staging bounces stream in."""
    origin, staging = bounce_tables(spark, folder)
    out = run_folder(spark, "bounce_stream_diffs")
    stream = _stream_of(spark, folder, BOUNCE_STAGING, staging.schema)
    columns = [c for c in origin.columns if c not in SEND_KEY]
    return rs.stream_diff_counts(origin, stream, SEND_KEY, columns, output or f"{out}/table", checkpoint or f"{out}/checkpoint")


def sent_stream_diff_pairs(
    spark: SparkSession,
    folder: str,
    staging_source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_batch: rs.BatchHook | None = None,
) -> DataFrame:
    """Per-column differing sent pairs over a staging stream read from ``staging_source``.

    Restartable: run again with the same ``checkpoint`` and ``output`` to
    resume; consumed files and running totals come from the checkpoint.
    """
    origin, staging = sent_tables(spark, folder)
    stream = rs.staging_stream(spark, staging_source, staging.schema, max_files_per_trigger)

    return rs.stream_diff_pairs(origin, stream, SEND_KEY, _sent_columns(origin), output, checkpoint, on_batch)
