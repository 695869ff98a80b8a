"""Reconciliation jobs over the job extracts (one row per send job and trigger).

The key is the job id plus its trigger definition.  Scheduled jobs have no
trigger, so a key part is null and they never pair; they are always
unmatched.  The origin-only campaign column is dropped before comparing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcile.functions.text import same_after_nfc
from reconcile.functions.columns import col
from reconcile.plans.comparison_sql import PairSQL
from reconcile.plans.feeds import JOB_KEY, JOB_ORIGIN_ONLY, job_comparison
from reconcile.plans.sent import publish_report


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row totals, matched pairs and differing pairs per column; also as text."""
    return publish_report(spark, job_comparison(spark, folder).report(), "job_report")


def diff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: differing job pairs per compared column."""
    return job_comparison(spark, folder).diff_counts()


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct job keys without a partner, scheduled jobs included."""
    return job_comparison(spark, folder).unmatched_keys()


def changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct job keys with at least one differing pair."""
    return job_comparison(spark, folder).changed_keys()


def side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Per job pair: key, origin values, staging values and flags."""
    return job_comparison(spark, folder).side_by_side()


def realigned_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Per job key, column and position: sorted origin and staging values and is_diff."""
    return job_comparison(spark, folder).realigned()


def unicode_only_diffs(spark: SparkSession, folder: str, column: str = "EmailSubject") -> DataFrame:
    """Pairs whose subjects differ byte by byte but match after NFC.

    Only pairs that already differ reach the Python normaliser.
    """
    comp = job_comparison(spark, folder)
    diffs = comp.labeled_diffs(column)
    return diffs.where(same_after_nfc(col("left_" + column), col("right_" + column)))


# Reference SQL ---------------------------------------------------------------

# Compared job columns, in origin order.
JOB_COMPARED = [
    "EmailID", "AccountID", "FromName", "FromEmail", "SchedTime", "DeliveredTime", "JobType",
    "JobStatus", "EmailName", "EmailSubject", "Category", "CharacterSet",
]
_JOB = PairSQL(
    f"(SELECT * EXCLUDE ({', '.join(JOB_ORIGIN_ONLY)}) FROM job_origin)", "job_staging", JOB_KEY, JOB_COMPARED, []
)

JOB_RECONCILE_REPORT = _JOB.report()
JOB_DIFF_COUNTS = _JOB.diff_counts()
JOB_UNMATCHED_KEYS = _JOB.unmatched_keys()
JOB_CHANGED_KEYS = _JOB.changed_keys()
JOB_SIDE_BY_SIDE = _JOB.side_by_side()
