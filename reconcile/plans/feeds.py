"""The e-mail send feeds and how their two copies line up.

Each feed is delivered twice: the origin copy (trusted export) and the
staging copy (the same feed after a second load path).  This module names
their keys and the alignment each pair needs before comparing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcile.operators.comparison import Comparison
from reconcile.operators.schema import align_schema
from reconcile.sources.tables import read_extract

# The send key: one message of one job batch to one subscriber.
SEND_KEY = ["SubscriberKey", "BatchID", "JobID"]
# A send job and, for triggered jobs, its trigger definition.
JOB_KEY = ["JobID", "TriggererSendDefinitionObjectID", "TriggeredSendCustomerKey"]
# Load-date columns only the staging sent copy has.
STAGING_LOAD_COLUMNS = ["FileYear", "FileMonth"]
# Origin bounce columns and the names the staging copy uses for them.
BOUNCE_RENAMES = {"ClientId": "AccountID", "TriggeredSendExternalKey": "TriggeredSendCustomerKey"}
# Job columns only the origin copy has.
JOB_ORIGIN_ONLY = ["CampaignID"]

SENT_ORIGIN, SENT_STAGING = "sent_origin", "sent_staging"
BOUNCE_ORIGIN, BOUNCE_STAGING = "bounce_origin", "bounce_staging"
JOB_ORIGIN, JOB_STAGING = "job_origin", "job_staging"


def sent_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_extract(spark, folder, SENT_ORIGIN), read_extract(spark, folder, SENT_STAGING)


def bounce_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bounce copies, origin renamed to the staging names."""
    origin = align_schema(read_extract(spark, folder, BOUNCE_ORIGIN), rename=BOUNCE_RENAMES)
    return origin, read_extract(spark, folder, BOUNCE_STAGING)


def job_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Job copies, origin-only columns dropped."""
    origin = align_schema(read_extract(spark, folder, JOB_ORIGIN), drop=JOB_ORIGIN_ONLY)
    return origin, read_extract(spark, folder, JOB_STAGING)


def sent_comparison(spark: SparkSession, folder: str, distinct: bool = False) -> Comparison:
    """Origin against staging sent rows on the send key.

    Compared columns are origin's non-key columns; staging's load-date
    columns take part only in whole-row distinctness.
    """
    origin, staging = sent_tables(spark, folder)
    return Comparison(origin, staging, SEND_KEY, distinct=distinct)


def bounce_comparison(spark: SparkSession, folder: str) -> Comparison:
    origin, staging = bounce_tables(spark, folder)
    return Comparison(origin, staging, SEND_KEY)


def job_comparison(spark: SparkSession, folder: str) -> Comparison:
    origin, staging = job_tables(spark, folder)
    return Comparison(origin, staging, JOB_KEY)
