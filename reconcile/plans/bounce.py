"""Reconciliation jobs over the bounce extracts (one row per bounce event).

The origin copy names two columns differently; they are renamed to the
staging names before anything is compared.  A send can bounce more than
once, so send keys repeat and pairs multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcile.operators import key_trial as trial
from reconcile.operators.tables import key_count_diffs
from reconcile.plans.comparison_sql import PairSQL
from reconcile.plans.feeds import BOUNCE_ORIGIN, BOUNCE_RENAMES, BOUNCE_STAGING, SEND_KEY, bounce_comparison, bounce_tables
from reconcile.plans.sent import publish_report
from reconcile.plans.sent_insights import split_cosmetic
from reconcile.session import run_folder
from reconcile.sources.delimited import export_diffs, read_diffs
from reconcile.sources.tables import read_extract


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row totals, matched pairs and differing pairs per column; also as text."""
    return publish_report(spark, bounce_comparison(spark, folder).report(), "bounce_report")


#: Keys on which the bounce copies might be paired, from loose to strict.
CANDIDATE_KEYS = [["SubscriberID"], SEND_KEY, [*SEND_KEY, "IsUnique"], [*SEND_KEY, "Domain", "IsUnique"]]


def key_trial(spark: SparkSession, folder: str) -> DataFrame:
    """How well each candidate key pairs the bounce copies, to choose the one to reconcile on."""
    return trial.key_trial(*bounce_tables(spark, folder), CANDIDATE_KEYS)


def diff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: differing bounce pairs per compared column."""
    return bounce_comparison(spark, folder).diff_counts()


def changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compared bounce columns with at least one differing pair."""
    return bounce_comparison(spark, folder).changed_columns()


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct send keys of bounce rows without a partner."""
    return bounce_comparison(spark, folder).unmatched_keys()


def key_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Send keys on both sides whose bounce counts differ."""
    origin, staging = bounce_tables(spark, folder)
    return key_count_diffs(origin, staging, SEND_KEY)


def double_check(spark: SparkSession, folder: str) -> DataFrame:
    """Differences that survive realigning each send key's values."""
    return bounce_comparison(spark, folder).realigned_counts()


def cosmetic_diff_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: differing bounce pairs split into cosmetic and substantive ones."""
    return split_cosmetic(spark, bounce_comparison(spark, folder))


def realigned_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Per send key, column and position: sorted origin and staging values and is_diff."""
    return bounce_comparison(spark, folder).realigned()


def diff_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export per-column differences as delimited files, read back.

    Multi-line messages, delimiters and non-ASCII text survive the files.
    """
    out = run_folder(spark, "bounce_diffs")
    export_diffs(bounce_comparison(spark, folder).column_diffs(), out)
    return read_diffs(spark, out, SEND_KEY)


def column_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """For each origin column, the staging column whose values overlap it most.

    Similarity is the Jaccard index of the two sets of distinct non-null
    values.  Each side is reduced to distinct (column, value) pairs before
    the join on value, so a value meets at most one row per column on each
    side.
    """
    origin = read_extract(spark, folder, BOUNCE_ORIGIN)
    staging = read_extract(spark, folder, BOUNCE_STAGING)

    def cells(df: DataFrame, name: str) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").alias("v")) for c in df.columns])
        return df.select(F.inline(arr)).where(F.col("v").isNotNull()).distinct()

    a = cells(origin, "origin_column")
    b = cells(staging, "staging_column")
    sizes_a = a.groupBy("origin_column").agg(F.count(F.lit(1)).alias("na"))
    sizes_b = b.groupBy("staging_column").agg(F.count(F.lit(1)).alias("nb"))
    inter = a.join(b, "v").groupBy("origin_column", "staging_column").agg(F.count(F.lit(1)).alias("ni"))
    grid = spark.createDataFrame(
        [(x, y) for x in origin.columns for y in staging.columns], "origin_column string, staging_column string"
    )
    scored = (
        F.broadcast(grid)
        .join(inter, ["origin_column", "staging_column"], "left")
        .join(F.broadcast(sizes_a), "origin_column", "left")
        .join(F.broadcast(sizes_b), "staging_column", "left")
        .select(
            "origin_column",
            "staging_column",
            F.coalesce("ni", F.lit(0)).alias("ni"),
            F.coalesce("na", F.lit(0)).alias("na"),
            F.coalesce("nb", F.lit(0)).alias("nb"),
        )
    )
    union = F.col("na") + F.col("nb") - F.col("ni")
    scored = scored.withColumn(
        "similarity", F.when(union == 0, F.lit(0.0)).otherwise(F.col("ni") / union).cast("double")
    )
    best = Window.partitionBy("origin_column").orderBy(F.col("similarity").desc(), F.col("staging_column").asc())
    return (
        scored.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("origin_column", "staging_column", "similarity")
    )


# Reference SQL ---------------------------------------------------------------

# Compared bounce columns after renaming, in origin order.
BOUNCE_COMPARED = [
    "AccountID", "ListID", "SubscriberID", "EventDate", "EventType", "IsUnique", "Domain",
    "BounceCategoryID", "BounceCategory", "BounceSubcategoryID", "BounceSubcategory", "BounceTypeID",
    "BounceType", "SMTPCode", "SMTPBounceReason", "SMTPMessage", "TriggererSendDefinitionObjectID",
    "TriggeredSendCustomerKey",
]
_RENAMED = ", ".join(f"{a} AS {b}" for a, b in BOUNCE_RENAMES.items())
_BOUNCE = PairSQL(
    f"(SELECT * RENAME ({_RENAMED}) FROM bounce_origin)", "bounce_staging", SEND_KEY, BOUNCE_COMPARED, []
)

BOUNCE_RECONCILE_REPORT = _BOUNCE.report()
BOUNCE_DIFF_COUNTS = _BOUNCE.diff_counts()
BOUNCE_CHANGED_COLUMNS = _BOUNCE.changed_columns()
BOUNCE_UNMATCHED_KEYS = _BOUNCE.unmatched_keys()
BOUNCE_KEY_COUNT_AUDIT = _BOUNCE.key_count_audit()
BOUNCE_DOUBLE_CHECK = _BOUNCE.double_check()
BOUNCE_DIFF_EXPORT = _BOUNCE.diff_export()
BOUNCE_REALIGNED_COMPARE = _BOUNCE.realigned()

BOUNCE_KEY_TRIAL = "\nUNION ALL ".join(
    f"SELECT * FROM ({PairSQL(f'(SELECT * RENAME ({_RENAMED}) FROM bounce_origin)', 'bounce_staging', k, [c for c in [*SEND_KEY, *BOUNCE_COMPARED] if c not in k], []).key_trial()})"
    for k in CANDIDATE_KEYS
)
