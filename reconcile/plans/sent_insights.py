"""Diagnostics over the sent reconciliation: where, when and why copies differ.

Each function takes a session and the folder of feed tables and returns a
DataFrame.  Counts that are sums over pairs come from per-key pair
statistics, so repeated keys never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcile.functions.columns import all_present, blank, col, count_true, event_time
from reconcile.functions.text import cosmetic_form
from reconcile.operators import estimates, pairstats
from reconcile.operators.comparison import Comparison
from reconcile.operators.drivers import difference_drivers
from reconcile.operators.passes import match_in_passes
from reconcile.operators.tables import counts_by_key_across, rows_per_key
from reconcile.plans.feeds import (
    BOUNCE_ORIGIN,
    BOUNCE_STAGING,
    JOB_ORIGIN,
    SEND_KEY,
    STAGING_LOAD_COLUMNS,
    sent_comparison,
    sent_tables,
)
from reconcile.session import run_folder
from reconcile.sources.tables import read_extract

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20261101


def _columns_grid(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row per compared column with its order; bounded by the schema width."""
    return F.broadcast(spark.createDataFrame([(c, j) for j, c in enumerate(columns)], "column_name string, _order int"))


def diff_counts_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per send job: matched pairs and pairs with any value difference."""
    stats = sent_comparison(spark, folder).key_pairs()
    return stats.groupBy("JobID").agg(
        F.sum("pairs").cast("bigint").alias("matched_pairs"),
        F.sum("any_diff").cast("bigint").alias("differing_pairs"),
    )


def diff_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """For each differing column, the job, account, domain, day or other origin value where its differences concentrate."""
    comp = sent_comparison(spark, folder)
    traits = {c: F.substring_index(c, " ", 1) if c == "EventDate" else col(c) for c in comp.left_input.columns}
    return difference_drivers(comp.left, comp.right, comp.keys, comp.columns, traits)


#: From the send key to looser keys, for rows whose key is damaged.
FALLBACK_KEYS = [SEND_KEY, ["SubscriberID", "BatchID", "JobID"], ["SubscriberID", "JobID"]]


def fallback_match(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs found in passes over ever looser keys, and the rows that none of them pairs."""
    return match_in_passes(*sent_tables(spark, folder), FALLBACK_KEYS)


def changed_columns_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per send job and compared column with differing pairs: how many differ."""
    comp = sent_comparison(spark, folder)
    per_job = comp.key_stats(by=["JobID"]).groupBy("JobID").agg(*[F.sum(c + "_diff").cast("bigint").alias(c) for c in comp.columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("diff_count")) for c in comp.columns])
    return per_job.select("JobID", F.inline(cells)).where("diff_count > 0")


def diff_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin event day (date part of EventDate): matched and differing pairs."""
    comp = sent_comparison(spark, folder)
    stats = pairstats.pair_counts_by_left_value(
        comp.left,
        comp.right,
        comp.keys,
        comp.columns,
        "EventDate",
        lambda text: F.to_date(F.try_to_timestamp(F.substring(text, 1, 10), F.lit("MM/dd/yyyy"))),
        "event_day",
    )
    return stats.withColumnsRenamed({"pairs": "matched_pairs", "any_diff": "differing_pairs"})


def presence_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per send job: rows on each side and rows without a partner on each side."""
    origin, staging = sent_tables(spark, folder)

    def marked(df: DataFrame, other: DataFrame, side: int) -> DataFrame:
        # Rows with a null key part are lone without a join, so they never
        # crowd into one shuffle partition.
        keys = other.where(all_present(SEND_KEY)).select(*SEND_KEY).distinct().withColumn("_hit", F.lit(True))
        keyed = df.where(all_present(SEND_KEY)).select(*SEND_KEY).join(keys, SEND_KEY, "left").select(
            "JobID", F.lit(side).alias("_side"), F.col("_hit").isNull().alias("_lone")
        )
        loose = df.where(~all_present(SEND_KEY)).select("JobID", F.lit(side).alias("_side"), F.lit(True).alias("_lone"))
        return keyed.unionByName(loose)

    both = marked(origin, staging, 0).unionByName(marked(staging, origin, 1))
    return both.groupBy("JobID").agg(
        count_true(F.col("_side") == 0).alias("left_rows"),
        count_true(F.col("_side") == 1).alias("right_rows"),
        count_true((F.col("_side") == 0) & F.col("_lone")).alias("left_only_rows"),
        count_true((F.col("_side") == 1) & F.col("_lone")).alias("right_only_rows"),
    )


def jobs_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Send jobs used in either sent extract with no row in the origin job extract."""
    origin, staging = sent_tables(spark, folder)
    used = (
        origin.select("JobID", F.lit(0).alias("_s"))
        .unionByName(staging.select("JobID", F.lit(1).alias("_s")))
        .groupBy("JobID")
        .agg(count_true(F.col("_s") == 0).alias("origin_rows"), count_true(F.col("_s") == 1).alias("staging_rows"))
    )
    known = read_extract(spark, folder, JOB_ORIGIN).select("JobID").where(F.col("JobID").isNotNull()).distinct()
    return used.join(known, "JobID", "left_anti")


def key_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Null and blank send-key parts per side and key column (six rows).

    Rows with a null or blank key part are also written aside, per side, so
    they can be kept out of a reconciliation.
    """
    origin, staging = sent_tables(spark, folder)
    out = run_folder(spark, "sent_key_quarantine")
    frames = []
    for side, df in (("left", origin), ("right", staging)):
        bad = F.lit(False)
        for k in SEND_KEY:
            bad = bad | col(k).isNull() | blank(col(k))
        df.where(bad).write.mode("overwrite").parquet(f"{out}/{side}")
        agg = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[count_true(col(k).isNull()).alias(f"_null_{k}") for k in SEND_KEY],
            *[count_true(blank(col(k))).alias(f"_blank_{k}") for k in SEND_KEY],
        )
        cells = F.array(
            *[
                F.struct(
                    F.lit(side).alias("side"),
                    F.lit(k).alias("column_name"),
                    F.col("_total").alias("total_rows"),
                    F.col(f"_null_{k}").alias("null_rows"),
                    F.col(f"_blank_{k}").alias("blank_rows"),
                )
                for k in SEND_KEY
            ]
        )
        frames.append(agg.select(F.inline(cells)))
    return frames[0].unionByName(frames[1])


def top_duplicated_keys(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The send keys repeated most often in origin, ranked (ties by key)."""
    origin, _ = sent_tables(spark, folder)
    order = [F.col("row_count").desc()] + [col(k).asc() for k in SEND_KEY]
    best = rows_per_key(origin, SEND_KEY).orderBy(*order).limit(top)
    # At most ``top`` rows reach this window.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("key_rank"), *SEND_KEY, "row_count")


def diff_examples(spark: SparkSession, folder: str, per_column: int = 5) -> DataFrame:
    """For each differing column, its first differing pairs in key order.

    Spark keeps only the first few rows per column in every task before
    the shuffle, so no column's differences gather in one place; each key
    contributes only the few value combinations that can come first (see
    :func:`reconcile.operators.pairstats.first_differing_pairs`).
    """
    comp = sent_comparison(spark, folder)
    return pairstats.first_differing_pairs(comp.left, comp.right, comp.keys, comp.columns, per_column)


def cosmetic_diff_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: differing sent pairs split into cosmetic and substantive ones."""
    return split_cosmetic(spark, sent_comparison(spark, folder))


def split_cosmetic(spark: SparkSession, comp: Comparison) -> DataFrame:
    """Per column of a comparison: differing pairs split into cosmetic and substantive ones.

    Cosmetic: both values non-null and equal once outer white space is
    removed, Unicode is NFC and text is lower-cased.  Differing pairs come
    from per-key pair statistics; cosmetic pairs from
    :func:`reconcile.operators.pairstats.equal_form_pairs`, which applies the
    normaliser to distinct values of changed keys only.
    """
    diffs = comp.diff_counts()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c + "_diff").alias("diff_pairs")) for c in comp.columns])
    per_column = diffs.select(F.inline(cells))
    cosmetic = pairstats.equal_form_pairs(comp.left, comp.right, comp.keys, comp.columns, cosmetic_form)
    return (
        _columns_grid(spark, comp.columns)
        .join(per_column, "column_name", "left")
        .join(cosmetic, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("diff_pairs", F.lit(0)).cast("bigint").alias("diff_pairs"),
            F.coalesce("form_pairs", F.lit(0)).cast("bigint").alias("cosmetic_pairs"),
        )
        .withColumn("substantive_pairs", F.col("diff_pairs") - F.col("cosmetic_pairs"))
    )


def eventdate_offset_profile(spark: SparkSession, folder: str, column: str = "EventDate") -> DataFrame:
    """Time offsets (staging minus origin, seconds) behind EventDate differences.

    Each side is first folded to (send key, EventDate) counts, so repeated
    rows collapse; a combination of two differing values stands for the
    product of its counts in pairs.
    """
    origin, staging = sent_tables(spark, folder)

    def folded(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(all_present(SEND_KEY))
            .groupBy(*SEND_KEY, col(column).alias(name))
            .agg(F.count(F.lit(1)).alias(name + "_n"))
        )

    combos = folded(origin, "_l").join(folded(staging, "_r"), SEND_KEY).where(~F.col("_l").eqNullSafe(F.col("_r")))
    offset = F.timestamp_diff("SECOND", event_time(F.col("_l")), event_time(F.col("_r")))
    return combos.groupBy(offset.cast("bigint").alias("offset_seconds")).agg(
        F.sum(F.col("_l_n") * F.col("_r_n")).cast("bigint").alias("pairs")
    )


def feed_key_counts_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Per send key, its row count in both sent and both bounce extracts."""
    so, ss = sent_tables(spark, folder)
    tables = {
        "sent_origin_count": so,
        "sent_staging_count": ss,
        "bounce_origin_count": read_extract(spark, folder, BOUNCE_ORIGIN),
        "bounce_staging_count": read_extract(spark, folder, BOUNCE_STAGING),
    }
    return counts_by_key_across(tables, SEND_KEY)


def bounce_without_send(spark: SparkSession, folder: str) -> DataFrame:
    """Origin bounces whose send key has no origin sent row, counted per key."""
    bounces = read_extract(spark, folder, BOUNCE_ORIGIN)
    sent_o, _ = sent_tables(spark, folder)
    sends = sent_o.where(all_present(SEND_KEY)).select(*SEND_KEY).distinct()
    # A bounce with a null key part is orphaned without a join.
    keyed = bounces.where(all_present(SEND_KEY)).select(*SEND_KEY).join(sends, SEND_KEY, "left_anti")
    orphans = keyed.unionByName(bounces.where(~all_present(SEND_KEY)).select(*SEND_KEY))
    return orphans.groupBy(*SEND_KEY).agg(F.count(F.lit(1)).alias("bounce_rows"))


# ---------------------------------------------------------------- estimates


def approx_changed_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct send keys with a value difference.

    Per-key pair statistics already hold one row per matched key, so the
    count is exact and costs one aggregate, with no pair ever built.
    """
    stats = sent_comparison(spark, folder).key_pairs()
    return stats.agg(count_true(F.col("any_diff") > 0).cast("double").alias("changed_keys_estimate"))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct send keys per side, from a sketch."""
    origin, staging = sent_tables(spark, folder)
    lft = estimates.approx_distinct_keys(origin, SEND_KEY).select(F.lit("left").alias("side"), "*")
    rgt = estimates.approx_distinct_keys(staging, SEND_KEY).select(F.lit("right").alias("side"), "*")
    return lft.unionByName(rgt)


def approx_unmatched_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct send keys on one side only, from sketches."""
    origin, staging = sent_tables(spark, folder)
    return estimates.approx_one_sided_keys(origin, staging, SEND_KEY)


def sampled_diff_rates(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Per column difference rate over a Bernoulli sample of matched pairs.

    The sample's counts are drawn from pair statistics, so no pair is built; see
    :func:`reconcile.operators.pairstats.sampled_pair_counts`.
    """
    comp = sent_comparison(spark, folder)
    agg = pairstats.sampled_pair_counts(comp.left, comp.right, comp.keys, comp.columns, fraction, seed)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_n").cast("bigint").alias("sampled_pairs"),
                (F.col(f"_d{j}") / F.col("_n")).cast("double").alias("diff_rate"),
            )
            for j, c in enumerate(comp.columns)
        ]
    )
    return agg.select(F.inline(cells))


def fingerprint_diff_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Send keys whose whole-row multisets differ, found by per-key fingerprints."""
    origin, staging = sent_tables(spark, folder)
    staging = staging.drop(*STAGING_LOAD_COLUMNS)
    return estimates.fingerprint_diff_keys(origin, staging, SEND_KEY, origin.columns)


def key_multiplicity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of rows per send key on each side, exact maximum."""
    origin, staging = sent_tables(spark, folder)
    lft = estimates.multiplicity_quantiles(origin, SEND_KEY).select(F.lit("left").alias("side"), "*")
    rgt = estimates.multiplicity_quantiles(staging, SEND_KEY).select(F.lit("right").alias("side"), "*")
    return lft.unionByName(rgt)
