"""Reconciliation jobs over the sent extracts (one row per delivered message).

Every function takes a session and the folder holding the feed tables and
returns a DataFrame.  Jobs that also write files put them in a fresh folder
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.operators.changes import row_changes
from reconcile.operators.ordering import change_flags
from reconcile.operators.tables import key_count_diffs, key_counts, union_all
from reconcile.plans.feeds import SEND_KEY, STAGING_LOAD_COLUMNS, sent_comparison, sent_tables
from reconcile.session import run_folder
from reconcile.sources.delimited import export_diffs, read_diffs
from reconcile.sources.report_text import write_report_text

# A monitoring-list subscriber: present in many jobs, handy for drill-downs.
MONITORING_SUBSCRIBER = "63CBE1E459320DD7F85507DA4C69F9D2"


def publish_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Write a report table and its text rendering; return the written table.

    The report is computed once: the text file and the returned frame both
    read the written table.
    """
    out = run_folder(spark, name)
    report.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_report_text(table, f"{out}/text")
    return table


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: row totals, matched pairs and differing pairs per column.

    Also writes the report as a text file next to its table.
    """
    return publish_report(spark, sent_comparison(spark, folder).report(), "sent_report")


def matched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every origin/staging pair sharing a send key, values side by side."""
    return sent_comparison(spark, folder).matched()


def matched_rows_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs after removing whole-row repeats on each side."""
    return sent_comparison(spark, folder, distinct=True).matched()


def row_diff_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair, a 0/1 difference flag for each compared column."""
    return sent_comparison(spark, folder).flags()


def column_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair and column with both values and a difference flag."""
    return sent_comparison(spark, folder).column_compare()


def labeled_diffs(spark: SparkSession, folder: str, column: str = "EventDate") -> DataFrame:
    """Pairs whose values differ in one column, with side-labelled values."""
    return sent_comparison(spark, folder).labeled_diffs(column)


def key_lookup(spark: SparkSession, folder: str, subscriber_key: str = MONITORING_SUBSCRIBER) -> DataFrame:
    """Pairs of one subscriber, given only that part of the send key."""
    return sent_comparison(spark, folder).key_lookup(SubscriberKey=subscriber_key)


def right_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose send key origin does not know (all staging columns)."""
    return sent_comparison(spark, folder).right_only()


def left_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Origin rows whose send key staging lacks: sends lost by the load."""
    return sent_comparison(spark, folder).left_only()


def wide_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Differing pairs, showing only differing cells of columns that differ."""
    return sent_comparison(spark, folder).wide_diff()


def diff_counts_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched send key, differing pairs per column."""
    return sent_comparison(spark, folder).diff_counts_by_key()


def changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compared columns with at least one differing pair, with counts."""
    return sent_comparison(spark, folder).changed_columns()


def side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair: key, origin values, staging values and difference flags."""
    return sent_comparison(spark, folder).side_by_side()


def changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct send keys with at least one differing pair."""
    return sent_comparison(spark, folder).changed_keys()


def clean_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Matched send keys none of whose pairs differs."""
    return sent_comparison(spark, folder).clean_keys()


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct send keys of rows without a partner on the other side."""
    return sent_comparison(spark, folder).unmatched_keys()


def origin_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each send key occurs in the origin extract."""
    origin, _ = sent_tables(spark, folder)
    return key_counts(origin, SEND_KEY)


def key_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Send keys on both sides that occur a different number of times."""
    origin, staging = sent_tables(spark, folder)
    return key_count_diffs(origin, staging, SEND_KEY)


def copies_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both sent copies in one table by column position, repeats kept."""
    origin, staging = sent_tables(spark, folder)
    return union_all([origin, staging.drop(*STAGING_LOAD_COLUMNS)])


def presence_audit(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every unpartnered sent row, labelled by side; written per side.

    The rows are written to one directory per side of ``output`` (a fresh
    folder by default), in place of earlier ones, and read back.
    """
    out = output or run_folder(spark, "sent_presence")
    rows = sent_comparison(spark, folder).unmatched()
    rows.write.mode("overwrite").partitionBy("side").parquet(out)
    back = spark.read.schema(rows.schema).parquet(out)
    return back.select("side", *[c for c in rows.columns if c != "side"])


def diff_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export every per-column difference, one delimited directory per column.

    Replaces a previous export in ``output`` (a fresh folder by default) and
    returns the rows read back from the written files.
    """
    out = output or run_folder(spark, "sent_diffs")
    export_diffs(sent_comparison(spark, folder).column_diffs(), out)
    return read_diffs(spark, out, SEND_KEY)


def staging_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The row changes that turn the staging extract into the origin extract, to repair a load without repeating it."""
    return row_changes(*sent_tables(spark, folder))


def diff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: differing pairs per compared column."""
    return sent_comparison(spark, folder).diff_counts()


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of reconciliation totals (rows, pairs, one-sided, changed)."""
    return sent_comparison(spark, folder).summary_totals()


def realigned_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Per send key and column, sorted origin and staging values paired by position."""
    return sent_comparison(spark, folder).realigned()


def double_check(spark: SparkSession, folder: str) -> DataFrame:
    """Differences per column that survive realigning each key's values."""
    return sent_comparison(spark, folder).realigned_counts()


def duplicate_key_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise difference counts beside the counts that survive realignment."""
    comp = sent_comparison(spark, folder).without_alike()
    pair = comp.diff_counts()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c + "_diff").alias("pair_diffs")) for c in comp.columns])
    pairs_long = pair.select(F.inline(cells))
    realigned = comp.realigned_counts_by_column().withColumnRenamed("diff_count", "realigned_diffs")
    return (
        realigned.join(pairs_long, "column_name")
        .orderBy("_order")
        .select("column_name", F.col("pair_diffs").cast("bigint"), F.col("realigned_diffs").cast("bigint"))
    )


def lag_match_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair, whether staging fails to match the origin value one pair earlier."""
    return sent_comparison(spark, folder).lag_match_flags(1)


def lag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shifted-load check: per column, pairs failing the one-pair-back match."""
    return sent_comparison(spark, folder).lag_match_counts(1)


def shift_offset_search(spark: SparkSession, folder: str) -> DataFrame:
    """Row offsets 1 to 5: which best explains the differences as a shift."""
    return sent_comparison(spark, folder).shift_search((1, 2, 3, 4, 5))


def origin_lag_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Within origin, flag values that differ from the previous row's."""
    origin, _ = sent_tables(spark, folder)
    others = [c for c in origin.columns if c not in SEND_KEY]
    return change_flags(origin, SEND_KEY, others, 1)
