"""Manifest-driven reconciliation of many table pairs.

The manifest lists, per dataset, the origin and staging tables, the key
columns (names may differ in case from the schema), renames to apply to the
origin table and columns to drop from whichever table has them.  It is
configuration with a handful of rows, so it is read on the driver; every
dataset's comparison runs as its own distributed job.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.functions.columns import col
from reconcile.operators.column_profiles import compare_profiles
from reconcile.operators.comparison import TOTALS, Comparison
from reconcile.operators.schema import SchemaError, align_schema, resolve_names
from reconcile.session import run_folder
from reconcile.sources.delimited import DELIMITER, export_diffs, read_diffs
from reconcile.sources.report_text import write_report_text
from reconcile.sources.tables import as_text_columns, table_path

T = TypeVar("T")

MANIFEST = "feed_manifest"
REPORT_COLUMNS = "position int, section string, metric string, value bigint"
REPORT_SCHEMA = f"{REPORT_COLUMNS}, dataset string"
MANIFEST_COLUMNS = ["dataset", "origin_table", "staging_table", "key_columns", "origin_renames", "drop_columns"]


class ManifestStop(RuntimeError):
    """Raised on purpose to stop a manifest run partway (used to test restarts)."""


@dataclass
class DatasetSpec:
    dataset: str
    origin_table: str
    staging_table: str
    key_columns: list[str]
    origin_renames: dict[str, str] = field(default_factory=dict)
    drop_columns: list[str] = field(default_factory=list)


def read_manifest(spark: SparkSession, folder: str) -> list[DatasetSpec]:
    """The manifest's datasets, validated: required columns, unique names."""
    df = spark.read.parquet(table_path(folder, MANIFEST))
    missing = [c for c in MANIFEST_COLUMNS if c not in df.columns]
    if missing:
        raise SchemaError("manifest lacks columns: " + ", ".join(missing))
    specs = []
    for r in df.select(*MANIFEST_COLUMNS).orderBy("dataset").collect():
        if r["dataset"] is None or r["origin_table"] is None or r["staging_table"] is None or not r["key_columns"]:
            raise SchemaError(f"manifest row {r['dataset']!r} is incomplete")
        specs.append(
            DatasetSpec(
                dataset=r["dataset"],
                origin_table=r["origin_table"],
                staging_table=r["staging_table"],
                key_columns=list(r["key_columns"]),
                origin_renames={x["from_name"]: x["to_name"] for x in (r["origin_renames"] or [])},
                drop_columns=list(r["drop_columns"] or []),
            )
        )
    names = [s.dataset for s in specs]
    if len(set(names)) != len(names):
        raise SchemaError("manifest repeats a dataset")
    return specs


def _try_read(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException:
        return None


def aligned_tables(spark: SparkSession, folder: str, spec: DatasetSpec) -> tuple[DataFrame, DataFrame]:
    """A dataset's origin and staging tables: origin's columns renamed, then the listed ones dropped from both."""
    origin = as_text_columns(spark.read.parquet(table_path(folder, spec.origin_table)))
    staging = as_text_columns(spark.read.parquet(table_path(folder, spec.staging_table)))
    return align_schema(origin, drop=spec.drop_columns, rename=spec.origin_renames), align_schema(staging, drop=spec.drop_columns)


def comparison_for(spark: SparkSession, folder: str, spec: DatasetSpec) -> Comparison:
    """Compare a dataset's aligned tables on its key, whose names resolve ignoring case.

    An origin column missing from staging fails.
    """
    origin, staging = aligned_tables(spark, folder, spec)
    keys = resolve_names(spec.key_columns, origin.columns)
    resolve_names(keys, staging.columns)
    absent = [c for c in origin.columns if c not in staging.columns]
    if absent:
        raise SchemaError(f"{spec.dataset}: origin columns missing from staging: " + ", ".join(absent))
    return Comparison(origin, staging, keys)


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every dataset before reconciling: one row per dataset and check.

    Checks: tables_exist, keys_resolve, renames_valid, drops_valid,
    columns_align.  ``detail`` names what failed; a check whose input
    failed is false and names that input.
    """
    rows = []
    for spec in read_manifest(spark, folder):
        origin = _try_read(spark, folder, spec.origin_table)
        staging = _try_read(spark, folder, spec.staging_table)
        results: dict[str, tuple[bool, str | None]] = {}
        lost = [t for t, df in ((spec.origin_table, origin), (spec.staging_table, staging)) if df is None]
        results["tables_exist"] = (not lost, ", ".join(lost) or None)
        if lost:
            for name in ("keys_resolve", "renames_valid", "drops_valid", "columns_align"):
                results[name] = (False, "tables_exist")
        else:
            bad_renames = [a for a in spec.origin_renames if a not in origin.columns]
            results["renames_valid"] = (not bad_renames, ", ".join(bad_renames) or None)
            renamed = [spec.origin_renames.get(c, c) for c in origin.columns]
            bad_drops = [d for d in spec.drop_columns if d not in renamed and d not in staging.columns]
            results["drops_valid"] = (not bad_drops, ", ".join(bad_drops) or None)
            o_cols = [c for c in renamed if c not in spec.drop_columns]
            s_cols = [c for c in staging.columns if c not in spec.drop_columns]
            unresolved = [
                k for k in spec.key_columns
                if sum(c.lower() == k.lower() for c in o_cols) != 1 or sum(c.lower() == k.lower() for c in s_cols) != 1
            ]
            results["keys_resolve"] = (not unresolved, ", ".join(unresolved) or None)
            if bad_renames:
                results["columns_align"] = (False, "renames_valid")
            elif bad_drops:
                results["columns_align"] = (False, "drops_valid")
            else:
                absent = [c for c in o_cols if c not in s_cols]
                results["columns_align"] = (not absent, ", ".join(absent) or None)
        for name in ("tables_exist", "keys_resolve", "renames_valid", "drops_valid", "columns_align"):
            ok, detail = results[name]
            rows.append((spec.dataset, name, ok, None if ok else detail))
    return spark.createDataFrame(rows, "dataset string, check_name string, passed boolean, detail string")


def _for_each(
    spark: SparkSession, folder: str, specs: list[DatasetSpec], make: Callable[[SparkSession, str, DatasetSpec], T], errors: dict[str, str] | None = None
) -> Iterator[tuple[DatasetSpec, T]]:
    """What ``make`` returns for each dataset whose tables and columns are as the manifest says.

    Each of the others is named in a warning and, with its error, in ``errors``.
    """
    for spec in specs:
        try:
            made = make(spark, folder, spec)
        except (SchemaError, AnalysisException) as error:
            warnings.warn(f"dataset {spec.dataset!r} is not reconciled: {error}", stacklevel=3)
            if errors is not None:
                errors[spec.dataset] = str(error)
        else:
            yield spec, made


def _per_dataset(spark: SparkSession, specs: list[DatasetSpec], frames: dict[str, DataFrame], schema: str) -> DataFrame:
    """The frames of all datasets under each other with a dataset column; fails if none of several datasets has one."""
    if specs and not frames:
        raise SchemaError("no dataset can be reconciled: " + ", ".join(s.dataset for s in specs))
    named = [frame.select(F.lit(name).alias("dataset"), "*") for name, frame in frames.items()]
    return reduce(DataFrame.unionByName, named) if named else spark.createDataFrame([], f"dataset string, {schema}")


def _write_errors(spark: SparkSession, errors: dict[str, str], output: str) -> None:
    """Replace the table of datasets that could not be reconciled, with why; empty if all could."""
    spark.createDataFrame(sorted(errors.items()), "dataset string, error string").coalesce(1).write.mode("overwrite").parquet(f"{output}/errors")


def reconcile_manifest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Report rows of every manifest dataset, written as one combined table.

    Below ``output`` (by default a new folder) lie ``table``, one report text
    file per dataset in ``text``, and ``errors``, which names each dataset
    that could not be reconciled and why.  Returns the written table.
    """
    out = output or run_folder(spark, "manifest_reports")
    specs, errors = read_manifest(spark, folder), {}
    reports = {s.dataset: c.report() for s, c in _for_each(spark, folder, specs, comparison_for, errors)}
    _write_errors(spark, errors, out)
    _per_dataset(spark, specs, reports, REPORT_COLUMNS).write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/table")
    table = spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/table")
    for name in reports:
        write_report_text(table.where(F.col("dataset") == name), f"{out}/text/{name}")
    return table.select("dataset", "position", "section", "metric", "value")


def run_manifest_restartable(
    spark: SparkSession, folder: str, output: str, stop_after: int | None = None
) -> DataFrame:
    """Reconcile the manifest so that a stop and a restart equal one clean run.

    Each dataset's report goes to its own directory under ``output/reports``
    and is overwritten as a whole, so a partial write from a stopped run is
    replaced.  A marker under ``output/done`` is written only after the
    dataset's report is committed; a restart skips datasets with a marker.
    A dataset that can't be reconciled is named with its error in
    ``output/errors`` and tried again by a restart.  ``stop_after`` stops the
    run after that many datasets were finished in this call (to exercise
    restarts).
    """
    specs = read_manifest(spark, folder)
    done_path = f"{output}/done"
    finished: set[str] = set()
    existing = _try_read_parquet(spark, done_path)
    if existing is not None:
        finished = {r["dataset"] for r in existing.select("dataset").collect()}
    ran, errors = 0, {}
    for spec, comparison in _for_each(spark, folder, [s for s in specs if s.dataset not in finished], comparison_for, errors):
        if stop_after is not None and ran >= stop_after:
            raise ManifestStop(f"stopped before {spec.dataset}")
        comparison.report().write.mode("overwrite").parquet(f"{output}/reports/dataset={spec.dataset}")
        spark.createDataFrame([(spec.dataset,)], "dataset string").write.mode("append").parquet(done_path)
        ran += 1
    _write_errors(spark, errors, output)
    if not finished and not ran:
        return _per_dataset(spark, specs, {}, REPORT_COLUMNS)
    table = spark.read.schema(REPORT_SCHEMA).parquet(f"{output}/reports")
    return table.select("dataset", "position", "section", "metric", "value")


def _try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def reconcile_manifest_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the restartable reconciliation, stop it after one dataset, resume it.

    Returns the written result, which equals an uninterrupted run.
    """
    out = run_folder(spark, "manifest_restart")
    try:
        run_manifest_restartable(spark, folder, out, stop_after=1)
    except ManifestStop:
        pass
    return run_manifest_restartable(spark, folder, out)


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row of reconciliation totals per manifest dataset."""
    specs = read_manifest(spark, folder)
    totals = {s.dataset: c.summary_totals() for s, c in _for_each(spark, folder, specs, comparison_for)}
    return _per_dataset(spark, specs, totals, ", ".join(f"{name} bigint" for name in TOTALS))


def diff_export(
    spark: SparkSession, folder: str, output: str | None = None, mode: str = "overwrite", header: bool = True, delimiter: str = DELIMITER
) -> DataFrame:
    """Write every value difference of every dataset as delimited files below ``output`` and return what they hold.

    There is one directory per dataset and differing column.  The parts of a
    pair's key go into one field, as a JSON list in the manifest's order.  By
    default the files lie in a new folder.
    """
    out = output or run_folder(spark, "manifest_diffs")
    specs = read_manifest(spark, folder)
    diffs = {
        s.dataset: c.column_diffs().select(F.to_json(F.array(*[col(k) for k in c.keys])).alias("key_values"), "column_name", "left_value", "right_value")
        for s, c in _for_each(spark, folder, specs, comparison_for)
    }
    rows = _per_dataset(spark, specs, diffs, "key_values string, column_name string, left_value string, right_value string")
    places = ("dataset", "column_name")
    export_diffs(rows, out, mode=mode, delimiter=delimiter, header=header, partition_by=places)
    back = read_diffs(spark, out, ["key_values"], delimiter, header, places)
    return back.withColumn("key_values", F.from_json("key_values", "array<string>"))


def value_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Which origin value the staging load turns into which other value, and how consistently, in every manifest dataset."""
    specs = read_manifest(spark, folder)
    rewrites = {s.dataset: c.value_rewrites() for s, c in _for_each(spark, folder, specs, comparison_for)}
    return _per_dataset(spark, specs, rewrites, "column_name string, left_value string, right_value string, pairs bigint, left_pairs bigint")


def diff_triage(spark: SparkSession, folder: str) -> DataFrame:
    """A cause for every value difference of every manifest dataset, to tell real changes from the rest."""
    specs = read_manifest(spark, folder)
    found = {s.dataset: c.difference_causes() for s, c in _for_each(spark, folder, specs, comparison_for)}
    return _per_dataset(spark, specs, found, "column_name string, cause string, pairs bigint")


def profile_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct and extreme values of every column of every manifest dataset, origin (left) beside staging (right)."""
    specs = read_manifest(spark, folder)
    profiles = {s.dataset: compare_profiles(*tables) for s, tables in _for_each(spark, folder, specs, aligned_tables)}
    figures = [f"{side}_{name} bigint" for name in ("nulls", "distinct") for side in ("left", "right")] + ["shared_distinct bigint"]
    figures += [f"{side}_{name} string" for name in ("min", "max") for side in ("left", "right")]
    return _per_dataset(spark, specs, profiles, ", ".join(["column_name string", *figures]))


# Reference SQL for the three manifest datasets ---------------------------------

def _reference_pairs():
    from reconcile.plans.bounce import BOUNCE_COMPARED, _RENAMED
    from reconcile.plans.comparison_sql import PairSQL
    from reconcile.plans.feeds import JOB_KEY, SEND_KEY
    from reconcile.plans.jobs import JOB_COMPARED
    from reconcile.plans.sent_sql import COMPARED as SENT_COMPARED

    return {
        "bounces": PairSQL(f"(SELECT * RENAME ({_RENAMED}) FROM bounce_origin)", "bounce_staging", SEND_KEY, BOUNCE_COMPARED, []),
        "jobs": PairSQL("(SELECT * EXCLUDE (CampaignID) FROM job_origin)", "job_staging", JOB_KEY, JOB_COMPARED, []),
        "sent": PairSQL("sent_origin", "(SELECT * EXCLUDE (FileYear, FileMonth) FROM sent_staging)", SEND_KEY, SENT_COMPARED, []),
    }


MANIFEST_RECONCILE = "\nUNION ALL ".join(
    f"SELECT '{d}' AS dataset, * FROM ({p.report()})" for d, p in _reference_pairs().items()
)

FEED_RECONCILE_SCORECARD = "\nUNION ALL ".join(
    f"SELECT '{d}' AS dataset, * FROM ({p.with_} SELECT {p.scorecard_totals()})" for d, p in _reference_pairs().items()
)

FEED_VALUE_REWRITES = "\nUNION ALL ".join(f"SELECT '{d}' AS dataset, * FROM ({p.value_rewrites()})" for d, p in _reference_pairs().items())

FEED_PROFILE_COMPARE = "\nUNION ALL ".join(f"SELECT '{d}' AS dataset, * FROM ({p.profiles()})" for d, p in _reference_pairs().items())

MANIFEST_DIFF_EXPORT = "\nUNION ALL ".join(f"SELECT '{d}' AS dataset, * FROM ({p.listed_diffs()})" for d, p in _reference_pairs().items())
