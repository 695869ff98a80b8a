"""The difference of two tables as row changes, without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import col
from reconcile.operators.schema import with_common_types


def row_changes(wanted: DataFrame, given: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The inserts and deletes that turn ``given`` into ``wanted``: action, copies and the columns.

    Rows are equal if all columns (by default those of ``wanted``) are, null
    being equal to null.  One row is returned for each distinct row that the
    two tables hold unequally often; ``copies`` is by how many.  Every row
    counts once for or against, so one aggregate does it, and rows that repeat
    combine before they are shuffled.
    """
    columns = list(wanted.columns if columns is None else columns)
    wanted, given = with_common_types(wanted, given, columns)
    names = [col(c) for c in columns]
    signed = wanted.select(*names, F.lit(1).alias("_sign")).unionByName(given.select(*names, F.lit(-1).alias("_sign")))
    surplus = signed.groupBy(*names).agg(F.sum("_sign").alias("_surplus")).where("_surplus != 0")
    action = F.when(F.col("_surplus") > 0, "insert").otherwise("delete")
    return surplus.select(action.alias("action"), F.abs("_surplus").alias("copies"), *names)


def apply_changes(given: DataFrame, changes: DataFrame) -> DataFrame:
    """``given`` after the inserts and deletes of ``changes``, as many copies of each row as result.

    Only the columns that the changes name are returned.  A delete without a
    row to take off has no effect.
    """
    columns = [c for c in changes.columns if c not in ("action", "copies")]
    names = [col(c) for c in columns]
    signed = F.when(F.col("action") == "insert", F.col("copies")).otherwise(-F.col("copies"))
    both = given.select(*names, F.lit(1).cast("bigint").alias("_n")).unionByName(changes.select(*names, signed.alias("_n")))
    left = both.groupBy(*names).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return left.select(*names, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy")).drop("_copy")
