"""Exact profiles of the columns of two tables, side by side and without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import as_text, col


def compare_profiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per column of either table, with its figures on each side.

    Columns: column_name; left_nulls and right_nulls; left_distinct,
    right_distinct and shared_distinct (non-null values, the last on both
    sides); left_min, right_min, left_max and right_max in binary text order.
    Figures of a side without the column are null.

    All columns are unfolded into values and counted in one aggregate, so the
    number of jobs doesn't depend on the number of columns, and a value that
    fills a column is combined before it is shuffled.
    """
    names = list(dict.fromkeys([*left.columns, *right.columns]))

    def values(df: DataFrame, l: int, r: int) -> DataFrame:
        cells = [F.struct(F.lit(names.index(c)).alias("_column"), as_text(col(c), df.schema[c].dataType).alias("_value")) for c in df.columns]
        return df.select(F.inline(F.array(*cells)), F.lit(l).alias("_l"), F.lit(r).alias("_r"))

    spark = left.sparkSession
    # One row without a count for each column, so that columns of empty tables show up.
    every = spark.range(len(names)).select(F.col("id").cast("int").alias("_column"), F.lit(None).cast("string").alias("_value"), F.lit(0).alias("_l"), F.lit(0).alias("_r"))
    counted = values(left, 1, 0).unionByName(values(right, 0, 1)).unionByName(every).groupBy("_column", "_value").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    value, in_left, in_right = F.col("_value"), F.col("_l") > 0, F.col("_r") > 0
    found = counted.groupBy("_column").agg(
        F.sum(F.when(value.isNull(), F.col("_l")).otherwise(0)).alias("left_nulls"),
        F.sum(F.when(value.isNull(), F.col("_r")).otherwise(0)).alias("right_nulls"),
        F.count(F.when(in_left, value)).alias("left_distinct"),
        F.count(F.when(in_right, value)).alias("right_distinct"),
        F.count(F.when(in_left & in_right, value)).alias("shared_distinct"),
        F.min(F.when(in_left, value)).alias("left_min"),
        F.min(F.when(in_right, value)).alias("right_min"),
        F.max(F.when(in_left, value)).alias("left_max"),
        F.max(F.when(in_right, value)).alias("right_max"),
    )

    def has(side: DataFrame):
        return F.array(*[F.lit(c in side.columns) for c in names])[F.col("_column")]

    shown = {"left": has(left), "right": has(right), "shared": has(left) & has(right)}
    return found.select(
        F.array(*[F.lit(c) for c in names])[F.col("_column")].alias("column_name"),
        *[F.when(shown[c.split("_")[0]], F.col(c)).alias(c) for c in found.columns[1:]],
    )
