"""Reading feed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcile.functions.columns import col


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text, names and order unchanged.

    Extracts are compared as delivered: numbers, flags and dates are text,
    nothing is trimmed or normalised.  Casting is a no-op for text columns.
    """
    return df.select(*[col(c).cast("string").alias(c) for c in df.columns])


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed extract with all columns as text."""
    return as_text_columns(read_table(spark, folder, name))
