"""Pipe-delimited files: lossless export, validated ingest with quarantine.

A default CSV round trip in Spark trims spaces on write, reads '' back as
null and splits values at line breaks.  The options below keep every value:

* leading and trailing white space is written as is;
* null is written as an unquoted empty field and '' as a quoted empty field
  (``""``); on read an unquoted empty field maps to a mark that is then turned
  into null.  A value that starts with the mark is written with one more in
  front, so no value reads as null;
* values holding the delimiter, quotes or line breaks are quoted, quotes are
  doubled, and reading in multi-line mode keeps such values whole.

Multi-line reading cannot split a file, so parallelism comes from the number
of files; writers therefore write one file per task by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcile.functions.columns import col
from reconcile.operators.schema import SchemaError

DELIMITER = "|"
# Never written alone; only an unquoted empty field reads as it.
_NULL_MARKER = "\u0000"


def write_options(delimiter: str = DELIMITER, header: bool = True) -> dict[str, str]:
    return {
        "sep": delimiter,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    }


def read_options(delimiter: str = DELIMITER, header: bool = True, multi_line: bool = True) -> dict[str, str]:
    return {
        "sep": delimiter,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": _NULL_MARKER,
        "emptyValue": "",
        "multiLine": str(multi_line).lower(),
    }


def write_delimited(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    files: int | None = None,
    mode: str = "overwrite",
    delimiter: str = DELIMITER,
    header: bool = True,
) -> None:
    """Write a table of text columns as delimited text, losslessly.

    ``files`` forces a file count per output directory (``1`` gives one
    file, written by one task); by default every task writes its own file.
    """
    if files is not None:
        df = df.repartition(files, *[col(c) for c in partition_by]) if partition_by else df.repartition(files)
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in partition_by]
    marked = {c: F.when(col(c).startswith(_NULL_MARKER), F.concat(F.lit(_NULL_MARKER), col(c))).otherwise(col(c)) for c in texts}
    writer = df.select(*[marked.get(c, col(c)).alias(c) for c in df.columns]).write.mode(mode).options(**write_options(delimiter, header))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    multi_line: bool = True,
    delimiter: str = DELIMITER,
    header: bool = True,
) -> DataFrame:
    """Read files written by :func:`write_delimited` with a known schema."""
    df = spark.read.schema(schema).options(**read_options(delimiter, header, multi_line)).csv(path)
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    plain = {c: F.when(col(c).startswith(_NULL_MARKER), F.substring(col(c), 2, 2**31 - 1)).otherwise(col(c)) for c in texts}
    return df.select(*[plain.get(c, col(c)).alias(c) for c in df.columns])


def csv_scan(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files with a header, every column as text.

    Without a schema the header names the columns; no type inference runs,
    so numbers, flags and dates stay exactly as written.
    """
    reader = spark.read.options(**read_options(delimiter, multi_line=multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def export_diffs(
    diffs: DataFrame,
    path: str,
    files: int | None = None,
    mode: str = "overwrite",
    delimiter: str = DELIMITER,
    header: bool = True,
    partition_by: Sequence[str] = ("column_name",),
) -> None:
    """Write per-column differences, one directory per differing column.

    ``diffs`` is a long table with a ``column_name`` column.  Directories
    are named ``column_name=<column>``, below those of other columns that
    ``partition_by`` names first; columns without a difference get no
    directory.  With the mode ``overwrite`` a previous export at ``path`` is
    replaced as a whole; ``append``, ``ignore`` and ``error`` work as for any
    Spark table.
    """
    write_delimited(diffs, path, partition_by, files, mode, delimiter, header)


def read_diffs(
    spark: SparkSession,
    path: str,
    key_columns: Sequence[str],
    delimiter: str = DELIMITER,
    header: bool = True,
    partition_by: Sequence[str] = ("column_name",),
) -> DataFrame:
    """Read an export of :func:`export_diffs` back as the long table."""
    names = [*key_columns, "left_value", "right_value", *partition_by]
    df = read_delimited(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in names]), delimiter=delimiter, header=header)
    return df.select(*[col(c) for c in [*partition_by[:-1], *key_columns]], "column_name", "left_value", "right_value")


_CORRUPT = "_malformed_line"


def ingest_delimited(
    spark: SparkSession,
    path: str,
    expected_columns: Sequence[str],
    table_path: str,
    quarantine_path: str,
    delimiter: str = DELIMITER,
    multi_line: bool = True,
) -> DataFrame:
    """Load raw delimited files with a header into a text table.

    The header must hold every expected column, in the expected order; a
    missing column stops the load before any data is read, and every file's
    header is checked again while reading.  Lines whose field count differs
    from the header are quarantined as raw text.  Good rows are written as
    a Parquet table at ``table_path``, quarantined lines at
    ``quarantine_path``.

    Returns one row: rows_read, columns_read, lines_quarantined.
    """
    header = csv_scan(spark, path, delimiter, multi_line=multi_line).columns
    missing = [c for c in expected_columns if c not in header]
    if missing:
        raise SchemaError("header lacks expected columns: " + ", ".join(missing))
    if list(header) != list(expected_columns):
        raise SchemaError("header columns are not in the expected order: " + ", ".join(header))
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in expected_columns] + [T.StructField(_CORRUPT, T.StringType())]
    )
    raw = (
        spark.read.schema(schema)
        .options(**read_options(delimiter, multi_line=multi_line))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("enforceSchema", "false")
        .csv(path)
    )
    # Materialise once: Spark refuses queries that touch only the corrupt
    # column of a raw scan, and the split below reads the parse once.
    staged = table_path + "_parsed"
    raw.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    parsed.where(F.col(_CORRUPT).isNull()).drop(_CORRUPT).write.mode("overwrite").parquet(table_path)
    parsed.where(F.col(_CORRUPT).isNotNull()).select(F.col(_CORRUPT).alias("line")).write.mode("overwrite").parquet(
        quarantine_path
    )
    good = spark.read.parquet(table_path)
    bad = spark.read.parquet(quarantine_path)
    return (
        good.agg(F.count(F.lit(1)).alias("rows_read"))
        .select("rows_read", F.lit(len(good.columns)).alias("columns_read"))
        .unionByName(
            bad.agg(F.count(F.lit(1)).alias("lines_quarantined")).select(
                F.lit(None).cast("bigint").alias("rows_read"), F.lit(None).cast("int").alias("columns_read"),
                "lines_quarantined",
            ),
            allowMissingColumns=True,
        )
        .agg(
            F.max("rows_read").alias("rows_read"),
            F.max("columns_read").cast("int").alias("columns_read"),
            F.coalesce(F.max("lines_quarantined"), F.lit(0)).cast("bigint").alias("lines_quarantined"),
        )
    )
