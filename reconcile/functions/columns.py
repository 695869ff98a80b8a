"""Column expressions shared by every comparison.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that never treats dots as struct access."""
    return F.col(quote(name))


def all_present(names: Sequence[str], prefix: str = "") -> Column:
    """True when every named column is non-null (a usable join key)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & col(prefix + name).isNotNull()
    return cond


def differs(left: Column, right: Column) -> Column:
    """1 when two values differ null-safely, else 0; never null.

    Null equals null, null differs from any value, and values compare
    exactly (case, white space and bytes all count).
    """
    return F.when(left.eqNullSafe(right), F.lit(0)).otherwise(F.lit(1))


def equal_text(left: Column, right: Column) -> Column:
    """Plain equality that is false (not null) when either side is null."""
    return F.coalesce(left == right, F.lit(False))


def comparable(column: Column, dtype: T.DataType) -> Column:
    """A form of ``column`` that ``<=>``, grouping and sorting accept.

    Maps have no equality in Spark; their sorted entries compare as a
    whole value.  Variant values cannot be compared at all.
    """
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(column))
    if isinstance(dtype, T.VariantType):
        raise TypeError("variant columns cannot be compared")
    return column


def as_text(column: Column, dtype: T.DataType) -> Column:
    """Render a value as text in a way that keeps equality.

    Two values that are null-safely equal in their own type give the same
    text, so long (column_name, value) tables can hold every column.
    Doubles fold -0.0 onto 0.0 first, because Spark compares them equal.
    """
    if isinstance(dtype, T.StringType):
        return column
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(column == 0, F.lit(0.0).cast(dtype)).otherwise(column).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(column)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(comparable(column, dtype))
    if isinstance(dtype, T.VariantType):
        raise TypeError("variant columns cannot be compared")
    return column.cast("string")


def value_key(text: Column) -> Column:
    """A non-null, one-to-one encoding of nullable text: a null flag, then the text.

    Equal keys mean null-safely equal values, so joins and groupings on the
    key use plain equality and keep the partitioning of an earlier shuffle.
    """
    return F.concat(F.when(text.isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(text, F.lit("")))


def row_digest(values: Sequence[tuple[Column, T.DataType]]) -> Column:
    """32 bytes that are equal for rows whose values are all null-safely equal, and for no others in practice.

    Each text goes in with its length and nulls with a mark of their own, so
    no two rows run together into the same bytes.
    """

    def part(column: Column, dtype: T.DataType) -> Column:
        # Local time text would repeat when clocks are set back.
        text = F.unix_micros(column).cast("string") if isinstance(dtype, T.TimestampType) else as_text(column, dtype)
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(F.lit(""), *[part(*v) for v in values]), 256))


def count_true(condition: Column) -> Column:
    """Number of rows where ``condition`` holds, as a non-null bigint."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def event_time(text: Column) -> Column:
    """Parse the feeds' local time text 'MM/DD/YYYY hh:mm:ss AM|PM'.

    Returns a timestamp without time zone, or null when the text does not
    have that form.  12 AM is midnight and 12 PM is noon.
    """
    return F.try_to_timestamp(text, F.lit("MM/dd/yyyy hh:mm:ss a")).cast("timestamp_ntz")


def blank(text: Column) -> Column:
    """True for non-null text that is empty or only white space.

    The pattern runs in Unicode mode, so no-break and other wide spaces
    count as white space too.
    """
    return text.isNotNull() & text.rlike(r"(?U)^\s*$")
