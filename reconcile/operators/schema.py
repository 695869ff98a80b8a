"""Schema alignment and validation before two tables are compared."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reconcile.functions.columns import col


class SchemaError(ValueError):
    """The two tables cannot be compared as asked."""


def align_schema(
    df: DataFrame,
    drop: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply a rename mapping, then drop the named columns that exist.

    Columns to drop go by their new names.  Names to drop that the table lacks are ignored, so one drop list can
    serve both sides of a pair.  Renaming a missing column is an error.
    """
    if rename:
        missing = [old for old in rename if old not in df.columns]
        if missing:
            raise SchemaError("cannot rename missing columns: " + ", ".join(missing))
        df = df.withColumnsRenamed(dict(rename))
    present = set(df.columns)
    return df.drop(*[c for c in drop if c in present])


def resolve_names(requested: Sequence[str], available: Sequence[str]) -> list[str]:
    """Map names to the schema's spelling, ignoring case.

    An exact match wins; otherwise exactly one case-insensitive match must
    exist.
    """
    out = []
    for name in requested:
        if name in available:
            out.append(name)
            continue
        hits = [a for a in available if a.lower() == name.lower()]
        if len(hits) != 1:
            raise SchemaError(f"column {name!r} does not resolve to exactly one column")
        out.append(hits[0])
    return out


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def with_common_types(left: DataFrame, right: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables narrowed to ``names``, numbers of different types cast to the type that holds both."""
    sides = [df.select(*[col(c) for c in names]) for df in (left, right)]
    common = sides[0].union(sides[1]).schema
    return tuple(df.select(*[col(f.name).cast(f.dataType).alias(f.name) if df.schema[f.name].dataType != f.dataType else col(f.name) for f in common]) for df in sides)


def check_comparable(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> None:
    """Fail early, naming the column, when a pair of columns cannot compare.

    Keys and compared columns must exist on both sides.  Types must match,
    except that numeric types may widen into each other.
    """
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = {f.name: f.dataType for f in right.schema.fields}
    missing_l = [c for c in list(keys) + list(columns) if c not in lt]
    missing_r = [c for c in list(keys) + list(columns) if c not in rt]
    if missing_l:
        raise SchemaError("missing on the left: " + ", ".join(missing_l))
    if missing_r:
        raise SchemaError("missing on the right: " + ", ".join(missing_r))
    for name in list(keys) + list(columns):
        a, b = lt[name], rt[name]
        if isinstance(a, T.VariantType) or isinstance(b, T.VariantType):
            raise SchemaError(f"column {name!r}: variant values cannot be compared")
        if a == b:
            continue
        if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
            continue
        raise SchemaError(f"column {name!r}: types {a.simpleString()} and {b.simpleString()} do not compare")
