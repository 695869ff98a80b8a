"""Table-level operators: key multiplicity, n-way join and union."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import all_present, col


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How often each key occurs: the key and ``<k>_count`` per key part.

    All rows are grouped, null parts forming their own group value;
    ``<k>_count`` counts the group's rows whose part k is non-null, so a
    null part counts 0.  Partial aggregation runs before the shuffle.
    """
    return df.groupBy(*[col(k) for k in keys]).agg(
        *[F.count(col(k)).alias(f"{k}_count") for k in keys]
    )


def rows_per_key(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key over rows whose key parts are all non-null."""
    return df.where(all_present(keys)).groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def max_rows_per_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> int:
    """Largest number of rows any key (no null part) has in any of the tables.

    One pass over the key columns with map-side combining; a hot key costs
    one partial row per task.
    """
    parts = [
        rows_per_key(t.select(*[col(k) for k in keys]), keys, "_c").agg(F.max("_c").alias("_mx")) for t in tables
    ]
    union = functools.reduce(DataFrame.unionByName, parts)
    return max([int(r["_mx"] or 0) for r in union.collect()] + [0])


def key_count_diffs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys on both sides whose row counts differ: key, left_count, right_count.

    Both sides are aggregated first, so the join sees one row per key and
    side however often a key repeats.
    """
    lc = rows_per_key(left, keys, "left_count")
    rc = rows_per_key(right, keys, "right_count")
    return lc.join(rc, list(keys)).where(F.col("left_count") != F.col("right_count"))


def counts_by_key_across(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Per key, the row count in each named table (null where absent).

    Rows with a null key part are left out.  Instead of chaining full outer
    joins (one shuffle per table), the tables are tagged, unioned and
    aggregated once, so there is a single shuffle with map-side combining.
    """
    names = list(tables)
    tagged = [
        t.where(all_present(keys)).select(*[col(k) for k in keys], F.lit(i).alias("_t"))
        for i, t in enumerate(tables.values())
    ]
    union = functools.reduce(DataFrame.unionByName, tagged)
    return union.groupBy(*[col(k) for k in keys]).agg(
        *[F.sum(F.when(F.col("_t") == i, F.lit(1))).cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def join_all(tables: Sequence[DataFrame], keys: Sequence[str], how: str = "outer") -> DataFrame:
    """Join any number of tables on same-named key columns (full outer by default).

    Non-key names must not repeat across tables.
    """
    if not tables:
        raise ValueError("join_all needs at least one table")
    seen: set[str] = set()
    for t in tables:
        clash = (set(t.columns) - set(keys)) & seen
        if clash:
            raise ValueError("columns appear in more than one table: " + ", ".join(sorted(clash)))
        seen |= set(t.columns) - set(keys)
    return functools.reduce(lambda a, b: a.join(b, list(keys), how), tables)


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column position, keeping repeats.

    The result carries the first table's column names.
    """
    if not tables:
        raise ValueError("union_all needs at least one table")
    return functools.reduce(DataFrame.union, tables)
