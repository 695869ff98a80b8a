"""Realigned comparison: differences that survive sorting each key's values.

When a key repeats, pairing every left row with every right row reports
differences that are only an effect of the repetition.  Realigning sorts,
per key and column, the left values and the right values separately
(ascending, nulls last) and pairs them by position; surplus values on the
longer side have no partner and are not counted.  Row order in either table
never matters.

Only keys present on both sides (with no null part) take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcile.functions.columns import all_present, as_text, col, comparable, differs, value_key
from reconcile.operators.pairstats import changed_rows, split_alike, with_varied
from reconcile.operators.prefix import segmented_prefix
from reconcile.operators.tables import max_rows_per_key

# Rows of one key that a single task may sort; heavier keys take the
# range-partitioned running sums.
SINGLE_TASK_ROWS = 1_000_000


def _sortable(column, dtype):
    """The value in a form whose natural order is the native order (-0.0 folds onto 0.0)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(column == 0, F.lit(0.0).cast(dtype)).otherwise(column)
    return comparable(column, dtype)


def _small_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    return max_rows_per_key([left, right], keys) <= SINGLE_TASK_ROWS


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """Key, the ``kept`` columns, column_name, value (as text) and ``_order``, one row per cell.

    ``_order`` sorts like the native values.  Text columns sort on the value
    itself; with other types it is a struct of a null flag (nulls last) and
    one field per distinct type, of which only the cell's own type is set,
    so numbers sort as numbers even though ``value`` holds text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    sortable = df.select(*[_sortable(col(c), types[c]).alias(f"_s{j}") for j, c in enumerate(columns)]).schema
    stypes = [f.dataType for f in sortable.fields]
    kinds = sorted({t.simpleString() for t in stypes})
    by_kind = {t.simpleString(): t for t in stypes}

    def order_of(j: int, c: str):
        if kinds == ["string"]:
            return col(c)
        fields = [col(c).isNull().alias("_null")]
        for i, kind in enumerate(kinds):
            if stypes[j].simpleString() == kind:
                fields.append(_sortable(col(c), types[c]).alias(f"_t{i}"))
            else:
                fields.append(F.lit(None).cast(by_kind[kind]).alias(f"_t{i}"))
        return F.struct(*fields)

    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), as_text(col(c), types[c]).alias("value"), order_of(j, c).alias("_order")
            )
            for j, c in enumerate(columns)
        ]
    )
    return df.where(all_present(keys)).select(*[col(k) for k in keys], *kept, F.inline(cells))


def realigned_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], small_groups: bool | None = None
) -> DataFrame:
    """Per key, column and position: both sorted values and ``is_diff``.

    Output: key columns, column_name, position (from 1), left_value,
    right_value, is_diff.  Positions run up to the smaller side's count.
    A key with one row on each side, both equal, is listed from its left row.
    The other keys' values are numbered within (key, column).  The rows of a
    key meet in one task for that, unless a key has more than one task should
    sort: then a range-partitioned running count spreads over many tasks, and
    a join pairs the unique (key, column, position) rows.
    """
    keys = list(keys)
    kc = [col(k) for k in keys]
    group = keys + ["column_name"]
    order = [F.col("_order").asc_nulls_last()]
    small = _small_groups(left, right, keys) if small_groups is None else small_groups
    alike, left, right = split_alike(left, right, keys, columns)
    first = F.lit(0).cast("bigint").alias("_before")
    same = _long(alike, keys, columns).select(*kc, "column_name", first, F.col("value").alias("left_value"), F.col("value").alias("right_value"))
    if small:
        both = left.withColumn("_left", F.lit(True)).unionByName(right.withColumn("_left", F.lit(False))).repartition(*kc)
        placed = segmented_prefix(_long(both, keys, columns, ["_left"]), [*group, "_left"], order, small_groups=True)
        sides = [F.max(F.when(side, F.struct("value"))).alias(name) for side, name in ((F.col("_left"), "_a"), (~F.col("_left"), "_b"))]
        met = placed.groupBy(*kc, "column_name", "_before").agg(*sides).where("_a is not null and _b is not null")
        joined = met.select(*kc, "column_name", "_before", F.col("_a.value").alias("left_value"), F.col("_b.value").alias("right_value"))
    else:
        lp = segmented_prefix(_long(left, keys, columns), group, order).drop("_order").withColumnRenamed("value", "left_value")
        rp = segmented_prefix(_long(right, keys, columns), group, order).drop("_order").withColumnRenamed("value", "right_value")
        joined = lp.join(rp, [*keys, "column_name", "_before"]).select(*kc, "column_name", "_before", "left_value", "right_value")
    return joined.unionByName(same).select(
        *kc,
        "column_name",
        (F.col("_before") + 1).cast("int").alias("position"),
        "left_value",
        "right_value",
        differs(F.col("left_value"), F.col("right_value")).alias("is_diff"),
    )


def realigned_counts_by_column(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], small_groups: bool | None = None
) -> DataFrame:
    """Per column: differing positions after realignment (column_name, diff_count, _order).

    The rows of a key without a differing pair all hold the same values, so
    only keys with one are realigned; two copies of one table have few.

    Works on value counts instead of rows: both sides are folded to
    (key, column, value, counts) with map-side combining, so repeated values
    never travel one by one.  In sorted order each value occupies a run of
    positions on each side; the runs of one value overlap only below both
    sides' counts, so the equal positions of a (key, column) are the summed
    overlaps, and the differing ones are min(m, n) minus those; one
    aggregate per (key, column) carries both.  The running sums use a
    window per (key, column) when a cheap pass shows that no key exceeds
    what one task may sort, and a range-partitioned prefix sum otherwise.
    """
    keys = list(keys)
    kc = [col(k) for k in keys]
    small = _small_groups(left, right, keys) if small_groups is None else small_groups
    names = {f"_k{i}": k for i, k in enumerate(keys)} | {f"_c{j}": c for j, c in enumerate(columns)}
    rows = changed_rows(left, right, keys, columns)
    if small:
        # A column in which all rows of a key agree has no difference to count.
        rows = with_varied(rows, [f"_k{i}" for i in range(len(keys))], [f"_c{j}" for j in range(len(columns))]).withColumnsRenamed(names)
        place = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name")) - 1
        cells = _long(rows, keys, columns, ["_l", "_r", "_varied"]).where(F.get("_varied", place.cast("int")))
    else:
        cells = _long(rows.withColumnsRenamed(names), keys, columns, ["_l", "_r"])
    # A heavy key's rows joined in one task; grouped by the key as one struct, they are dealt by value too.
    group = kc if small else [F.struct(*kc).alias("_key")]
    runs = cells.groupBy(*group, "column_name", value_key(F.col("value")).alias("_vk")).agg(
        F.first("_order").alias("_order"), F.sum("_l").alias("_l"), F.sum("_r").alias("_r")
    ).select(*(kc if small else ["_key.*"]), "column_name", "_order", "_l", "_r")
    runs = segmented_prefix(
        runs, keys + ["column_name"], [F.col("_order").asc_nulls_last()], ["_l", "_r"], small_groups=small
    )
    a, b = F.col("_before__l"), F.col("_before__r")
    overlap = F.greatest(F.lit(0), F.least(a + F.col("_l"), b + F.col("_r")) - F.greatest(a, b))
    per_group = runs.groupBy(*kc, "column_name").agg(
        F.sum("_l").alias("_m"), F.sum("_r").alias("_n"), F.sum(overlap).alias("_eq")
    )
    totals = per_group.groupBy("column_name").agg(
        F.sum(F.least("_m", "_n")).alias("_p"), F.sum("_eq").alias("_eq")
    )
    names = left.sparkSession.createDataFrame([(c, j) for j, c in enumerate(columns)], "column_name string, _order int")
    return (
        F.broadcast(names)
        .join(totals, "column_name", "left")
        .select(
            "column_name",
            (F.coalesce("_p", F.lit(0)) - F.coalesce("_eq", F.lit(0))).cast("bigint").alias("diff_count"),
            "_order",
        )
    )


def realigned_counts(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row: ``<c>_diff`` = differing positions after realignment."""
    by_col = realigned_counts_by_column(left, right, keys, columns)
    return by_col.agg(
        *[F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("diff_count"))), F.lit(0)).cast("bigint").alias(c + "_diff") for c in columns]
    )
