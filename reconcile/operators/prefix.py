"""Running sums within groups that stay spread out when one group is huge.

A window partitioned by the group sends every row of a group to one task.
Here the rows are range-partitioned on (group, order) instead, so a group
with a third of all rows spans many partitions:

1. inside each partition, a window per (partition, group) gives the running
   sum of the rows before each row;
2. only a group that crosses a partition border needs more: each partition
   has at most two such groups (its first and its last), so the table of
   their chunk totals has at most two rows per partition, a proven bound
   that is broadcast;
3. a chunk's offset is the sum of the same group's chunks in earlier
   partitions, added to the local running sums.

The partition of every row is fixed once: the range-partitioned rows are
checkpointed to the shared checkpoint folder before the three steps read
them.  Otherwise each step could plan its own range exchange, sample its
own bounds and place a row differently, and a retried stage could too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcile.functions.columns import col
from reconcile.session import shared_root


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def segmented_prefix(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    weights: Sequence[str] = (),
    partitions: int | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``_before_<w>`` per weight column (``_before`` with no weights).

    ``_before_<w>`` is the sum of w over the rows of the same group that come
    earlier in ``order``; with no weights it counts those rows, which gives
    a 0-based row number.  Rows tied in ``order`` are numbered in an
    arbitrary but fixed sequence.  Group columns must be non-null.

    ``small_groups=True`` states that no group exceeds what one task may
    sort (the caller has checked a bound); a plain window is used then.
    """
    group = list(group)
    n = partitions or _partitions(df)
    wexprs = [F.col(w) for w in weights] or [F.lit(1)]
    outs = [f"_before_{w}" for w in weights] or ["_before"]

    if small_groups:
        w = Window.partitionBy(*[col(g) for g in group]).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(
            *[col(c) for c in df.columns],
            *[F.coalesce(F.sum(x).over(w), F.lit(0)).cast("bigint").alias(o) for x, o in zip(wexprs, outs)],
        )

    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    ranged = (
        df.repartitionByRange(n, *[col(g) for g in group], *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy("_pid", *[col(g) for g in group]).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"_l{i}") for i, w in enumerate(wexprs)]
    )

    ends = ranged.groupBy("_pid").agg(F.min(F.struct(*[col(g) for g in group])).alias("_lo"), F.max(F.struct(*[col(g) for g in group])).alias("_hi"))
    edges = (
        ends.select("_pid", F.explode(F.array("_lo", "_hi")).alias("_g"))
        .select("_pid", *[F.col("_g").getField(g).alias(g) for g in group])
        .distinct()
    )
    chunks = (
        ranged.join(F.broadcast(edges), ["_pid", *group])
        .groupBy("_pid", *group)
        .agg(*[F.sum(w).alias(f"_t{i}") for i, w in enumerate(wexprs)])
    )
    before = Window.partitionBy(*[col(g) for g in group]).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "_pid", *[col(g) for g in group], *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}") for i in range(len(wexprs))]
    )
    joined = local.join(F.broadcast(offsets), ["_pid", *group], "left")
    return joined.select(
        *[col(c) for c in df.columns],
        *[(F.col(f"_l{i}") + F.coalesce(F.col(f"_o{i}"), F.lit(0))).cast("bigint").alias(o) for i, o in enumerate(outs)],
    )
