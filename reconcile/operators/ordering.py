"""Checks that compare a row with the one some places before it in a global order.

Equal rows are folded first and stand for as many places as they have copies.
So only distinct rows are sorted, and a row that repeats without end takes one
place in the sort.

Matched pairs are not sorted either.  In their order (key, left values, right
values) all pairs of one left row form a run.  Inside a run the earlier left
value is the current one, so there a pair fails to match exactly where its own
two values differ.  Only the first ``offset`` pairs of each run look back into
the runs before it (``_runs``), and these pairs hold the key's smallest right
rows (``_smallest``).  Where a key has one row on each side and both are equal,
the left row tells its pair, so the right one is not read again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.window import Window

from reconcile.functions.columns import all_present, col, differs, equal_text
from reconcile.operators.pairstats import split_alike
from reconcile.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
COPIES = 10_000  # one folded row stands for at most so many copies, so that tasks share the rest


def _named(prefix: str, columns: Sequence[str]) -> list[str]:
    return [f"{prefix}{i}" for i in range(len(columns))]


def _folded(df: DataFrame, names: dict[str, str], count: str) -> DataFrame:
    """Equal rows as one row with their number; ``names`` maps columns to their new names."""
    return df.groupBy(*[col(c).alias(n) for c, n in names.items()]).agg(F.count("*").alias(count))


def _in_blocks(df: DataFrame, count: str, depth: int) -> DataFrame:
    """Deal the copies that a row stands for into blocks; ``_block`` is the number of copies before."""
    size = F.lit(max(COPIES, depth)).cast("bigint")
    starts = F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1, size)
    return df.withColumn("_block", F.explode(starts)).withColumn(count, F.least(F.col(count) - F.col("_block"), size))


def _copies(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))


def _nearest(values: Sequence[str], length: str, depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to the batches of a sorted slice the values at up to ``depth`` places before each row, nearest first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = batch.select(values).to_struct_array()
            known = rows if kept is None else pa.concat_arrays([kept, rows])
            old = len(known) - len(rows)
            taken = np.minimum(batch.column(length).to_numpy(), depth)
            places = np.concatenate((np.arange(old), old + np.repeat(np.arange(len(rows)), taken)))
            before = old + np.cumsum(taken) - taken
            sizes = np.minimum(before, depth)
            ends = np.cumsum(sizes)
            back = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
            found = known.take(pa.array(places[np.repeat(before, sizes) - 1 - back]))
            inside = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), found)
            kept = known.take(pa.array(places[-depth:]))
            yield pa.RecordBatch.from_arrays([*batch.columns, inside], names=[*batch.schema.names, "_inside"])

    return add


def with_earlier(df: DataFrame, order: Sequence[str], values: Sequence[str], length: str, depth: int) -> DataFrame:
    """Add ``_earlier``: the values at the ``depth`` places before each row, nearest first, fewer at the start.

    Rows sort by the ``order`` columns, nulls first, and each takes as many
    places as its ``length`` says.  The sorted slices are checkpointed, which
    fixes the order.  Each slice is then read once from front to back where it
    lies; a window would shuffle all rows again.  What is missing at the start
    of a slice comes from the last ``depth`` rows of the slices before, a table
    of at most ``depth`` rows a slice.
    """
    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    slices = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(slices, *keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    fixed = ranged.withColumn("_slice", F.shiftright("_id", _LOCAL_BITS)).checkpoint(eager=True)

    place = F.struct(F.struct(*values).alias("values"), F.least(F.col(length), F.lit(depth)).cast("int").alias("places"))
    ends = fixed.groupBy("_slice").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    last = fixed.join(F.broadcast(ends), "_slice").where(F.col("_id") > F.col("_last") - depth)
    before = F.reverse(F.collect_list(place).over(Window.orderBy("_id").rowsBetween(-depth, -1)))
    places = F.flatten(F.transform(before, lambda r: F.array_repeat(r["values"], r["places"])))
    carried = last.select("_slice", "_id", "_first", "_last", places.alias("_carried"))
    carried = carried.where(F.col("_id") == F.greatest("_first", F.col("_last") - (depth - 1))).select("_slice", "_carried")

    sorted_rows = fixed.select(*df.columns, "_slice")
    nearest = ArrayType(StructType([StructField(c, df.schema[c].dataType) for c in values]))
    schema = StructType([*sorted_rows.schema.fields, StructField("_inside", nearest)])
    rows = sorted_rows.mapInArrow(_nearest(values, length, depth), schema).join(F.broadcast(carried), "_slice")
    return rows.select(*df.columns, F.slice(F.concat("_inside", "_carried"), 1, depth).alias("_earlier"))


def _earlier(place: Column, offset: int, value: str) -> Column:
    """The value ``offset`` places before the row's copy number ``place``, for copies below ``offset``; null before the start."""
    return F.get(F.col("_earlier"), (F.lit(offset - 1) - place).cast("int"))[value]


def lag_match_flag(right_now: Column, left_prev: Column, left_now: Column) -> Column:
    """0 when the right value equals the earlier left value, or both current values are null.

    The earlier value is compared with plain equality, so a null there
    never matches.
    """
    ok = equal_text(right_now, left_prev) | (left_now.isNull() & right_now.isNull())
    return F.when(ok, F.lit(0)).otherwise(F.lit(1))


def change_flags(df: DataFrame, keys: Sequence[str], columns: Sequence[str], offset: int = 1) -> DataFrame:
    """Within one table, flag values that differ from the value ``offset`` rows earlier.

    Rows are ordered by the keys, then the other columns, all ascending with
    nulls first.  A null is never a change.  Output: the keys and
    ``<c>_changed`` per column.
    """
    _check_offsets([offset])
    K, C = _named("_k", keys), _named("_c", columns)
    rows = _in_blocks(_folded(df, dict(zip([*keys, *columns], K + C)), "_n"), "_n", offset)
    copies = with_earlier(rows, [*K, *C, "_block"], C, "_n", offset).withColumn("_place", _copies("_n"))

    def flag(c: str) -> Column:
        same = (F.col("_place") >= offset) | equal_text(F.col(c), _earlier(F.col("_place"), offset, c))
        return F.when(same | F.col(c).isNull(), F.lit(0)).otherwise(F.lit(1))

    return copies.select(*[F.col(n).alias(k) for n, k in zip(K, keys)], *[flag(n).alias(c + "_changed") for n, c in zip(C, columns)])


def _check_offsets(offsets: Sequence[int]) -> None:
    if not offsets or min(offsets) < 1:
        raise ValueError("offsets count from 1")


def _runs(alike: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], depth: int) -> DataFrame:
    """Distinct left rows with partners: ``_k<i>``, ``_a<j>``, their copies ``_l`` and ``_earlier``, the left values of the pairs before.

    ``_alike`` marks the rows of ``alike``, which have one partner each, equal to them.
    """
    K, A = _named("_k", keys), _named("_a", columns)
    partners = _folded(right.where(all_present(keys)), dict(zip(keys, K)), "_partners")
    rows = _in_blocks(_folded(left.where(all_present(keys)), dict(zip([*keys, *columns], K + A)), "_l"), "_l", depth)
    runs = rows.join(partners, K).withColumn("_pairs", F.col("_l") * F.col("_partners")).drop("_partners")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    single = alike.select(*[col(c).alias(n) for c, n in zip([*keys, *columns], K + A)], one.alias("_l"), none.alias("_block"), one.alias("_pairs"))
    every = runs.withColumn("_alike", F.lit(False)).unionByName(single.withColumn("_alike", F.lit(True)))
    return with_earlier(every, [*K, *A, "_block"], A, "_pairs", depth).drop("_block", "_pairs")


def _own_pairs(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The pairs of the rows marked ``_alike``, each in the first place of its run."""
    same = [F.col(a).alias(b) for a, b in zip(_named("_a", columns), _named("_b", columns))]
    return runs.where("_alike").select("*", *same, F.lit(0).cast("bigint").alias("_place"))


def _right_rows(right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Distinct right rows with a full key: ``_k<i>``, ``_b<j>`` and their copies ``_r``."""
    return _folded(right.where(all_present(keys)), dict(zip([*keys, *columns], _named("_k", keys) + _named("_b", columns))), "_r")


def _smallest(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], depth: int) -> DataFrame:
    """Each key's first right rows, with ``_start``, the number of its rows before them, below ``depth``.

    Spark keeps the first ``depth`` rows of a key in each task before it
    shuffles them, so a key with many rows does not fill one task.
    """
    order = Window.partitionBy(*_named("_k", keys)).orderBy(*[F.col(c).asc_nulls_first() for c in [*_named("_k", keys), *_named("_b", columns)]])
    first = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= depth).drop("_rank")
    end = F.sum("_r").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return first.withColumn("_start", end - F.col("_r")).where(F.col("_start") < depth)


def lag_match_flags(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], offset: int = 1) -> DataFrame:
    """Per matched pair: the key and ``<c>_lag_diff``, see :func:`lag_match_flag`."""
    _check_offsets([offset])
    K, A, B = _named("_k", keys), _named("_a", columns), _named("_b", columns)
    alike, left, right = split_alike(left, right, keys, columns, keep=True)
    rows = _right_rows(right, keys, columns)
    first = _smallest(rows, keys, columns, offset).withColumn("_r", F.lit(0).cast("bigint"))
    placed = rows.withColumn("_start", F.lit(None).cast("bigint")).unionByName(first)
    placed = _in_blocks(placed.groupBy(*K, *B).agg(F.sum("_r").alias("_r"), F.max("_start").alias("_start")), "_r", offset)
    runs = _runs(alike, left, right, keys, columns, offset)
    pairs = runs.where("not _alike").join(placed, K).withColumn("_i", _copies("_l")).withColumn("_j", _copies("_r"))
    # Null where the row is none of the key's first, hence beyond the offset.
    pairs = pairs.withColumn("_place", F.col("_l") * (F.col("_start") + F.col("_block")) + F.col("_i") * F.col("_r") + F.col("_j"))
    own = _own_pairs(runs, columns)
    pairs = pairs.select(*own.columns).unionByName(own)

    def flag(a: str, b: str) -> Column:
        first_pairs = lag_match_flag(F.col(b), _earlier(F.col("_place"), offset, a), F.col(a))
        return F.when(F.col("_place") < offset, first_pairs).otherwise(differs(F.col(a), F.col(b)))

    return pairs.select(
        *[F.col(n).alias(k) for n, k in zip(K, keys)], *[flag(a, b).alias(c + "_lag_diff") for a, b, c in zip(A, B, columns)]
    )


def lag_corrections(
    alike: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], offsets: Sequence[int]
) -> DataFrame:
    """One row: ``<offset>_<j>``, by how much column j's lag mismatches exceed its differing pairs.

    The tables are those of :func:`reconcile.operators.pairstats.split_alike`.

    Only the first pairs of each run can tell the two apart, so at most
    ``max(offsets)`` pairs per distinct left row are looked at.
    """
    _check_offsets(offsets)
    depth = max(offsets)
    first = _smallest(_right_rows(right, keys, columns), keys, columns, depth)
    runs = _runs(alike, left, right, keys, columns, depth)
    met = runs.where("not _alike").join(first, _named("_k", keys)).where(F.col("_l") * F.col("_start") < depth)
    end = F.least(F.col("_l") * (F.col("_start") + F.col("_r")), F.lit(depth))
    own = _own_pairs(runs, columns)
    pairs = met.withColumn("_place", F.explode(F.sequence(F.col("_l") * F.col("_start"), end - 1))).select(*own.columns).unionByName(own)

    def excess(offset: int, j: int) -> Column:
        a, b = F.col(f"_a{j}"), F.col(f"_b{j}")
        change = lag_match_flag(b, _earlier(F.col("_place"), offset, f"_a{j}"), a) - differs(a, b)
        return F.coalesce(F.sum(F.when(F.col("_place") < offset, change)), F.lit(0)).cast("bigint").alias(f"{offset}_{j}")

    return pairs.agg(*[excess(n, j) for n in offsets for j in range(len(columns))])
