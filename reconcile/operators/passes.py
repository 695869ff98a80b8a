"""Matching in passes, from a strict key to looser ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import col
from reconcile.operators.comparison import Comparison


def match_in_passes(left: DataFrame, right: DataFrame, passes: Sequence[Sequence[str]]) -> DataFrame:
    """Pair rows on the first key; rows without a partner try the next key, and so on.

    Returns one row per pair and one per row that no pass pairs: ``pass``
    (from 1, null for unpaired rows), then ``left_<c>`` and ``right_<c>`` for
    the left table's columns, null on an absent side.  Columns that only the
    right table has are left out.
    """
    columns = left.columns
    right = right.select(*[col(c) for c in columns])
    types = {side + c: df.schema[c].dataType for side, df in (("left_", left), ("right_", right)) for c in columns}

    def rows(df: DataFrame, number: int | None, names: dict[str, str]) -> DataFrame:
        values = [(col(names[n]) if n in names else F.lit(None)).cast(t).alias(n) for n, t in types.items()]
        return df.select(F.lit(number).cast("int").alias("pass"), *values)

    parts = []
    for number, keys in enumerate(passes, 1):
        pairs = Comparison(left, right, keys)
        parts.append(rows(pairs.matched(), number, {side + c: c if c in keys else side + c for side in ("left_", "right_") for c in columns}))
        left, right = pairs.left_only(), pairs.right_only()
    parts += [rows(df, None, {side + c: c for c in columns}) for side, df in (("left_", left), ("right_", right))]
    return reduce(DataFrame.unionByName, parts)
