"""How well candidate keys pair the rows of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import all_present, col, count_true, row_digest
from reconcile.operators.schema import with_common_types


def key_trial(left: DataFrame, right: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """One row per candidate key, in the given order.

    Columns: key_columns, matched_pairs, left_only_rows and right_only_rows
    (null key parts included), repeated_keys (with more than one pair) and
    differing_pairs (those that differ in a column of ``left`` outside the key).

    Both tables are read once.  Equal rows are folded first; all candidates
    then group what is left together, by grouping sets.
    """
    candidates = [list(c) for c in candidates]
    parts = list(dict.fromkeys(k for c in candidates for k in c))
    left, right = with_common_types(left, right, left.columns)
    content = row_digest([(col(c), left.schema[c].dataType) for c in left.columns]).alias("_content")
    names = [col(k) for k in parts]
    both = left.select(*names, content, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*names, content, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    folded = both.groupBy(*names, "_content").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    # grouping_id sets a bit for each column that a set leaves out, the first column's bit highest.
    ids = [sum(1 << (len(parts) - 1 - i) for i, k in enumerate(parts) if k not in c) for c in candidates]
    sets = [[col(k) for k in c] for c in dict(zip(ids, candidates)).values()]
    per_key = folded.groupingSets(sets, *names).agg(
        F.grouping_id().alias("_set"), F.sum("_l").alias("_m"), F.sum("_r").alias("_n"), F.sum(F.col("_l") * F.col("_r")).alias("_same")
    )
    figures = []
    for i, (candidate, own) in enumerate(zip(candidates, ids)):
        here = F.col("_set") == own
        pairs = F.when(here & all_present(candidate), F.col("_m") * F.col("_n")).otherwise(0)
        total = lambda value, when, name: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint").alias(name)
        figures.append(
            F.struct(
                total(pairs, here, "matched_pairs"),
                total(F.col("_m"), here & (pairs == 0), "left_only_rows"),
                total(F.col("_n"), here & (pairs == 0), "right_only_rows"),
                count_true(pairs > 1).alias("repeated_keys"),
                total(pairs - F.col("_same"), pairs > 0, "differing_pairs"),
            ).alias(f"_f{i}")
        )
    rows = [F.struct(F.array(*map(F.lit, c)).alias("key_columns"), F.col(f"_f{i}.*")) for i, c in enumerate(candidates)]
    return per_key.agg(*figures).select(F.inline(F.array(*rows)))
