"""Fast estimates: distinct-count sketches, key fingerprints, multiplicity quantiles.

All of them are single aggregations with map-side combining, so a hot key
costs one partial-aggregate row per task rather than one shuffled row per
input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import all_present, col
from reconcile.operators.tables import rows_per_key

# Theta sketches keep 2^16 hashes: exact up to 65,536 distinct keys, and a
# relative standard error of about 0.4% beyond that.
THETA_LG_ENTRIES = 16


def key_text(keys: Sequence[str]) -> Column:
    """The key parts as one unambiguous text value (a JSON object)."""
    return F.to_json(F.struct(*[col(k) for k in keys]))


def approx_distinct_keys(df: DataFrame, keys: Sequence[str], lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """One row: estimated number of distinct keys with no null part."""
    sketch = F.theta_sketch_agg(key_text(keys), lg_entries)
    return df.where(all_present(keys)).agg(F.theta_sketch_estimate(sketch).cast("double").alias("distinct_keys_estimate"))


def approx_one_sided_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct keys found on one side only, from sketches alone.

    One pass over both tables builds a theta sketch per side; set
    differences of the sketches estimate the one-sided keys, with no join
    and no shuffle of keys.
    """
    tagged = left.where(all_present(keys)).select(key_text(keys).alias("_k"), F.lit(0).alias("_s")).unionByName(
        right.where(all_present(keys)).select(key_text(keys).alias("_k"), F.lit(1).alias("_s"))
    )
    sk = tagged.agg(
        F.theta_sketch_agg(F.when(F.col("_s") == 0, F.col("_k")), lg_entries).alias("_l"),
        F.theta_sketch_agg(F.when(F.col("_s") == 1, F.col("_k")), lg_entries).alias("_r"),
    )
    return sk.select(
        F.theta_sketch_estimate(F.theta_difference("_l", "_r")).cast("double").alias("left_only_keys_estimate"),
        F.theta_sketch_estimate(F.theta_difference("_r", "_l")).cast("double").alias("right_only_keys_estimate"),
    )


def _hash_parts(columns: Sequence[str], salt: str) -> Column:
    # Each value is followed by its null flag, so null and '' hash apart and
    # a null cannot shift into a neighbouring column.
    parts: list[Column] = [F.lit(salt)]
    for c in columns:
        parts += [col(c), col(c).isNull()]
    return F.xxhash64(*parts)


def key_fingerprints(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key (null parts grouped as values): a multiset fingerprint of its rows.

    The fingerprint is the row count and the sums of the 32-bit halves of
    two independent 64-bit row hashes.  Sums are order-free, so equal
    multisets of rows always give equal fingerprints; unequal ones collide
    with a probability far below 1e-9 per key.
    """
    h1 = _hash_parts(columns, "fingerprint-a")
    h2 = _hash_parts(columns, "fingerprint-b")
    mask = F.lit(0xFFFFFFFF).cast("long")
    return df.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(h1.bitwiseAND(mask)).alias("_a0"),
        F.sum(F.shiftrightunsigned(h1, 32)).alias("_a1"),
        F.sum(h2.bitwiseAND(mask)).alias("_b0"),
        F.sum(F.shiftrightunsigned(h2, 32)).alias("_b1"),
    )


def fingerprint_diff_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys whose multiset of whole rows differs between the sides.

    Keys present on one side only differ too.  Each side is reduced to one
    fingerprint row per key before the join, so repeated keys never meet
    row by row.
    """
    lf = key_fingerprints(left, keys, columns)
    rf = key_fingerprints(right, keys, columns)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    joined = lf.alias("a").join(rf.alias("b"), cond, "full")
    same = F.lit(True)
    for p in ["_n", "_a0", "_a1", "_b0", "_b1"]:
        same = same & F.col(f"a.{p}").eqNullSafe(F.col(f"b.{p}"))
    has_left = F.col("a._n").isNotNull()
    return joined.where(~same).select(
        *[F.when(has_left, F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in keys]
    )


def multiplicity_quantiles(df: DataFrame, keys: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of rows per key and the exact maximum.

    Keys with a null part are left out.  The quantiles are observed counts
    whose rank error is at most 1/``accuracy`` of the number of keys.
    """
    counts = rows_per_key(df, keys, "_c")
    q = F.percentile_approx("_c", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(q.alias("_q"), F.max("_c").alias("max_count")).select(
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
        F.col("max_count").cast("bigint"),
    )
