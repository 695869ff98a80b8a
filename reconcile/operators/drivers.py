"""Where the differences of a column concentrate: which value of which trait of the left row stands out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import all_present, as_text, col, value_key
from reconcile.operators.pairstats import changed_partners, changed_values, only_keys, with_partners


def difference_drivers(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], traits: Mapping[str, Column]) -> DataFrame:
    """Per compared column and trait, the trait value with the most differing pairs above its share.

    ``traits`` maps names to text expressions over the left row; null is a
    value too.  Of all N pairs D differ in the column, and d of the n pairs
    with a trait value do; its excess is d - n * D / N.  The largest excess
    wins, then the first value in text order, nulls first; only an excess
    above 0 is listed.  Columns: column_name, trait, trait_value, pairs (n),
    differing_pairs (d), excess.

    No pair is built.  A left row forms as many pairs as its key has right
    rows, and all of them differ but those with the same value.  Only rows of
    keys with a difference are unfolded into single values.
    """
    K = [f"_k{i}" for i in range(len(keys))]
    partners = changed_partners(left, right, keys, columns)
    cells = F.array(*[F.struct(F.lit(name).alias("trait"), value.alias("trait_value")) for name, value in traits.items()])
    values = F.array(*[F.struct(F.lit(j).alias("_column"), value_key(as_text(col(c), left.schema[c].dataType)).alias("_known")) for j, c in enumerate(columns)])
    rows = left.where(all_present(keys)).select(*[col(k).alias(n) for k, n in zip(keys, K)], cells.alias("_traits"), values.alias("_values"))

    met = with_partners(rows.select(*K, "_traits"), left, right, keys, columns).select("_partners", F.inline("_traits"))
    pairs = met.groupBy("trait", "trait_value").agg(F.sum("_partners").alias("pairs")).where("pairs > 0")

    missed = changed_values(left, right, keys, columns).where("_l > 0").join(partners, K).where("_partners > _r")
    missed = missed.select(*K, "_column", value_key(F.col("_value")).alias("_known"), (F.col("_partners") - F.col("_r")).alias("_missed"))
    differing = only_keys(rows, partners, K).select(*K, "_traits", F.inline("_values")).join(missed, [*K, "_column", "_known"])
    differing = differing.select("_column", "_missed", F.inline("_traits")).groupBy("_column", "trait", "trait_value").agg(F.sum("_missed").alias("differing_pairs"))

    # Totals have one row per trait, or per column and trait.
    all_pairs = pairs.groupBy("trait").agg(F.sum("pairs").alias("_all"))
    all_differing = differing.groupBy("_column", "trait").agg(F.sum("differing_pairs").alias("_all_differing"))
    known = pairs.select("trait", value_key(F.col("trait_value")).alias("_known"), "pairs")
    found = differing.withColumn("_known", value_key(F.col("trait_value"))).join(known, ["trait", "_known"])
    found = found.join(F.broadcast(all_pairs), "trait").join(F.broadcast(all_differing), ["_column", "trait"])

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    # Ranked as whole numbers, which no rounding can tie or swap.
    scaled = product("differing_pairs", "_all") - product("pairs", "_all_differing")
    ranked = found.withColumn("_scaled", scaled).where("_scaled > 0")
    best = F.min(F.struct((-F.col("_scaled")).alias("_low"), "_known", "trait_value", "pairs", "differing_pairs", "_all")).alias("_best")
    name = F.array(*[F.lit(c) for c in columns])[F.col("_column")].alias("column_name")
    return ranked.groupBy("_column", "trait").agg(best).select(
        name,
        "trait",
        "_best.trait_value",
        "_best.pairs",
        "_best.differing_pairs",
        (-F.col("_best._low").cast("double") / F.col("_best._all").cast("double")).alias("excess"),
    )
