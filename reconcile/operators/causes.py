"""Why the values of matched pairs differ, counted per column without building the pairs.

Each differing pair has the first cause that holds:

* ``repeated_key``: both values also occur on the other side of the same key,
  so another pairing of the key's rows would remove the difference;
* ``blank``: one value is null, the other the empty text;
* ``lost`` or ``filled``: the right or the left value alone is null or empty;
* ``cosmetic``: equal but for outer white space, case and Unicode composition;
* ``cut``: the right value is the beginning of the left one;
* ``changed``: all others.

Which of the first five holds depends only on what kind of value either side
has and on whether the key holds it on both sides.  A key's pairs of two kinds
are then the product of two row counts, less the pairs in which both values
occur on both sides.  Cut values are found by an equality join: each left
value is shortened to the lengths that its key's right values have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.functions.text import cosmetic_form
from reconcile.operators.pairstats import changed_values
from reconcile.session import shared_root

CAUSES = ["repeated_key", "blank", "lost", "filled", "cosmetic", "cut", "changed"]


def _cut_pairs(values: DataFrame, group: Sequence[str]) -> DataFrame:
    """Pairs of texts of which the right one begins the left one and that have no earlier cause: ``_column``, ``_cut``."""
    texts = values.where("_kind = 'text'")
    after = texts.where("_r > 0").select(*group, F.col("_value").alias("_start"), F.col("_form").alias("_start_form"), "_r", F.col("_both").alias("_start_both"))
    lengths = after.groupBy(*group).agg(F.collect_set(F.length("_start")).alias("_lengths"))
    shorter = F.explode(F.filter("_lengths", lambda n: n < F.length("_value")))
    before = texts.where("_l > 0").join(lengths, group).select(*group, "_value", "_form", "_l", "_both", shorter.alias("_length"))
    before = before.withColumn("_start", F.substring(F.col("_value"), F.lit(1), F.col("_length")))
    found = before.join(after, [*group, "_start"]).where("_form != _start_form and not (_both and _start_both)")
    return found.groupBy("_column").agg(F.sum(F.col("_l") * F.col("_r")).alias("_cut"))


def difference_causes(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per column and cause found: column_name, cause, pairs.  A column's causes add up to its differing pairs.

    The values that differ are few beside the tables and serve several steps,
    so they are found at once and checkpointed.
    """
    group = [*[f"_k{i}" for i in range(len(keys))], "_column"]
    kind = F.when(F.col("_value").isNull(), "null").when(F.col("_value") == "", "empty").otherwise("text")
    values = changed_values(left, right, keys, columns).select("*", kind.alias("_kind"), (F.least("_l", "_r") > 0).alias("_both"))
    shared_root(left.sparkSession)  # checkpoints go to the shared folder
    values = values.drop("_n").withColumn("_form", cosmetic_form(F.col("_value"))).checkpoint(eager=True)

    def rows(count: str, both: bool = False) -> Column:
        return F.sum(F.when(F.col("_both"), F.col(count)).otherwise(0) if both else F.col(count))

    forms = values.groupBy(*group, "_kind", "_form").agg(
        rows("_l").alias("_l"), rows("_r").alias("_r"), rows("_l", True).alias("_lb"), rows("_r", True).alias("_rb"),
        F.sum(F.col("_l") * F.col("_r")).alias("_same"),
    )

    def of(count: str, wanted: str) -> Column:
        return F.sum(F.when(F.col("_kind") == wanted, F.col(count)).otherwise(0)).alias(f"{count}_{wanted}")

    sums = [of(n, k) for n in ("_l", "_r", "_lb", "_rb") for k in ("null", "empty", "text")]
    alike = F.when(F.col("_kind") == "text", F.col("_l") * F.col("_r") - F.col("_lb") * F.col("_rb")).otherwise(0)
    per_key = forms.groupBy(*group).agg(*sums, F.sum("_lb").alias("_lb"), F.sum("_rb").alias("_rb"), F.sum("_same").alias("_same"), F.sum(alike).alias("_alike"))

    def pairs(before: str, after: str) -> Column:
        return F.col(f"_l_{before}") * F.col(f"_r_{after}") - F.col(f"_lb_{before}") * F.col(f"_rb_{after}")

    counts = {
        "repeated_key": F.col("_lb") * F.col("_rb") - F.col("_same"),
        "blank": pairs("null", "empty") + pairs("empty", "null"),
        "lost": pairs("text", "null") + pairs("text", "empty"),
        "filled": pairs("null", "text") + pairs("empty", "text"),
        "cosmetic": F.col("_alike"),
        "changed": pairs("text", "text") - F.col("_alike"),
    }
    totals = per_key.groupBy("_column").agg(*[F.sum(n).alias(c) for c, n in counts.items()])
    zero = F.coalesce("_cut", F.lit(0))
    # One row per column on either side.
    found = totals.join(_cut_pairs(values, group), "_column", "left").withColumns({"cut": zero, "changed": F.col("changed") - zero})
    cells = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).cast("bigint").alias("pairs")) for c in CAUSES])
    name = F.array(*[F.lit(c) for c in columns])[F.col("_column")].alias("column_name")
    return found.select(name, F.inline(cells)).where("pairs > 0")
