"""Chat transcripts: collapse cumulative snapshots, then render.

A chat service that logs a conversation after every turn stores each one many
times over.  A rolling hash of the turns so far names every opening of every
conversation.  A conversation whose whole text is the opening of a longer one
is dropped by an anti-join on these names; of equal ones the first stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconcile.llm.frames import materialized

OPENING, CLOSING = "<|im_start|>", "<|im_end|>"


def _turns(turns: DataFrame) -> DataFrame:
    """Turns in order, numbered from 1; nulls take the places that the result gives them."""
    plain = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return plain.distinct().withColumn("place", F.row_number().over(order))


def maximal(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) of conversations that are no opening of another.

    ``turns`` has conv_id, turn, role and text.  Repeated rows count once, turns
    with equal numbers follow by role and text, and a null role or text is an
    empty one.  Rows without a conv_id belong to no conversation and are left out.
    """
    placed = _turns(turns)
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    last = F.max("place").over(Window.partitionBy("conv_id")).alias("turns")
    openings = materialized(placed.select("conv_id", "place", *hashes, last), "openings")
    whole = openings.where("place = turns").groupBy("turns", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    continued = openings.where("place < turns").select(F.col("place").alias("turns"), "a", "b").distinct()
    kept = whole.join(continued, ["turns", "a", "b"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi").select("conv_id", "place", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns and text, each turn between its markers.

    Marker strings inside a turn are broken up, so that no turn can forge another.
    """
    safe = F.replace(F.replace("text", F.lit(OPENING), F.lit("< |im_start|>")), F.lit(CLOSING), F.lit("< |im_end|>"))
    role = F.regexp_replace("role", r"[\s<>|]", "")
    line = F.concat(F.lit(OPENING), role, F.lit("\n"), safe, F.lit(CLOSING + "\n"))
    parts = F.array_sort(F.collect_list(F.struct("place", line.alias("line"))))
    return turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(F.transform(parts, lambda p: p.line), "").alias("text"))
