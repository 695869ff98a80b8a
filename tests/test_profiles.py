"""Key discovery against a brute-force search over the same rows."""

from __future__ import annotations

from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reconcile.operators.profile import minimal_keys
from reconcile.plans import profiles
from reconcile.session import shared_root
from tests.conftest import duck


def _brute(folder, table):
    names, rows = duck(folder, f"SELECT DISTINCT * FROM {table}")
    found = []
    for size in (1, 2, 3):
        for idx in combinations(range(len(names)), size):
            if any(set(k) <= set(idx) for k in found):
                continue
            seen = {tuple(r[i] for i in idx) for r in rows}
            if len(seen) == len(rows):
                found.append(idx)
    return {(table, tuple(names[i] for i in k)) for k in found}


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_key_discovery_equals_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = set()
    for t in ("sent_origin", "bounce_origin", "job_origin"):
        want |= _brute(folder, t)
    got = {(r[0], tuple(r[1])) for r in profiles.feed_key_discovery(spark, folder).collect()}
    assert got == want


def test_keys_of_a_long_table_take_little_disk(spark):
    note = F.concat(F.lit("a long note that many rows share, number "), F.col("id") % 3)
    rows = spark.range(20_000).select(
        (F.col("id") % 200).alias("seat"),
        F.floor(F.col("id") / 200).alias("row"),
        F.when(F.col("id") > 3, F.col("id")).alias("ticket"),
        *[note.alias(f"note{i}") for i in range(6)],
    )
    folder = Path(shared_root(spark).removeprefix("file:"))

    def used():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before, text = used(), rows.select(F.sum(F.length(F.concat(*rows.columns[3:])))).first()[0]
    assert sorted(minimal_keys(rows, 2)) == [["seat", "row"], ["seat", "ticket"]]
    assert used() - before < text / 4
