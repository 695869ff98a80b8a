"""Table profiling: which small column sets identify rows uniquely.

Checking every candidate set on every row would cost rows x candidates.
The search avoids that in three exact ways:

* a set of columns is a key only if the product of its columns' distinct
  counts reaches the row count, and a superset of a key is never minimal;
* most sets repeat often.  Rows that agree on a set also agree on each of its
  columns, so the rows whose value in one column falls into a slice of all its
  values hold every repetition among them.  One repetition in the slice shows
  that the set is no key; only sets without one are checked on all rows;
* rows that agree on a set also agree on its subsets.  Once the few rows that
  repeat in a set are known, its supersets are checked on these alone.

Whole-row repeats are dropped first and the rest written once; each check
reads from there the columns it needs and shuffles 128 bits per value tuple.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.functions.columns import as_text, col, value_key
from reconcile.session import run_folder

SKETCH_RSD = 0.02
PRUNE_MARGIN = 1.5  # far beyond the sketches' error
SLICE_ROWS = 5_000
FEW = 0.02  # share of rows that may repeat in a set for them to be looked up
MOST_LOOKED_UP = 1_000_000  # repeated tuples, which are broadcast

Set = tuple[int, ...]


def _tuples(rows: DataFrame, sets: Sequence[Set], sources: Sequence[int] | None = None, slices: int = 1, widest: Sequence[int] = ()) -> DataFrame:
    """The value tuple of every row in every set: ``_set``, its position, and ``_a`` and ``_b``, the tuple's hash.

    With ``sources``, a set takes only the rows that have its source in
    ``_source``.  With ``slices``, it takes only the rows whose value in its
    ``widest`` column falls into the first of so many slices.
    """
    described = [(i, sources[i] if sources else 0, widest[i] if widest else 0, list(s)) for i, s in enumerate(sets)]
    listed = F.broadcast(rows.sparkSession.createDataFrame(described, "_set int, _of int, _widest int, _columns array<int>"))
    values = F.array(*[c for c in rows.columns if c != "_source"])

    def sliced(value):
        return F.pmod(F.xxhash64(F.lit(2), value), F.lit(slices)) == 0

    if slices > 1:
        rows = rows.where(F.exists(F.array(*[f"_c{j}" for j in sorted(set(widest))]), sliced))
    every = rows.withColumn("_values", values).join(listed, F.col("_source") == F.col("_of") if sources else F.lit(True))
    if slices > 1:
        every = every.where(sliced(F.get("_values", "_widest")))
    chosen = [F.get("_values", F.get("_columns", F.lit(i))) for i in range(len(sets[0]))]
    return every.withColumns({"_a": F.xxhash64(*chosen), "_b": F.xxhash64(F.lit(1), *chosen)})


def _repeated(tuples: DataFrame) -> DataFrame:
    """The tuples that several rows have, with the number of these rows, ``_rows``."""
    return tuples.groupBy("_set", "_a", "_b").agg(F.count("*").alias("_rows")).where("_rows > 1")


def _repetitions(repeated: DataFrame, sets: Sequence[Set]) -> dict[Set, tuple[int, int]]:
    """Per set with a repetition, its repeated tuples and the rows that have one."""
    counts = repeated.groupBy("_set").agg(F.count("*").alias("tuples"), F.sum("_rows").alias("rows"))
    return {sets[r["_set"]]: (r["tuples"], r["rows"]) for r in counts.collect()}


def minimal_keys(df: DataFrame, max_size: int = 3) -> list[list[str]]:
    """Minimal column sets of up to ``max_size`` columns that are unique.

    Whole-row repeats are dropped first; null equals null.
    """
    spark, names = df.sparkSession, list(df.columns)
    out = run_folder(spark, "minimal_keys")
    texts = [value_key(as_text(col(c), df.schema[c].dataType)).alias(f"_c{j}") for j, c in enumerate(names)]
    df.distinct().select(*texts).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    n, *distinct = rows.agg(F.count("*"), *[F.approx_count_distinct(c, SKETCH_RSD) for c in rows.columns]).first()
    if n <= 1:
        return [[c] for c in names]
    slices = max(1, n // SLICE_ROWS)
    found: list[Set] = []

    def may_be_key(s: Set) -> bool:
        bound = PRUNE_MARGIN
        for j in s:
            bound *= distinct[j] + 1
        return bound >= n and not any(set(k) <= set(s) for k in found)

    few: dict[Set, int] = {}  # sets in which few rows repeat, and how many
    tables: list[DataFrame] = []  # these rows; ``_source`` is the set's place in ``few``
    for size in range(1, max_size + 1):
        sets = [s for s in combinations(range(len(names)), size) if may_be_key(s)]
        smallest = {s: min((t for t in few if set(t) <= set(s)), key=lambda t: few[t], default=None) for s in sets}
        near = [s for s in sets if smallest[s]]
        if near:
            known = functools.reduce(DataFrame.unionByName, tables)
            repeating = _repetitions(_repeated(_tuples(known, near, [list(few).index(smallest[s]) for s in near])), near)
            found += [s for s in near if s not in repeating]

        others = [s for s in sets if not smallest[s]]
        if others and slices > 1:
            widest = [max(s, key=lambda j: distinct[j]) for s in others]
            repeating = _repetitions(_repeated(_tuples(rows, others, slices=slices, widest=widest)), others)
            limit = FEW * n / slices if size < max_size else 0
            others = [s for s in others if repeating.get(s, (0, 0))[1] <= limit]
        if not others:
            continue
        _repeated(_tuples(rows, others)).write.parquet(f"{out}/tuples_{size}")
        repeated = spark.read.parquet(f"{out}/tuples_{size}")
        repeating = _repetitions(repeated, others)
        found += [s for s in others if s not in repeating]
        looked_up, total = [], 0
        for s in sorted(repeating, key=lambda s: repeating[s]):
            total += repeating[s][0]
            if size < max_size and total <= MOST_LOOKED_UP and repeating[s][1] <= 2 * FEW * n:
                looked_up.append(s)
        if looked_up:
            first = len(few)
            few |= {s: repeating[s][1] for s in looked_up}
            places = F.array(*[F.lit(looked_up.index(s) if s in looked_up else -1) for s in others])
            again = repeated.select(F.get(places, F.col("_set")).alias("_set"), "_a", "_b").where("_set >= 0")
            kept = _tuples(rows, looked_up).join(F.broadcast(again), ["_set", "_a", "_b"], "left_semi")
            kept.select(*rows.columns, (F.col("_set") + first).alias("_source")).write.parquet(f"{out}/rows_{size}")
            tables.append(spark.read.parquet(f"{out}/rows_{size}"))
    return [[names[j] for j in s] for s in found]
