"""Range-partitioned running sums equal a plain per-group window."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcile.operators.prefix import segmented_prefix
from reconcile.operators.realign import realigned_counts
from tests.conftest import rows_of


def test_hot_group_spans_partitions(spark):
    # Made-up rows: group "hot" holds most of them, with repeated order values.
    rows = [("hot", f"v{i % 97:03d}", i % 5) for i in range(3000)]
    rows += [(f"g{i % 40}", f"v{i % 11:03d}", 1) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v string, w int")
    got = segmented_prefix(df, ["g"], [F.col("v").asc_nulls_last()], ["w"], partitions=13)
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    # Compare per (group, value): the running sum before the first row of a value.
    first = got.groupBy("g", "v").agg(F.min("_before_w").alias("b"))
    totals = df.groupBy("g", "v").agg(F.sum("w").alias("t"))
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    want = totals.select("g", "v", F.coalesce(F.sum("t").over(w), F.lit(0)).alias("b"))
    assert sorted(rows_of(first)) == sorted(rows_of(want))
    numbers = segmented_prefix(df, ["g"], [F.col("v").asc_nulls_last()], partitions=13)
    per_group = numbers.groupBy("g").agg(F.min("_before").alias("lo"), F.max("_before").alias("hi"), F.count("*").alias("n"))
    assert all(lo == 0 and hi == n - 1 for _, lo, hi, n in rows_of(per_group))
    assert numbers.select("g", "_before").distinct().count() == numbers.count()


def test_realigned_counts_with_hot_key(spark):
    # Made-up tables: one key with many rows and shuffled values on the right.
    left = [("hot", str(i % 50)) for i in range(1000)] + [("k", None), ("k", "a")]
    right = [("hot", str((i * 7) % 53)) for i in range(900)] + [("k", "a"), ("k", None), ("k", "b")]
    ldf = spark.createDataFrame(left, "k string, v string")
    rdf = spark.createDataFrame(right, "k string, v string")

    def brute(lrows, rrows):
        out = 0
        for key in {r[0] for r in lrows} & {r[0] for r in rrows}:
            a = sorted((r[1] for r in lrows if r[0] == key), key=lambda x: (x is None, x))
            b = sorted((r[1] for r in rrows if r[0] == key), key=lambda x: (x is None, x))
            out += sum(1 for x, y in zip(a, b) if x != y)
        return out

    assert rows_of(realigned_counts(ldf, rdf, ["k"], ["v"])) == [(brute(left, right),)]


def test_window_and_range_paths_agree(spark):
    rows = [("hot", f"v{i % 97:03d}", i % 5) for i in range(2000)] + [(f"g{i % 40}", f"v{i % 11:03d}", 1) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v string, w int")
    order = [F.col("v").asc_nulls_last()]
    a = segmented_prefix(df, ["g"], order, ["w"], partitions=9).groupBy("g", "v").agg(F.min("_before_w"))
    b = segmented_prefix(df, ["g"], order, ["w"], small_groups=True).groupBy("g", "v").agg(F.min("_before_w"))
    assert sorted(rows_of(a)) == sorted(rows_of(b))


def test_realignment_through_range_path(spark, folder, monkeypatch):
    from reconcile.operators import realign
    from reconcile.plans import sent

    want_counts = rows_of(sent.double_check(spark, folder))
    want_pairs = sorted(rows_of(sent.realigned_compare(spark, folder)), key=repr)
    monkeypatch.setattr(realign, "SINGLE_TASK_ROWS", 1)
    assert rows_of(sent.double_check(spark, folder)) == want_counts
    assert sorted(rows_of(sent.realigned_compare(spark, folder)), key=repr) == want_pairs
