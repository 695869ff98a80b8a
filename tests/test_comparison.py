"""Comparison semantics on small hand-checked tables, and route equivalence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcile import Comparison, SchemaError
from reconcile.operators import pairstats, realign
from reconcile.plans.feeds import SEND_KEY, sent_tables
from tests.conftest import rows_of

# Made-up edge cases: equal, case change, both null, one null, reordered
# repeats, an exact duplicate, a duplicate key with one real change, and
# unmatched keys including a null key.
EDGE_LEFT = [(1, "a"), (2, "a"), (3, None), (4, None), (5, "a"), (5, "b"), (6, "a"), (6, "a"),
             (7, "a"), (7, "b"), (8, "a"), (None, "n")]
EDGE_RIGHT = [(1, "a"), (2, "A"), (3, None), (4, "a"), (5, "b"), (5, "a"), (6, "a"),
              (7, "a"), (7, "c"), (9, "a"), (None, "n")]


@pytest.fixture(scope="module")
def edge(spark):
    left = spark.createDataFrame(EDGE_LEFT, "k int, v string")
    right = spark.createDataFrame(EDGE_RIGHT, "k int, v string")
    return Comparison(left, right, ["k"])


def test_edge_pairs_and_differences(edge):
    per_key = {r[0]: r[1] for r in rows_of(edge.diff_counts_by_key())}
    assert per_key == {1: 0, 2: 1, 3: 0, 4: 1, 5: 2, 6: 0, 7: 3}
    assert edge.matched().count() == 14
    assert rows_of(edge.diff_counts()) == [(7,)]
    report = {r[2]: r[3] for r in rows_of(edge.report())}
    assert report == {"left_rows": 12, "right_rows": 11, "matched_pairs": 14, "v": 7}


def test_edge_presence(edge):
    assert sorted(rows_of(edge.left_only()), key=repr) == sorted([(8, "a"), (None, "n")], key=repr)
    assert sorted(rows_of(edge.right_only()), key=repr) == sorted([(9, "a"), (None, "n")], key=repr)
    assert sorted(rows_of(edge.unmatched_keys()), key=repr) == sorted([(8,), (9,), (None,)], key=repr)
    assert sorted(r[0] for r in rows_of(edge.changed_keys())) == [2, 4, 5, 7]
    assert sorted(r[0] for r in rows_of(edge.clean_keys())) == [1, 3, 6]


def test_edge_realignment_clears_repeat_effects(edge):
    assert rows_of(edge.realigned_counts()) == [(3,)]
    flagged = sorted((r[0], r[2]) for r in rows_of(edge.realigned()) if r[5] == 1)
    assert flagged == [(2, 1), (4, 1), (7, 2)]


def test_only_keys_with_a_difference_are_realigned(edge, monkeypatch):
    folded, number = [], realign.segmented_prefix

    def noted(df, *args, **options):
        folded.append(df)
        return number(df, *args, **options)

    monkeypatch.setattr(realign, "segmented_prefix", noted)
    assert rows_of(edge.realigned_counts()) == [(3,)]
    assert {r["k"] for r in folded[0].collect()} == {2, 4, 5, 7}


def test_pair_and_realigned_counts_of_heavy_keys(edge):
    # Both ways to number a key's values give the count that stands beside the seven differing pairs.
    for small in (True, False):
        counts = realign.realigned_counts_by_column(edge.left, edge.right, ["k"], ["v"], small_groups=small)
        assert rows_of(counts.select("column_name", "diff_count")) == [("v", 3)]
    assert rows_of(edge.diff_counts()) == [(7,)]


def test_edge_distinct_removes_whole_row_repeats(spark):
    left = spark.createDataFrame(EDGE_LEFT, "k int, v string")
    right = spark.createDataFrame(EDGE_RIGHT, "k int, v string")
    assert Comparison(left, right, ["k"], distinct=True).matched().count() == 13


def any_diff(comp):
    """Every pair with its flags and whether any is set: the plain way to count differences."""
    flags = comp.flags()
    return flags.withColumn("any_diff", F.greatest(*[F.col(c + "_diff") for c in comp.columns]))


def test_pair_counts_equal_counts_over_built_pairs(spark, folder):
    origin, staging = sent_tables(spark, folder)
    comp = Comparison(origin, staging, SEND_KEY)
    counts = [F.count("*")] + [F.sum(c).cast("bigint") for c in [*[c + "_diff" for c in comp.columns], "any_diff"]]
    pairs = any_diff(comp)
    assert sorted(rows_of(comp.key_stats()), key=repr) == sorted(rows_of(pairs.groupBy(*SEND_KEY).agg(*counts)), key=repr)
    assert sorted(rows_of(comp.key_stats(by=["JobID"])), key=repr) == sorted(rows_of(pairs.groupBy("JobID").agg(*counts)), key=repr)
    assert rows_of(comp.key_stats(by=[])) == rows_of(pairs.agg(*counts))


def test_pair_counts_by_left_value(edge):
    got = pairstats.pair_counts_by_left_value(edge.left, edge.right, ["k"], ["v"], "v", F.upper, "form")
    want = edge.side_by_side().groupBy(F.upper("left_v")).agg(F.count("*"), F.sum("v_diff").cast("bigint"))
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want), key=repr)


@pytest.mark.parametrize("copies", [1, 40])
def test_numbers_of_different_types_compare_by_value(spark, copies):
    left = spark.createDataFrame([(1, 5)] * copies + [(2, 6)], "k int, v int")
    right = spark.createDataFrame([(1, 5.0)] * 3 + [(2, 6.5)], "k int, v double")
    assert sorted(rows_of(Comparison(left, right, ["k"]).key_stats())) == [(1, 3 * copies, 0, 0), (2, 1, 1, 1)]


def test_hot_key_with_a_third_of_the_rows(spark):
    # Made-up skew: one key holds a third of the rows on both sides.
    hot = [("hot", str(i % 7)) for i in range(300)]
    cold = [(f"k{i}", str(i % 3)) for i in range(600)]
    left = spark.createDataFrame(hot + cold, "k string, v string")
    right = spark.createDataFrame(hot[::-1] + cold[:500] + [("k1", "x")], "k string, v string")
    got = pairstats.pair_stats(left, right, ["k"], ["v"])
    by_key = {r[0]: (r[1], r[2]) for r in rows_of(got)}
    same = sum(1 for a in hot for b in hot if a[1] == b[1])
    assert by_key["hot"] == (300 * 300, 300 * 300 - same)
    assert by_key["k1"] == (2, 1)
    assert len(by_key) == 501


def test_self_comparison_with_unique_keys_has_no_differences(spark, folder):
    origin, _ = sent_tables(spark, folder)
    unique = origin.dropDuplicates(SEND_KEY)
    comp = Comparison(unique, unique, SEND_KEY)
    assert all(v == 0 for v in rows_of(comp.diff_counts())[0])


def test_swapping_sides_swaps_one_sided_rows(spark, folder):
    origin, staging = sent_tables(spark, folder)
    staging = staging.drop("FileYear", "FileMonth")
    a, b = Comparison(origin, staging, SEND_KEY), Comparison(staging, origin, SEND_KEY)
    assert a.left_only().count() == b.right_only().count()
    assert rows_of(a.diff_counts()) == rows_of(b.diff_counts())
    assert a.unmatched().count() == a.left_only().count() + a.right_only().count()


def test_mismatched_types_are_rejected_by_name(spark):
    left = spark.createDataFrame([(1, "x")], "k int, v string")
    right = spark.createDataFrame([(1, 2)], "k int, v int")
    with pytest.raises(SchemaError, match="'v'"):
        Comparison(left, right, ["k"])


def test_typed_values_compare_natively(spark):
    left = spark.createDataFrame([(1, 0.0, [1.0, None], {"a": 1})], "k int, d double, a array<double>, m map<string,int>")
    right = spark.createDataFrame([(1, -0.0, [1.0, None], {"a": 1})], "k int, d double, a array<double>, m map<string,int>")
    comp = Comparison(left, right, ["k"])
    assert rows_of(comp.flags()) == [(1, 0, 0, 0)]
    assert rows_of(comp.diff_counts()) == [(0, 0, 0)]


def test_equal_form_pairs_equal_counts_over_built_pairs(spark, odd_folder):
    from reconcile.functions.text import cosmetic_form

    comp = Comparison(*sent_tables(spark, odd_folder), SEND_KEY)
    same = comp.column_diffs().where(cosmetic_form(F.col("left_value")) == cosmetic_form(F.col("right_value")))
    got = pairstats.equal_form_pairs(comp.left, comp.right, SEND_KEY, comp.columns, cosmetic_form)
    assert sorted(rows_of(got)) == sorted(rows_of(same.groupBy("column_name").count()))


@pytest.mark.parametrize("block", [500_000_000, 1000])
def test_sampled_counts_within_bounds(spark, folder, block, monkeypatch):
    import math

    monkeypatch.setattr(pairstats, "SAMPLING_BLOCK", block)
    comp = Comparison(*sent_tables(spark, folder), SEND_KEY)
    pairs, *diffs, _ = rows_of(comp.key_stats(by=[]))[0]
    n, *sampled = rows_of(pairstats.sampled_pair_counts(comp.left, comp.right, SEND_KEY, comp.columns, 0.1, 7))[0]
    assert abs(n - 0.1 * pairs) <= 4 * math.sqrt(0.09 * pairs) + 1
    for d, s in zip(diffs, sampled):
        p = d / pairs
        assert abs(s / n - p) <= 4 * math.sqrt(p * (1 - p) / (0.1 * pairs)) + 0.01


def test_edge_realignment_over_differing_pairs(edge):
    assert rows_of(edge.realigned_counts(basis="pairs")) == [(4,)]
    with pytest.raises(ValueError):
        edge.realigned_counts(basis="other")


def test_first_differing_pairs_equal_the_first_built_pairs(spark, odd_folder):
    comp = Comparison(*sent_tables(spark, odd_folder), SEND_KEY)
    order = [F.col(c).asc_nulls_first() for c in [*SEND_KEY, "left_value", "right_value"]]
    ranked = comp.column_diffs().withColumn("example_rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    want = ranked.where("example_rank <= 5").select("column_name", "example_rank", *SEND_KEY, "left_value", "right_value")
    got = pairstats.first_differing_pairs(comp.left, comp.right, SEND_KEY, comp.columns, 5)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want), key=repr)


def test_first_differing_pairs_of_a_hot_key(spark):
    # Made-up hot key: many repeated values, one value present on both sides.
    left = spark.createDataFrame([("h", str(i % 4)) for i in range(400)], "k string, v string")
    right = spark.createDataFrame([("h", "0")] * 300 + [("h", "5")] * 2, "k string, v string")
    got = rows_of(pairstats.first_differing_pairs(left, right, ["k"], ["v"], 5))
    assert [(r[1], r[3], r[4]) for r in got] == [(1, "0", "5"), (2, "0", "5"), (3, "0", "5"), (4, "0", "5"), (5, "0", "5")]


def test_column_subset_and_numeric_widening(spark):
    left = spark.createDataFrame([(1, 5, "a", "x"), (2, 6, "b", "y")], "k int, n int, s string, extra string")
    right = spark.createDataFrame([(1, 5, "a"), (2, 7, "b")], "k int, n bigint, s string")
    comp = Comparison(left, right, ["k"], columns=["n", "s"])
    assert rows_of(comp.diff_counts()) == [(1, 0)]
    assert comp.matched().columns == ["k", "left_n", "left_s", "right_n", "right_s"]


def test_api_errors_name_the_problem(spark, edge):
    with pytest.raises(SchemaError, match="nope"):
        edge.labeled_diffs("nope")
    with pytest.raises(SchemaError, match="v"):
        edge.key_lookup(v="a")
    left = spark.createDataFrame([(1, "a", "b")], "k int, v string, left_v string")
    with pytest.raises(SchemaError, match="clash"):
        Comparison(left, left, ["left_v"])
    with pytest.raises(SchemaError, match="missing on the right"):
        Comparison(left, left.drop("v"), ["k"])
    assert Comparison(left, left, ["k"], left_prefix="a_", right_prefix="b_").matched().columns == [
        "k", "a_v", "a_left_v", "b_v", "b_left_v"
    ]


def test_key_only_tables_give_zero_counts(spark):
    left = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    right = spark.createDataFrame([(1,), (3,)], "k int")
    comp = Comparison(left, right, ["k"])
    report = {r[2]: r[3] for r in rows_of(comp.report())}
    assert report == {"left_rows": 3, "right_rows": 2, "matched_pairs": 2}
    assert rows_of(comp.changed_columns()) == []
    assert sorted(rows_of(comp.unmatched_keys())) == [(2,), (3,)]


def test_empty_sides(spark):
    left = spark.createDataFrame([], "k int, v string")
    right = spark.createDataFrame([(1, "a")], "k int, v string")
    comp = Comparison(left, right, ["k"])
    assert rows_of(comp.diff_counts()) == [(0,)]
    assert {r[2]: r[3] for r in rows_of(comp.report())} == {"left_rows": 0, "right_rows": 1, "matched_pairs": 0, "v": 0}
    assert rows_of(comp.realigned_counts()) == [(0,)]
