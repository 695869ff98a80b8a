"""Causes and drivers of differences, matching in passes and jobs over both feeds, against versions that build every pair."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from fractions import Fraction

import pytest

from reconcile.operators.causes import difference_causes
from reconcile.operators.drivers import difference_drivers
from reconcile.operators.passes import match_in_passes
from reconcile.plans import delivery, manifest, sent, sent_insights
from reconcile.plans.feeds import SEND_KEY
from tests.conftest import assert_same, duck, rows_of

SCHEMA = "k string, a string, b string"
# Made-up texts that are cut, blanked, or differ in case, white space or composition.
TEXTS = [None, "", " ", "x", "X ", "xy", "xyz", "caf\u00e9", "cafe\u0301", " xy", "z"]


def made_up_rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice([None, *"pqqrstuvw"]), rng.choice(TEXTS), rng.choice(TEXTS[:5])) for _ in range(n)]


def pairs_of(left, right):
    return [(l, r) for l in left for r in right if l[0] is not None and l[0] == r[0]]


def cause(v, w, key, left, right, j):
    def form(t):
        return unicodedata.normalize("NFC", t.strip()).lower()

    if v in {r[j] for r in right if r[0] == key} and w in {l[j] for l in left if l[0] == key}:
        return "repeated_key"
    if {v, w} == {None, ""}:
        return "blank"
    if not w:
        return "lost"
    if not v:
        return "filled"
    if form(v) == form(w):
        return "cosmetic"
    return "cut" if v.startswith(w) else "changed"


@pytest.mark.parametrize("size", [0, 60])
def test_causes_equal_those_of_all_pairs(spark, size):
    left, right = made_up_rows(1, size), made_up_rows(2, size // 2)
    want = Counter((c, cause(l[j], r[j], l[0], left, right, j)) for l, r in pairs_of(left, right) for j, c in ((1, "a"), (2, "b")) if l[j] != r[j])
    got = difference_causes(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["k"], ["a", "b"])
    assert {(r.column_name, r.cause): r.pairs for r in got.collect()} == dict(want)
    assert not size or len({c for _, c in want}) == 7


@pytest.mark.parametrize("size", [0, 60])
def test_drivers_equal_those_of_all_pairs(spark, size):
    left, right = made_up_rows(3, size), made_up_rows(4, size)
    pairs, want = pairs_of(left, right), {}
    for j, column in ((1, "a"), (2, "b")):
        differing = [(l, r) for l, r in pairs if l[j] != r[j]]
        for i, trait in enumerate("kab"):
            n, d = Counter(l[i] for l, _ in pairs), Counter(l[i] for l, _ in differing)
            ranked = sorted((-(d[v] - Fraction(n[v] * len(differing), len(pairs))), v is not None, v or "", n[v], d[v]) for v in n)
            if ranked and ranked[0][0] < 0:
                excess, present, value, *counts = ranked[0]
                want[column, trait] = (value if present else None, *counts, pytest.approx(float(-excess)))
    left_df = spark.createDataFrame(left, SCHEMA)
    got = difference_drivers(left_df, spark.createDataFrame(right, SCHEMA), ["k"], ["a", "b"], {c: left_df[c] for c in "kab"})
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == want


def test_passes_pair_each_row_in_one_pass(spark):
    left = [("1", "a", "x"), ("1", "a", "x"), (None, "b", "y"), ("3", "c", "z"), ("4", None, None)]
    right = [("1", "a", "q"), ("9", "b", "y"), ("8", "b", "w"), ("7", "e", "z"), (None, None, None)]
    got = match_in_passes(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), [["k"], ["a", "b"], ["b"]])
    none = (None,) * 3
    want = [(1, *left[0], *right[0])] * 2 + [(2, *left[2], *right[1]), (3, *left[3], *right[3])]
    want += [(None, *left[4], *none), (None, *none, *right[2]), (None, *none, *right[4])]
    assert Counter(rows_of(got)) == Counter(want)


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_feed_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(delivery.figures_tieout(spark, folder), *duck(folder, delivery.FIGURES_TIEOUT))
    diffs = {r.column_name: r.diff_count for r in sent.changed_columns(spark, folder).collect()}
    by_cause = manifest.diff_triage(spark, folder).where("dataset = 'sent'").groupBy("column_name").sum("pairs")
    assert dict(rows_of(by_cause)) == diffs
    assert {r.column_name for r in sent_insights.diff_drivers(spark, folder).collect()} <= set(diffs)
    first = sent_insights.fallback_match(spark, folder).where("pass = 1").count()
    assert first == sent.matched_rows(spark, folder).count()


def test_subscriber_lookup_lists_their_differences(spark, folder):
    one = delivery.SUBSCRIBERS[0]
    found = delivery.subscriber_lookup(spark, folder, [one, one, "unknown"]).where("feed = 'sent'")
    want = sent.column_compare(spark, folder).where(f"is_diff = 1 and SubscriberKey = '{one}'").select(*SEND_KEY, "column_name", "left_value", "right_value")
    assert Counter(rows_of(found.where("issue = 'value'").select(*want.columns))) == Counter(rows_of(want))
    alone = found.where("issue != 'value'")
    assert alone.count() == sent.presence_audit(spark, folder).where(f"SubscriberKey = '{one}'").count()
    assert delivery.subscriber_lookup(spark, folder, []).count() == 0
