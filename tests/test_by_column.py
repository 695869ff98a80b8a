"""Difference counts split by job, by kind and by position."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pytest

from reconcile.plans import bounce, jobs, sent, sent_insights
from reconcile.plans.feeds import JOB_KEY


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_job_and_column_counts_follow_the_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    flags = sent.row_diff_flags(spark, folder).collect()
    want = Counter((r["JobID"], c[:-5]) for r in flags for c, v in r.asDict().items() if c.endswith("_diff") and v)
    got = sent_insights.changed_columns_by_job(spark, folder)
    assert got.columns == ["JobID", "column_name", "diff_count"]
    assert {(r[0], r[1]): r[2] for r in got.collect()} == dict(want)


def test_cosmetic_bounce_differences(spark, folder):
    form = lambda v: re.sub(r"^\s+|\s+$", "", unicodedata.normalize("NFC", v)).lower()
    pairs = bounce.bounce_comparison(spark, folder).column_diffs().collect()
    total = Counter(r["column_name"] for r in pairs)
    same = Counter(r["column_name"] for r in pairs if None not in (r["left_value"], r["right_value"]) and form(r["left_value"]) == form(r["right_value"]))
    got = {r[0]: tuple(r)[1:] for r in bounce.cosmetic_diff_split(spark, folder).collect()}
    assert len(got) == 18 and sum(total.values())
    assert got == {c: (total[c], same[c], total[c] - same[c]) for c in got}


def test_job_values_pair_in_order(spark, folder):
    rows = jobs.realigned_compare(spark, folder)
    assert rows.columns == [*JOB_KEY, "column_name", "position", "left_value", "right_value", "is_diff"]
    got = rows.collect()
    assert len({(*r[:3], r["column_name"], r["position"]) for r in got}) == len(got) > 0
    assert all(r["is_diff"] == int(r["left_value"] != r["right_value"]) for r in got)
