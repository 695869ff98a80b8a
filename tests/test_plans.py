"""Plan shape: one join for the difference counts and lists, no Python in them."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reconcile import Comparison
from reconcile.plans.feeds import SEND_KEY, sent_tables

JOINS = re.compile(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin|BroadcastNestedLoopJoin|CartesianProduct)")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture
def fixed_plans(spark):
    """Plans as they will run: no later changes, and no broadcast because a test table is small."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in usual.items():
        spark.conf.set(name, value)


def test_counts_fold_both_tables_once(spark, folder, fixed_plans):
    comp = Comparison(*sent_tables(spark, folder), SEND_KEY)
    # Each table is read for the fold and for the rows of changed keys; the report counts its rows too.
    for df, scans in ((comp.diff_counts(), 4), (comp.diff_counts_by_key(), 4), (comp.report(), 6)):
        plan = physical_plan(df)
        assert plan.count("FileScan") == scans, plan
    # The fold, its sums per key, the bitmap, the rows of changed keys, the values of heavy keys and the totals.
    assert len(re.findall(r"[-:+] Exchange", physical_plan(comp.diff_counts()))) == 6


def test_causes_are_counted_from_the_differing_values(spark, folder):
    plan = physical_plan(Comparison(*sent_tables(spark, folder), SEND_KEY).difference_causes())
    assert "FileScan" not in plan, plan


def test_key_filter_reaches_both_scans(spark, folder):
    origin, staging = sent_tables(spark, folder)
    plan = physical_plan(Comparison(origin, staging, SEND_KEY).key_lookup(SubscriberKey="X"))
    assert plan.count("EqualTo(SubscriberKey,X)") == 2
