"""The generic comparison on typed tables derived from orders, lineitem and events.

The derived tables inject missing rows, changed values and nulls with
modular arithmetic; the expected figures were worked out with plain SQL.
"""

from __future__ import annotations

import os

import pytest

from reconcile import Comparison
from reconcile.operators.ordering import change_flags
from tests.conftest import data_dir, rows_of

ORDERS_LEFT = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
       CASE WHEN o_orderkey % 19 <> 0 THEN o_orderpriority END AS o_orderpriority
FROM orders WHERE o_orderkey % 23 <> 0"""
ORDERS_RIGHT = """
SELECT o_orderkey, o_custkey,
       CASE WHEN o_orderkey % 11 = 0 THEN 'X' ELSE o_orderstatus END AS o_orderstatus,
       CASE WHEN o_orderkey % 7 = 0 THEN o_totalprice + 1 ELSE o_totalprice END AS o_totalprice,
       o_orderdate,
       CASE WHEN o_orderkey % 13 <> 0 THEN o_orderpriority END AS o_orderpriority
FROM orders WHERE o_orderkey % 17 <> 0"""
LINES_LEFT = "SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_returnflag FROM lineitem"
LINES_RIGHT = """
SELECT l_orderkey, l_linenumber, l_partkey,
       CASE WHEN l_partkey % 29 = 0 THEN l_quantity + 1 ELSE l_quantity END AS l_quantity, l_returnflag
FROM lineitem WHERE l_partkey % 31 <> 0
UNION ALL
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_returnflag FROM lineitem WHERE l_orderkey % 37 = 0"""
EVENTS_LEFT = "SELECT event_id, event_type, CASE WHEN user_id % 5 <> 0 THEN value END AS value FROM events"
EVENTS_RIGHT = """
SELECT event_id + 1 AS event_id, CASE WHEN event_id % 50 = 0 THEN 'other' ELSE event_type END AS event_type, value
FROM ({left})"""

pytestmark = pytest.mark.skipif(
    not os.path.exists(os.path.join(data_dir("sf0.01"), "orders.parquet")), reason="typed tables absent"
)


@pytest.fixture(scope="module")
def views(spark):
    for t in ("orders", "lineitem", "events"):
        spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")).createOrReplaceTempView(t)
    return spark


def test_orders_unique_key(views):
    comp = Comparison(views.sql(ORDERS_LEFT), views.sql(ORDERS_RIGHT), ["o_orderkey"])
    report = {r[2]: r[3] for r in rows_of(comp.report())}
    assert (report["left_rows"], report["right_rows"], report["matched_pairs"]) == (14347, 14117, 13503)
    assert rows_of(comp.diff_counts()) == [(0, 1227, 1928, 0, 1639)]
    assert comp.right_only().count() == 614
    assert comp.left_only().count() == 844
    assert comp.changed_keys().count() == 4261
    assert comp.unmatched_keys().count() == 1458
    assert comp.wide_diff().count() == 4261
    assert comp.wide_diff().columns == [
        "o_orderkey", "left_o_orderstatus", "right_o_orderstatus", "left_o_totalprice", "right_o_totalprice",
        "left_o_orderpriority", "right_o_orderpriority",
    ]


def test_lineitem_composite_key_with_repeats(views):
    left, right = views.sql(LINES_LEFT), views.sql(LINES_RIGHT)
    comp = Comparison(left, right, ["l_orderkey", "l_linenumber"])
    assert comp.matched().count() == 93056
    assert Comparison(left, right, ["l_orderkey", "l_linenumber"], distinct=True).matched().count() == 90853
    assert comp.left_only().count() == 1121
    assert rows_of(comp.diff_counts()) == [(33492, 34776, 22379)]
    assert comp.changed_keys().count() == 12841
    assert comp.unmatched_keys().count() == 1115
    assert rows_of(comp.realigned_counts()) == [(876, 2696, 524)]


def test_events_shifted_load(views):
    left = views.sql(EVENTS_LEFT)
    right = views.sql(EVENTS_RIGHT.format(left=EVENTS_LEFT))
    comp = Comparison(left, right, ["event_id"])
    assert rows_of(comp.diff_counts()) == [(8016, 9573)]
    assert rows_of(comp.lag_match_counts(1)) == [(200, 1599)]
    flags = change_flags(left, ["event_id"], ["event_type", "value"], 1)
    totals = flags.groupBy().sum("event_type_changed", "value_changed")
    assert rows_of(totals) == [(7979, 7976)]


def test_lineitem_realigned_over_differing_pairs(views):
    comp = Comparison(views.sql(LINES_LEFT), views.sql(LINES_RIGHT), ["l_orderkey", "l_linenumber"])
    assert rows_of(comp.realigned_counts(basis="pairs")) == [(1289, 4291, 727)]
