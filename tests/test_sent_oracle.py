"""Sent jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reconcile.plans import sent, sent_sql
from tests.conftest import assert_same, duck

CASES = [
    (sent.reconcile_report, sent_sql.SENT_RECONCILE_REPORT),
    (sent.matched_rows, sent_sql.SENT_MATCHED_ROWS),
    (sent.matched_rows_distinct, sent_sql.SENT_MATCHED_ROWS_DISTINCT),
    (sent.row_diff_flags, sent_sql.SENT_ROW_DIFF_FLAGS),
    (sent.side_by_side, sent_sql.SENT_SIDE_BY_SIDE),
    (sent.column_compare, sent_sql.SENT_COLUMN_COMPARE),
    (sent.labeled_diffs, sent_sql.SENT_LABELED_DIFFS),
    (sent.key_lookup, sent_sql.SENT_KEY_LOOKUP),
    (sent.right_only_rows, sent_sql.SENT_RIGHT_ONLY_ROWS),
    (sent.left_only_rows, sent_sql.SENT_LEFT_ONLY_ROWS),
    (sent.presence_audit, sent_sql.SENT_PRESENCE_AUDIT),
    (sent.unmatched_keys, sent_sql.SENT_UNMATCHED_KEYS),
    (sent.diff_counts_by_key, sent_sql.SENT_DIFF_COUNTS_BY_KEY),
    (sent.changed_columns, sent_sql.SENT_CHANGED_COLUMNS),
    (sent.changed_keys, sent_sql.SENT_CHANGED_KEYS),
    (sent.clean_keys, sent_sql.SENT_CLEAN_KEYS),
    (sent.origin_key_counts, sent_sql.SENT_ORIGIN_KEY_COUNTS),
    (sent.key_count_audit, sent_sql.SENT_KEY_COUNT_AUDIT),
    (sent.copies_union, sent_sql.SENT_COPIES_UNION),
    (sent.diff_export, sent_sql.SENT_DIFF_EXPORT),
    (sent.diff_counts, sent_sql.SENT_DIFF_COUNTS),
    (sent.reconcile_totals, sent_sql.SENT_RECONCILE_TOTALS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_sent_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    names, rows = duck(folder, sql)
    assert_same(job(spark, folder), names, rows)


ORDER_CASES = [
    (sent.realigned_compare, sent_sql.SENT_REALIGNED_COMPARE),
    (sent.double_check, sent_sql.SENT_DOUBLE_CHECK),
    (sent.duplicate_key_effect, sent_sql.SENT_DUPLICATE_KEY_EFFECT),
    (sent.lag_match_flags, sent_sql.SENT_LAG_MATCH_FLAGS),
    (sent.lag_audit, sent_sql.SENT_LAG_AUDIT),
    (sent.shift_offset_search, sent_sql.SENT_SHIFT_OFFSET_SEARCH),
    (sent.origin_lag_change_flags, sent_sql.SENT_ORIGIN_LAG_CHANGE_FLAGS),
]


@pytest.mark.parametrize("job,sql", ORDER_CASES, ids=[c[0].__name__ for c in ORDER_CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_sent_order_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    names, rows = duck(folder, sql)
    assert_same(job(spark, folder), names, rows)
