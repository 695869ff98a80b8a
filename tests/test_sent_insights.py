"""Sent diagnostics: SQL oracles where exact, tolerances where estimated."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest

from reconcile.plans import sent_insights as si
from reconcile.plans import sent_sql
from tests.conftest import assert_same, duck

CASES = [
    (si.diff_counts_by_job, sent_sql.SENT_DIFF_COUNTS_BY_JOB),
    (si.diff_counts_by_day, sent_sql.SENT_DIFF_COUNTS_BY_DAY),
    (si.presence_by_job, sent_sql.SENT_PRESENCE_BY_JOB),
    (si.jobs_missing, sent_sql.SENT_JOBS_MISSING),
    (si.key_quality, sent_sql.SENT_KEY_QUALITY),
    (si.top_duplicated_keys, sent_sql.SENT_TOP_DUPLICATED_KEYS),
    (si.diff_examples, sent_sql.SENT_DIFF_EXAMPLES),
    (si.eventdate_offset_profile, sent_sql.SENT_EVENTDATE_OFFSET_PROFILE),
    (si.feed_key_counts_joined, sent_sql.FEED_KEY_COUNTS_JOINED),
    (si.bounce_without_send, sent_sql.BOUNCE_WITHOUT_SEND),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_insight_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    names, rows = duck(folder, sql)
    assert_same(job(spark, folder), names, rows)


def _exact(folder, sql):
    return duck(folder, sql)[1]


KEYS_OK = "o.SubscriberKey IS NOT NULL AND o.BatchID IS NOT NULL AND o.JobID IS NOT NULL"


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_estimates_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    changed = len(_exact(folder, sent_sql.SENT_CHANGED_KEYS))
    est = si.approx_changed_key_count(spark, folder).first()[0]
    assert abs(est - changed) <= (0 if changed < 1000 else 0.05 * changed)

    rows = {r[0]: r[1] for r in si.approx_distinct_keys(spark, folder).collect()}
    for side, table in (("left", "sent_origin"), ("right", "sent_staging")):
        exact = _exact(folder, f"SELECT count(*) FROM (SELECT DISTINCT SubscriberKey, BatchID, JobID FROM {table} o WHERE {KEYS_OK})")[0][0]
        assert abs(rows[side] - exact) <= 0.03 * exact

    one = si.approx_unmatched_key_count(spark, folder).first()
    for est_v, a, b in ((one[0], "sent_origin", "sent_staging"), (one[1], "sent_staging", "sent_origin")):
        exact = _exact(
            folder,
            f"SELECT count(*) FROM (SELECT DISTINCT SubscriberKey, BatchID, JobID FROM {a} o WHERE {KEYS_OK} "
            f"EXCEPT SELECT SubscriberKey, BatchID, JobID FROM {b})",
        )[0][0]
        side_keys = _exact(folder, f"SELECT count(*) FROM (SELECT DISTINCT SubscriberKey, BatchID, JobID FROM {a} o WHERE {KEYS_OK})")[0][0]
        assert abs(est_v - exact) <= max(0.05 * exact, 0.02 * side_keys)


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_sampled_rates_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    n = _exact(folder, sent_sql.SENT_RECONCILE_REPORT)
    pairs = [r for r in n if r[2] == "matched_pairs"][0][3]
    diffs = {r[2]: r[3] for r in n if r[1] == "diffs"}
    for name, sampled, rate in si.sampled_diff_rates(spark, folder).collect():
        assert abs(sampled - 0.1 * pairs) <= 4 * math.sqrt(0.09 * pairs) + 1
        p = diffs[name] / pairs
        assert abs(rate - p) <= 4 * math.sqrt(p * (1 - p) / (0.1 * pairs)) + 0.01


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_quantiles_are_observed_and_close(spark, request, which):
    folder = request.getfixturevalue(which)
    for side, table in (("left", "sent_origin"), ("right", "sent_staging")):
        counts = sorted(
            r[0] for r in _exact(folder, f"SELECT count(*) FROM {table} o WHERE {KEYS_OK} GROUP BY SubscriberKey, BatchID, JobID")
        )
        got = [r for r in si.key_multiplicity_quantiles(spark, folder).collect() if r[0] == side][0]
        n = len(counts)
        for q, v in zip((0.5, 0.9, 0.99), got[1:4]):
            ranks = [i for i, c in enumerate(counts) if c == v]
            assert ranks, v
            target = q * n
            assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1
        assert got[4] == counts[-1]


def _fingerprint_truth(folder):
    cols = ", ".join(sent_sql.ORIGIN_COLUMNS)
    left = Counter(duck(folder, f"SELECT {cols} FROM sent_origin")[1])
    right = Counter(duck(folder, f"SELECT {cols} FROM sent_staging")[1])
    by_key = {}
    for side, rows in ((0, left), (1, right)):
        for row, n in rows.items():
            key = (row[0], row[5], row[3])
            by_key.setdefault(key, [Counter(), Counter()])[side][row] += n
    return {k for k, (a, b) in by_key.items() if a != b}


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_fingerprint_keys_equal_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in si.fingerprint_diff_keys(spark, folder).collect()}
    assert got == _fingerprint_truth(folder)


def _cosmetic(a, b):
    if a is None or b is None:
        return False
    return unicodedata.normalize("NFC", a.strip()).lower() == unicodedata.normalize("NFC", b.strip()).lower()


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_cosmetic_split_equals_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duck(folder, sent_sql.SENT_DIFF_EXPORT)
    want = {c: [0, 0] for c in sent_sql.COMPARED}
    for r in rows:
        want[r[3]][0] += 1
        want[r[3]][1] += _cosmetic(r[4], r[5])
    got = {r[0]: (r[1], r[2], r[3]) for r in si.cosmetic_diff_split(spark, folder).collect()}
    assert got == {c: (d, k, d - k) for c, (d, k) in want.items()}
