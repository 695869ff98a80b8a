"""Bounce and job jobs against reference SQL and brute-force checks."""

from __future__ import annotations

import unicodedata

import pytest

from reconcile.plans import bounce, jobs
from tests.conftest import assert_same, duck

CASES = [
    (bounce.reconcile_report, bounce.BOUNCE_RECONCILE_REPORT),
    (bounce.diff_counts, bounce.BOUNCE_DIFF_COUNTS),
    (bounce.changed_columns, bounce.BOUNCE_CHANGED_COLUMNS),
    (bounce.unmatched_keys, bounce.BOUNCE_UNMATCHED_KEYS),
    (bounce.key_count_audit, bounce.BOUNCE_KEY_COUNT_AUDIT),
    (bounce.double_check, bounce.BOUNCE_DOUBLE_CHECK),
    (bounce.diff_export, bounce.BOUNCE_DIFF_EXPORT),
    (bounce.realigned_compare, bounce.BOUNCE_REALIGNED_COMPARE),
    (jobs.reconcile_report, jobs.JOB_RECONCILE_REPORT),
    (jobs.diff_counts, jobs.JOB_DIFF_COUNTS),
    (jobs.unmatched_keys, jobs.JOB_UNMATCHED_KEYS),
    (jobs.changed_keys, jobs.JOB_CHANGED_KEYS),
    (jobs.side_by_side, jobs.JOB_SIDE_BY_SIDE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    names, rows = duck(folder, sql)
    assert_same(job(spark, folder), names, rows)


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_column_pairing_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    on, orows = duck(folder, "SELECT * FROM bounce_origin")
    sn, srows = duck(folder, "SELECT * FROM bounce_staging")
    osets = {c: {r[i] for r in orows if r[i] is not None} for i, c in enumerate(on)}
    ssets = {c: {r[i] for r in srows if r[i] is not None} for i, c in enumerate(sn)}
    want = {}
    for a, av in osets.items():
        best = None
        for b in sorted(ssets):
            u = len(av | ssets[b])
            sim = len(av & ssets[b]) / u if u else 0.0
            if best is None or sim > best[1]:
                best = (b, sim)
        want[a] = best
    got = {r[0]: (r[1], r[2]) for r in bounce.column_pairing(spark, folder).collect()}
    assert set(got) == set(want)
    for a in want:
        assert got[a][0] == want[a][0]
        assert abs(got[a][1] - want[a][1]) < 1e-12
    assert got["ClientId"][0] == "AccountID"


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_unicode_only_diffs_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    _, pairs = duck(
        folder,
        "SELECT o.JobID, o.TriggererSendDefinitionObjectID, o.TriggeredSendCustomerKey, o.EmailSubject, s.EmailSubject "
        "FROM job_origin o JOIN job_staging s ON o.JobID = s.JobID AND o.TriggererSendDefinitionObjectID = s.TriggererSendDefinitionObjectID "
        "AND o.TriggeredSendCustomerKey = s.TriggeredSendCustomerKey",
    )
    want = sorted(
        p for p in pairs
        if p[3] is not None and p[4] is not None and p[3] != p[4]
        and unicodedata.normalize("NFC", p[3]) == unicodedata.normalize("NFC", p[4])
    )
    got = sorted(tuple(r) for r in jobs.unicode_only_diffs(spark, folder).collect())
    assert got == want
    if which == "folder":
        assert want, "the job extracts carry decomposed subjects"
