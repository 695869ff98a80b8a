"""Runs against their definition, over random words and over texts made to repeat."""

import random
import time

import numpy as np

from reconcile.llm.periodic_runs import COVER, WIDTH, Extensions, digest, find_runs, periodic_runs


def smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if words[p:] == words[:-p] or p == len(words))


def brute_force(words, least):
    """For each period, the longest stretches in which words a period apart are equal."""
    runs = set()
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(p, len(words) + 1):
            if k == len(words) or words[k] != words[k - p]:
                if k - start >= max(least, 2 * p) and smallest_period(words[start:k]) == p:
                    runs.add((start, k - start, p))
                start = k - p + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    while len(words) < rng.randint(0, 90):
        part = [rng.randint(0, rng.choice([0, 1, 2, 40])) for _ in range(rng.randint(1, 12))]
        words += part * rng.randint(1, 5) + part[: rng.randint(0, len(part))]
    return words


def test_runs_equal_definition():
    rng = random.Random(11)
    for trial in range(1500):
        words, least = repetitive(rng), rng.choice([2, 4, 12])
        got = [tuple(r) for r in find_runs(np.array(words, dtype=np.int64), least).tolist()]
        assert got == brute_force(words, least), (trial, words)


def test_cover_and_extensions():
    assert {(a - b) % WIDTH for a in COVER for b in COVER} == set(range(WIDTH))
    rng = random.Random(12)
    for _ in range(100):
        words = np.array(repetitive(rng) + [5], dtype=np.int64)
        ask = Extensions(words)
        pairs = [(a, b) for a in range(len(words)) for b in range(len(words)) if a != b][:4000]
        agree = lambda a, b: next((k for k in range(len(words)) if max(a, b) + k == len(words) or words[a + k] != words[b + k]), 0)
        if pairs:
            assert ask(*np.array(pairs).T).tolist() == [agree(a, b) for a, b in pairs]


def test_long_texts():
    started = time.perf_counter()
    assert find_runs(np.zeros(200_000, dtype=np.int64)).tolist() == [[0, 200_000, 1]]
    half = np.random.default_rng(1).integers(0, 1000, 100_000)
    assert find_runs(np.concatenate((half, half))).tolist() == [[0, 200_000, 100_000]]
    assert time.perf_counter() - started < 60


def test_odd_rows(spark):
    # Made-up texts.
    rows = [(1, "x " + "a\tb\n c " * 5 + "é", 1), (1, "x", 2), (None, None, 3), (2, "", 4), (3, " \n", 5), (4, "\xa0 " * 12, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs(docs)
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in found.collect()}
    assert got == {(1, "x a b c é"): [(1, 15, 3)], (1, "x"): [], (None, ""): [], (2, ""): [], (3, ""): [], (4, "\xa0"): [(0, 12, 1)]}
    longest = digest(found).where("n_runs > 0").select("doc_id", "start", "length", "period", "exponent_milli")
    assert sorted(map(tuple, longest.collect())) == [(1, 1, 15, 3, 5000), (4, 0, 12, 1, 12000)]
    assert digest(found).where("n_runs = 0 and start is null and exponent_milli is null and runs_sha256 is not null").count() == 4
    assert periodic_runs(docs.limit(0)).count() == 0
