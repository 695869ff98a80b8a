"""Repeated strings against a brute-force count of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from reconcile.llm.repeated_text import digest, without_repeats


def brute_force(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    out = {}
    for i, b in data:
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randint(0, 120))) for _ in range(40)]
    texts += [t[: len(t) // 2] + passage[rng.randint(0, 60) :] + t[len(t) // 2 :] for t in texts[:15]]
    texts += [texts[3], texts[3], passage, passage[:99], "", None, "ab" * 150, "x" * 400, passage + passage]
    return list(enumerate(texts))


@pytest.mark.parametrize("length,in_place", [(40, 10_000), (40, 3), (200, 10_000), (25, 2)])
def test_equals_brute_force(spark, length, in_place):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, start string, bucket int").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in digest(without_repeats(docs, length, in_place)).collect()}
    assert got == brute_force(rows, length)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("in_place", [10_000, 1])
def test_rows_without_an_id_count_as_occurrences(spark, in_place):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    passage, other = (" ".join(word() for _ in range(60)) for _ in range(2))
    around = lambda text: f"{' '.join(word() for _ in range(20))} {text} {' '.join(word() for _ in range(20))}"
    texts = [around(passage), around(other), around(word()), around(passage), around(other), around(other)]
    ids = [1, 2, 3, None, None, None]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(2)
    got = {r[0]: tuple(r[1:]) for r in digest(without_repeats(docs, 200, in_place)).collect() if r[0] is not None}
    want = brute_force(list(enumerate(texts, 1)), 200)
    assert want[1][1] >= 200 and want[2][1] >= 200
    assert got == {i: want[i] for i in (1, 2, 3)}
