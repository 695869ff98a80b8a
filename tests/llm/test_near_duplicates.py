"""Near duplicates against all-pairs alignment on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reconcile.llm.near_duplicates import aligned, banded_matches, near_duplicates, parities, sketches


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            row[j + 1], last = (last + 1 if x == y else max(row[j + 1], row[j])), row[j + 1]
    return row[-1]


def test_alignment_equals_full_table():
    rng = random.Random(3)
    for _ in range(300):
        a = [rng.randrange(12 if rng.random() < 0.5 else 90) for _ in range(rng.randint(1, 90))]
        b = [x for x in a if rng.random() > 0.1]
        for _ in range(rng.randint(0, 6)):
            b.insert(rng.randint(0, len(b)), rng.randrange(90))
        if not b:
            continue
        x, y = np.array(a, np.uint64), np.array(b, np.uint64)
        full = longest_common(a, b)
        assert banded_matches(x, y, -len(b), len(a)) == full
        assert aligned(x, y, 0.8) == (full / (len(a) + len(b) - full) >= 0.8 - 1e-12)


def test_long_alignment_settles_its_column():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 40, 9000).astype(np.uint64)
    b = np.delete(a, np.arange(5, 9000, 100))
    assert banded_matches(a, b, -100, 100) == len(b)


def brute_force(rows, similarity=0.8):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    lists = [(i, (t or "").split()) for i, t in rows]
    for k, (i, a) in enumerate(lists):
        for j, b in lists[:k]:
            if a and b:
                both = longest_common(a, b)
                if both / (len(a) + len(b) - both) >= similarity:
                    x, y = sorted((root(i), root(j)))
                    parent[y] = x
    return {i: root(i) for i, _ in rows}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [[word() for _ in range(rng.randint(60, 200))] for _ in range(25)]
    out = [" ".join(t) for t in texts]
    for t in texts[:12]:
        for edits in (1, 2, 30):
            copy = list(t)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out += [out[0], out[0] + " ", "", None, None, "one two", "one two", "one  two\n", "three", "a a a a a a a a a a"]
    return list(enumerate(out))


def test_equals_brute_force(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, draw int, leader string").repartition(3)
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (2, "a b c")], "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 2), (2, 1, 2), (None, None, 1), (None, None, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_text_repeats_a_line(spark):
    words = [f"w{i}" for i in range(120)]
    once, twice = " ".join(words), " ".join(words[:60] + words[50:60] + words[60:])
    docs = spark.createDataFrame([(1, once), (2, twice)], "doc_id long, text string")
    assert brute_force([(1, once), (2, twice)]) == {1: 1, 2: 1}
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 1}


def test_short_texts_with_one_word_more(spark):
    rows = []
    for n in (8, 9):
        for k in range(20):
            words = [f"w{n}-{k}-{i}" for i in range(n)]
            rows += [" ".join(words), " ".join([*words, "more"] if k % 2 else ["more", *words])]
    rows += ["a b a b a b a b", "b a b a b a b a b"]
    rows = list(enumerate(rows))
    assert all(i // 2 * 2 == c for i, c in brute_force(rows).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == brute_force(rows)


def form_letters():
    """120 pairs of similar texts; texts of different pairs are a little too far apart."""
    rng = random.Random(23)
    form = [f"w{i}" for i in range(200)]

    def edited(words, first, size):
        return [*words[:first], *(f"x{rng.randrange(10**9)}" for _ in range(size)), *words[first + size :]]

    out = []
    for _ in range(120):
        shared = edited(form, rng.randrange(60), 20)
        out += [edited(shared, 90, 4), edited(shared, 150, 4)]
    return [(i, " ".join(t)) for i, t in enumerate(out)]


def test_every_pair_with_an_equal_draw_is_compared(spark):
    rows = form_letters()
    numbers = {w: k for k, w in enumerate(sorted({w for _, t in rows for w in t.split()}))}
    lists = [np.array([numbers[w] for w in t.split()], np.uint64) for _, t in rows]
    similar = [(i, j) for j in range(len(rows)) for i in range(j) if aligned(lists[i], lists[j])]
    assert {(i, i + 1) for i in range(0, len(rows), 2)} <= set(similar)
    want = list(range(len(rows)))
    for _ in rows:
        before = list(want)
        for i, j in similar:
            want[i] = want[j] = min(want[i], want[j])
        if want == before:
            break
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == dict(enumerate(want))


def test_parities_differ_in_no_more_bits_than_unpaired_words():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a = rng.integers(0, 1 << 60, rng.integers(1, 900)).astype(np.uint64)
        b = np.concatenate((a[rng.random(len(a)) < 0.8], rng.integers(0, 1 << 60, 9).astype(np.uint64)))
        bits = sum(int(x).bit_count() for x in (parities(a) ^ parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_edited_copies_are_found(spark):
    rng = random.Random(29)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for k in range(600):
        text = [word() for _ in range(rng.randint(30, 300))]
        share = rng.choice([0.01, 0.04, 0.07])
        copy = [w if rng.random() > share else rng.choice([word(), f"{w} {word()}", ""]) for w in text]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(copy))]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = sum(got[2 * k] == got[2 * k + 1] for k in range(600))
    assert found >= 0.95 * 600 and all(c // 2 == i // 2 for i, c in got.items())


def test_a_phrase_repeated_at_length_links_nothing(spark):
    rng = random.Random(31)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(k, " ".join([*(word() for _ in range(80)), *["is on here"] * rng.randint(20, 30)])) for k in range(300)]
    drawn = sketches(spark.createDataFrame(rows, "doc_id long, text string")).select(F.explode("draws").alias("draw"))
    assert drawn.groupBy("draw").count().where("count > 1").count() < 5
