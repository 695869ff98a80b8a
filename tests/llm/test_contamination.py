"""Shared windows against a brute-force search."""

import hashlib
import random
import re

from reconcile.llm.contamination import WORD, digest, hits


def words(text):
    return re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        own = words(text)
        hit, found = set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(10, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(own), len(hit), len(found), ids, bool(hit))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["É", "Ab", "c3", "the", "x"]) + rng.choice("abcdefghij") * rng.randint(0, 2)
    items = [(i, " ".join(word() for _ in range(rng.randint(10, 40)))) for i in range(12)]
    items += [(20, "Short item"), (21, "one two three four five six seven"), (22, ""), (23, None), (24, "zz"), (25, "a a a a a a a a a a a a")]
    docs = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            w = (rng.choice(items)[1] or "").split()
            start = rng.randint(0, max(0, len(w) - 8))
            at = rng.randint(0, len(text))
            text[at:at] = w[start : start + rng.randint(5, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(90, None), (91, ""), (92, "short ITEM"), (93, "a " * 30), (94, "One two-three four five six seven; eight")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, item_id int, words string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in digest(hits(table, benchmark)).collect()}
    assert got == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, "a b"), (1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert hits(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in hits(docs, benchmark.limit(0)).collect()} == {0}
    assert sorted((str(r.doc_id), r.n_hit) for r in hits(docs, benchmark).collect()) == [("1", 2), ("1", 2), ("None", 0)]
