"""Counts against plain Python, and verdicts on made-up junk."""

import random
import re
from collections import Counter

import numpy as np

from reconcile.llm.quality import COMMON_WORDS, jensen_shannon, judge, references


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    return *counts, len(words) < 10 or 100 * len(covered) > 20 * len(words)


def test_counts_equal_python(spark):
    rng = random.Random(13)
    pieces = ["a", "bé", "漢字", "🙂", "#*", "word", " ", "  ", "\n", "\n\n", "\t", "\x85", "\xa0", "\r", "|", "same line here now yes\n"]
    rows = [(i, "".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))), rng.choice(["en", None])) for i in range(400)]
    rows += [(900, None, "en"), (901, "", None), (902, "\n", "en"), (None, "x y", "en")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, n_words int").repartition(3)
    got = {r.doc_id: tuple(r)[1:7] for r in judge(docs).collect()}
    assert got == {i: brute_force(t) for i, t, _ in rows}
    assert judge(docs.limit(0)).count() == 0


def test_distance():
    p = np.array([[0.5, 0.5, 0.0], [0.0, 0.0, 1.0]])
    assert np.allclose(jensen_shannon(p, np.array([0.5, 0.5, 0.0])), [0, 1])


def test_junk_strays_and_prose_stays(spark):
    rng = random.Random(14)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("etaoinshr") for _ in range(6))
    prose = [" ".join(word() for _ in range(300)) for _ in range(60)]
    junk = [" ".join(word() + "$$%" for _ in range(300)), " ".join("".join(rng.choice("etaoinshr") for _ in range(6)) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge(docs).where("not kept").collect()} == {60, 61}


def test_references_hold_the_common_words_of_each_language(spark):
    rng = random.Random(15)
    rows = [(i, " ".join(f"w{min(rng.randrange(400), rng.randrange(400))}" for _ in range(200)), rng.choice(["en", "de"])) for i in range(300)]
    rows.append((900, "too few words", "fr"))
    found = references(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5))
    assert set(found) == {"en", "de"}
    for language, (characters, common, shares) in found.items():
        words = Counter(w for _, t, own in rows if own == language for w in t.split())
        top = [n / words.total() for _, n in words.most_common(COMMON_WORDS)]
        assert len(common) == COMMON_WORDS and np.allclose(sorted(shares[:-1], reverse=True), top)
        assert np.isclose(shares.sum(), 1) and np.isclose(characters.sum(), 1)
