"""Near words, forms and roots against all pairs of small made-up vocabularies."""

import random
import re
from collections import Counter

import pytest

from reconcile.llm.spelling_variants import near_words, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(17)
    words = ["".join(rng.choice("abAé") for _ in range(rng.randint(3, 9))) for _ in range(500)] + ["×aaaa÷", "zzzzz", "quite", "quitte"]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=200)) for _ in range(40)] + [None, "", "zzzzz,ZZZZZ-zzzzz"] * 2
    docs = spark.createDataFrame([(k % 9 or None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string").repartition(5)
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(texts)
    assert any(r[1] and r[1] != r[2] for r in rows)
    assert spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_words", [3, 10_000])
def test_blocks_find_each_pair_once(spark, block_words):
    rng = random.Random(18)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(5, 8))) for _ in range(400)})
    table = spark.createDataFrame([(w, k + 3) for k, w in enumerate(words)], "word string, n long")
    got = Counter((r.word, r.near) for r in near_words(table, block_words=block_words).collect())
    assert got == Counter((a, b) for a in words for b in words if one_edit(a, b))
