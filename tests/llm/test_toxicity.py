"""Segment search against brute force, and accuracy on documents the model did not learn from."""

import random
import time

import pytest

from pyspark.sql import functions as F

from reconcile.llm import queries
from reconcile.llm.toxicity import fit, score, segments
from tests.conftest import data_dir


def brute_force(values):
    """Maximal segments by definition: take the best, then search what lies left and right of it."""
    best = max(((sum(values[i:j]), i - j, i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 1e-12:
        return []
    _, _, i, j = best
    return brute_force(values[:i]) + [best[0]] + brute_force(values[j:])


def test_segments_equal_definition():
    rng = random.Random(2)
    for _ in range(200):
        hits = {i: rng.uniform(0.3, 4) for i in range(30) if rng.random() < 0.3}
        values = [hits.get(i, 0.0) - 0.5 for i in range(30)]
        assert segments(sorted(hits.items()), 0.5) == pytest.approx(brute_force(values))


def test_many_segments_take_linear_time():
    falling = [(3 * i, 1.0) for i in range(300_000)]
    started = time.perf_counter()
    assert len(segments(falling, 0.5)) == 300_000
    assert time.perf_counter() - started < 5


def test_short_long_and_repeated_labelled_texts(spark):
    # Made-up texts; the second word stands for an insult.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    rows = [(i, " ".join([*(word() for _ in range(i % 9)), *["nastyword"] * (i % 2)])) for i in range(90)]
    rows += [(500, "nastyword " * 200_000), (501, " ".join(word() for _ in range(200_000))), (500, "x"), (502, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 500, F.col("doc_id") % 2).otherwise(F.lit(501) - F.col("doc_id")).alias("toxic"))
    model = fit(docs, labels)
    assert model == fit(docs.orderBy(F.desc("doc_id")), labels)
    got = {(r.doc_id, r.predicted) for r in score(docs, model).where("doc_id in (7, 8, 500, 501)").collect()}
    assert {(7, 1), (8, 0), (500, 1), (501, 0)} <= got


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    scored = queries.toxicity_scores(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right >= 0.97 * len(rows)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_rows(spark):
    # Made-up texts; the second word stands for an insult.
    rng = random.Random(1)
    plain = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(30))
    docs = spark.createDataFrame([(i, plain() + (" nastyword" * 3 if i % 2 else ""), "x") for i in range(60)] + [(None, None, "y"), (77, "", "z")], "doc_id long, text string, toxic string")
    labels = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    got = {r.doc_id: r for r in score(docs, fit(docs, labels)).collect()}
    assert got[1].predicted == 1 and got[2].predicted == 0 and got[77].predicted == 0 and got[None].predicted == 0
    nothing = fit(docs, labels.limit(0))
    assert score(docs.limit(0), nothing).count() == 0
    assert 0 <= score(docs, nothing).first().score <= 1
