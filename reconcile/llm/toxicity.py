"""Toxicity scores from maximum-scoring segments of token log-odds.

A sample of labelled documents gives each word a log-odds score with a
Dirichlet prior.  Words too rare to judge fall back on their opening letters.
In a text, every maximal scoring segment is a candidate for a toxic passage.
Segment scores follow an extreme-value law over clean text, whose two
parameters are measured, so that segments of long and short texts compare.
A logistic curve turns the total into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, materialized, texts
from reconcile.llm.near_duplicates import sketches

SAMPLE_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 4
PREFIXES = (7, 6, 5, 4)
PRIOR = 0.5
CAUTION = 2.0
DRIFT = 0.03
COPY_DRAWS = 4
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")
_MEMO_WORDS = 500_000


def tokens(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _features(word: str) -> Iterator[str]:
    """The word, then ever shorter openings of it (marked, so that they differ from words)."""
    yield word
    for size in PREFIXES:
        if len(word) >= size:
            yield word[:size] + "*"


def log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """How much likelier a toxic document holds the token, as a cautious lower bound in nats; 0 if not clearly likelier.

    The prior adds half a document to either count.
    """
    a, b = toxic + PRIOR, clean + PRIOR
    odds = math.log(a / (n_toxic + 2 * PRIOR)) - math.log(b / (n_clean + 2 * PRIOR))
    return max(0.0, odds - CAUTION * math.sqrt(1 / a + 1 / b))


def segments(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[float]:
    """Scores of all maximal scoring segments, in linear time.

    ``hits`` has the positions and scores of scoring words; every word also
    costs ``drift``.  Each segment is kept with its left and right sum and the
    nearest earlier segment that has a lower left sum, so no search passes a
    segment twice.
    """
    found: list[tuple[float, float, int]] = []
    gained = 0.0
    for at, score in hits:
        left, right = gained - drift * at, gained + score - drift * (at + 1)
        gained += score
        if right <= left:
            continue
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= left:
                k = found[k][2]
            if k < 0 or found[k][1] >= right:
                found.append((left, right, k))
                break
            left, _, before = found[k]
            del found[k:]
            k = before
    return [right - left for left, right, _ in found]


@dataclass
class ToxicityModel:
    """Word scores with the constants of the extreme-value law and of the logistic curve."""

    scores: dict[str, float]
    rate: float = 1.0
    density: float = 1e-3
    slope: float = 1.0
    offset: float = 0.0
    memo: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": {}}

    def word(self, word: str) -> float:
        return next((self.scores[f] for f in _features(word) if f in self.scores), 0.0)

    def hits(self, text: str) -> tuple[int, list[tuple[int, float]]]:
        """The number of words, and where words score how much."""
        words = tokens(text)
        memo = self.memo
        if len(memo) > _MEMO_WORDS:
            memo.clear()
        for word in set(words).difference(memo):
            memo[word] = self.word(word)
        return len(words), [(i, s) for i, s in enumerate(map(memo.__getitem__, words)) if s]

    def evidence(self, text: str) -> float:
        """Total of the segments' scores beyond what clean text of this length shows by chance."""
        n, hits = self.hits(text)
        chance = math.log(max(1.0, self.density * n))
        return sum(max(0.0, self.rate * s - chance) for s in segments(hits))

    def probability(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.slope * math.log1p(self.evidence(text)) + self.offset))))


def _without_copies(labelled: DataFrame) -> DataFrame:
    """One of each group of exact or near copies, the one with the smallest id; else words that they share by chance would look telling.

    Short texts have fewer draws than ``COPY_DRAWS`` and repeat theirs.  Texts
    without words are left out.
    """
    one_each = labelled.groupBy("doc_id").agg(F.min(F.struct("text", "toxic")).alias("row")).select("doc_id", "row.*")
    draw = lambda k: F.col("draws")[F.lit(k) % F.size("draws")].alias(f"draw_{k}")
    kept = sketches(one_each, draws=COPY_DRAWS, drawn=1, listed=1).where("draws is not null").select("doc_id", *map(draw, range(COPY_DRAWS)))
    for k in range(COPY_DRAWS):
        kept = kept.groupBy(f"draw_{k}").agg(F.min_by(F.struct(*kept.columns), "doc_id").alias("row")).select("row.*")
    return one_each.join(kept.select("doc_id"), "doc_id", "left_semi")


def _token_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each token occurs."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            seen[toxic].update({f for word in set(tokens(text)) for f in _features(word)})
        both = sorted(seen[0].keys() | seen[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(both, pa.string()), pa.array([seen[1][t] for t in both], pa.int64()), pa.array([seen[0][t] for t in both], pa.int64())],
            names=["token", "toxic", "clean"],
        )

    return (
        map_batches(sample, count, "token string, toxic long, clean long")
        .groupBy("token")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
    )


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the best logistic curve, lightly held towards zero."""
    w = np.zeros(2)
    rows = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -60, 60)))
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), rows.T @ (p - y) + 1e-2 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``sample_documents`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1; rows without either are left out).
    Labels of one kind teach nothing: every text then scores 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample_documents)
    )
    labelled = materialized(texts(docs).join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    sample = materialized(_without_copies(labelled).select("text", "toxic"), "labelled-originals")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, offset=-60.0)
    counts = _token_counts(sample).collect()
    model = ToxicityModel({r["token"]: log_odds(r["toxic"], r["clean"], n_toxic, n_clean) for r in counts})

    def chance(batch: pa.RecordBatch) -> pa.RecordBatch:
        measured = [model.hits(text) for text in batch.column("text").to_pylist()]
        found = [segments(hits) for _, hits in measured]
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in measured], pa.int64()), pa.array(map(len, found), pa.int64()), pa.array(map(sum, found), pa.float64())],
            names=["words", "segments", "total"],
        )

    # Over clean text, the number of segments beyond a score s is density * n * exp(-rate * s).
    clean = map_batches(sample.where("toxic = 0"), chance, "words long, segments long, total double").agg(F.sum("words"), F.sum("segments"), F.sum("total")).first()
    model.rate = min(2.0, max(1, clean[1]) / max(clean[2], 1e-3))
    model.density = (clean[1] + 1) / max(1, clean[0])

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        evidence = [model.evidence(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(evidence, pa.float64())], names=["toxic", "evidence"])

    rows = np.array(map_batches(sample, weigh, "toxic int, evidence double").collect(), dtype=float)
    model.slope, model.offset = _logistic(np.log1p(rows[:, 1]), rows[:, 0])
    return model


def probability(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that each text is toxic; a null text scores as an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def apply(batch: pd.Series) -> pd.Series:
        return batch.map(shared.value.probability)

    return apply(F.coalesce(text, F.lit("")))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every document."""
    scored = docs.select("doc_id", probability(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
