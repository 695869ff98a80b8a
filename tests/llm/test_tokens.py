"""Token counts and packed ids against the tokenizer library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reconcile.llm.packing import CAPACITY, _token_ids, non_negative_least_squares, pack, pieces, plan
from reconcile.llm.token_count import count_tokens

ALPHABET = ["a", "B", "th", "ing", "é", "é", "Σ", "İ", "क़", "h", "\u0331", "×", "ß", "12", "3", "'s", "'LL", "n't", ".", ".,", "--", "🙂", "漢字", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "\x85", "\xa0", " ", "\x1d", "\u2003", "\u2028", "\u3000", "<|endoftext|>", "<|endof", "\x00"]


def made_up_texts(n=700):
    rng = random.Random(6)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 25))) for _ in range(n)]
    return [*texts, "", None, " ", "  ", "x" * 3000, "word " * 9000, "the cat " * 50]


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_library(spark):
    texts = made_up_texts()
    tokenizer = library("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == len(tokenizer.encode(t or "", add_special_tokens=False).ids), repr(t)


def test_packing_round_trip(spark):
    texts = made_up_texts()
    tokenizer = library("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a", 1), (None, "a", 1)], "doc_id long, text string, length int").repartition(3)
    rows = pack(pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))).collect()
    by_document, sequences = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert len(by_document.pop(None)) == 2
    assert len(by_document) == len(texts)
    for i, parts in by_document.items():
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        parts.sort(key=lambda r: r.piece)
        assert [r.length for r in parts] == [len(ids[k : k + CAPACITY]) for k in range(0, len(ids), CAPACITY)], repr(texts[i])
        for r in parts:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()), repr(texts[i])
    for parts in sequences.values():
        reach = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == reach
            reach += r.length
        assert reach <= CAPACITY


def test_texts_are_tokenized_in_small_parts():
    sizes = []

    def encode(part):
        sizes.append(sum(len(t) for t in part.to_pylist()))
        return np.zeros(0, "<u4"), np.zeros(len(part) + 1, dtype=np.int64)

    assert len(list(_token_ids(pa.array(["word " * 20_000] * 100), encode))) == 100
    assert sum(sizes) == 10_000_000 and max(sizes) <= 1 << 21


def test_plan_is_tight():
    rng = np.random.default_rng(3)
    lengths = np.minimum(4096, rng.lognormal(6.4, 1.1, 60_000).astype(int) + 1)
    values, counts = np.unique(lengths, return_counts=True)
    made = plan(dict(zip(values.tolist(), counts.tolist(), strict=True)))
    assert made.sequences <= 1.005 * (lengths.sum() / 4096) + 2
    assert plan({}).sequences == 0
    assert plan({4096: 3, 1: 2}).sequences == 4


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(4)
    for _ in range(20):
        a, b = rng.random((8, 20)), rng.normal(size=8)
        x = non_negative_least_squares(a, b)
        slope = a.T @ (b - a @ x)
        assert (x >= 0).all() and (slope <= 1e-6).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-6


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_counts_of_documents(spark, folder, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").limit(80)
    tokenizer = library(name)
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()} == want
