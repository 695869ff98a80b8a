"""Near-duplicate documents by Order MinHash and banded alignment.

Order MinHash draws, for each of several hash functions, the few smallest of
a text's word shingles and keeps them in text order.  Two texts agree on such
a draw about as often as they align, so moved passages count less than with
plain MinHash.  A shingle that recurs is told apart by its occurrence number.
Texts that agree on a draw are aligned before they are linked, and linked
texts form classes.  The alignment pairs single words: a changed word costs
one word, not all the shingles it is in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, materialized, texts
from reconcile.llm.rolling import Block, blocks, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
DRAWS = 24
DRAWN = 3
LISTED = 5
OCCURRENCES = 2
LEADER_ROUNDS = 3
PARITY_WORDS = 8
#: What the second text of a pair calls its columns.
OTHER = {"doc_id": "leader", "class_id": "leader_class", "size": "other_size", "parity": "other_parity"}


def _text_words(block: Block) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    starts, ends, first = block.words()
    words = block.hashes(starts, ends)
    for i in range(len(first) - 1):
        yield words[first[i] : first[i + 1]]


def _occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurred before in the text."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    place = np.arange(len(values))
    occurrence = np.empty(len(values), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return occurrence


def _told_apart(values: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    """Shingle values mixed with their occurrence numbers, so that a first occurrence looks alike in all texts."""
    return mix(values + occurrences * np.uint64(0x9E3779B97F4A7C15))


def order_minhash(values: np.ndarray, draws: int = DRAWS, drawn: int = DRAWN, similarity: float = SIMILARITY, listed: int = LISTED) -> np.ndarray:
    """One number per draw, equal for texts that drew the same shingles in the same order.

    Texts with similar shingles of which they have at most ``listed`` in common
    always share a number: each lists every choice of so few that is large enough.
    A phrase repeated over and over would fill the draws of all texts that
    have it, so only the first ``OCCURRENCES`` of each shingle are drawn from.
    """
    occurrences = _occurrences(values)
    if len(values) > listed:
        early = occurrences < OCCURRENCES
        values, occurrences = values[early], occurrences[early]
    least = max(1, math.ceil(similarity * len(values) - 1e-9))
    few = [
        shingles(_told_apart(values[list(kept)], _occurrences(values[list(kept)])), size)[0]
        for size in range(least, min(listed, len(values)) + 1)
        for kept in combinations(range(len(values)), size)
    ]
    if len(values) <= max(listed, drawn):
        return mix(np.unique(np.array(few, dtype=np.uint64)))
    values = _told_apart(values, occurrences)
    out = np.empty(draws, dtype=np.uint64)
    for k in range(draws):
        keyed = (values ^ np.uint64((k + 1) * 0x5851F42D4C957F2D % (1 << 64))) * np.uint64(0xDA942042E4DD58B5)
        keyed ^= keyed >> np.uint64(32)
        keyed *= np.uint64(0xBF58476D1CE4E5B9)
        chosen = np.sort(np.argpartition(keyed, drawn - 1)[:drawn])
        out[k] = shingles(values[chosen], drawn)[0] + np.uint64(k)
    return mix(np.unique(np.concatenate((out, np.array(few, dtype=np.uint64))))) if few else mix(out)


def banded_matches(a: np.ndarray, b: np.ndarray, low: int, high: int) -> int:
    """The most elements of ``a`` and ``b`` that pair up in order, with ``low <= i - j <= high`` for a[i] and b[j].

    Bits of an integer hold a column of the alignment table, so each element
    of ``b`` costs a few operations on the band.
    """
    where: dict[int, list[int]] = {}
    for i, x in enumerate(a.tolist()):
        where.setdefault(x, []).append(i)
    often = {x: sum(1 << p for p in at) for x, at in where.items() if len(at) > 64}
    base = width = column = settled = 0
    for j, x in enumerate(b.tolist()):
        at = where.get(x)
        first, last = max(0, j + low), min(len(a) - 1, j + high)
        if at is None or first > last:
            continue
        if first - base > 2048:
            gone = min(first - base, width)
            settled += gone - (column & ((1 << gone) - 1)).bit_count()
            column >>= gone
            width -= gone
            base = first
        if last + 1 - base > width:
            column |= ((1 << (last + 1 - base - width)) - 1) << width
            width = last + 1 - base
        if x in often:
            met = (often[x] >> first & ((1 << (last + 1 - first)) - 1)) << (first - base)
        else:
            met = sum(1 << (p - base) for p in at if first <= p <= last)
        both = column & met
        column = ((column + both) | (column - both)) & ((1 << width) - 1)
    return settled + width - column.bit_count()


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the words that pair up in order are at least ``similarity`` of all words of both texts."""
    needed = math.ceil(similarity * (len(a) + len(b)) / (1 + similarity) - 1e-9)
    if min(len(a), len(b)) < max(needed, 1):
        return False
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    a, b, short = a[head:], b[head:], short - head
    differs = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = int(differs[0]) if len(differs) else short
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    missing = needed - head - tail
    if missing <= 0:
        return True
    if min(len(a), len(b)) < missing or int(np.isin(a, b).sum()) < missing:
        return False
    return banded_matches(a, b, missing - len(b), len(a) - missing) >= missing


def parities(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of words falls on each of 64 * ``PARITY_WORDS`` bits.

    Two texts differ in at most as many bits as they have unpaired words.
    """
    bits = 64 * PARITY_WORDS
    odd = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_align(similarity: float) -> Column:
    """False only for pairs that ``aligned`` would refuse, by their numbers of words and parities."""
    a, b = F.col("size"), F.col("other_size")
    differing = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(PARITY_WORDS)), F.lit(0))
    return (F.least(a, b) >= similarity * F.greatest(a, b) - 1e-6) & ((1 + similarity) * differing <= (1 - similarity) * (a + b) + 1e-6)


def sketches(
    docs: DataFrame, size: int = SHINGLE_WORDS, draws: int = DRAWS, drawn: int = DRAWN, similarity: float = SIMILARITY, listed: int = LISTED
) -> DataFrame:
    """Per document: two hashes of its words in order, its draws of shingles, number of words and parities; null without words.

    A text of fewer than ``size`` words is one shingle.
    """

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys: list[np.ndarray | None] = []
        content: list[list[int] | None] = []
        sizes: list[int | None] = []
        parity: list[np.ndarray | None] = []
        known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for block in blocks(batch.column("text")):
            for values in _text_words(block):
                if not len(values):
                    for column in (keys, content, sizes, parity):
                        column.append(None)
                    continue
                place = mix(np.arange(len(values), dtype=np.uint64))
                same = tuple(int((mix(values + np.uint64(s)) * (place | np.uint64(1))).sum().view(np.int64)) for s in (1, 2))
                if same not in known:
                    known[same] = order_minhash(shingles(values, min(size, len(values))), draws, drawn, similarity, listed).view(np.int64), parities(values)
                keys.append(known[same][0])
                parity.append(known[same][1])
                sizes.append(len(values))
                content.append(list(same))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.list_(pa.int64())) for c in (content, keys, parity)), pa.array(sizes, pa.int64())],
            names=["doc_id", "content", "draws", "parity", "size"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, scan, f"doc_id {id_type}, content array<long>, draws array<long>, parity array<long>, size long")


def _verified(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The pairs (doc_id, leader) whose texts align well enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader_text, leader = None, np.zeros(0, np.uint64)
        for batch in batches:
            good = []
            texts_b = batch.column("leader_text")
            values = (v for block in blocks(batch.column("text")) for v in _text_words(block))
            for i, own in enumerate(values):
                other = texts_b[i].as_py()
                if other != leader_text:
                    leader_text = other
                    leader = next(_text_words(next(blocks(pa.array([other])))))
                good.append(aligned(own, leader, similarity))
            yield batch.select(["doc_id", "leader"]).filter(pa.array(good, pa.bool_()))

    other = words.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text"))
    both = pairs.join(words, "doc_id").join(other, "leader").select("doc_id", "leader", "text", "leader_text")
    id_type = words.schema["doc_id"].dataType.simpleString()
    return both.mapInArrow(check, f"doc_id {id_type}, leader {id_type}")


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (doc_id, class_id) from links (doc_id, leader).

    Each round hands every id the smallest class among its neighbours and then
    follows that class to its own, so long chains shorten by half.
    """
    edges = materialized(links.unionByName(links.select(F.col("leader").alias("doc_id"), F.col("doc_id").alias("leader"))).distinct(), "links")
    classes = materialized(edges.groupBy("doc_id").agg(F.least(F.min("leader"), F.col("doc_id")).alias("class_id")), "classes")
    while True:
        known = classes.select(F.col("doc_id").alias("leader"), F.col("class_id").alias("near"))
        nearest = edges.join(known, "leader").groupBy("doc_id").agg(F.min("near").alias("near"))
        lowered = classes.join(nearest, "doc_id").select("doc_id", "class_id", F.least("class_id", "near").alias("next"))
        jump = classes.select(F.col("doc_id").alias("next"), F.col("class_id").alias("further"))
        step = materialized(
            lowered.join(jump, "next").select("doc_id", F.least("next", "further").alias("class_id"), (F.least("next", "further") != F.col("class_id")).alias("moved")),
            "classes",
        )
        classes = step.select("doc_id", "class_id")
        if not step.where("moved").limit(1).count():
            return classes


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The class of near copies of each document: doc_id, class_id (the smallest id in it), class_size.

    Documents with the same words in the same order are always in one class.
    Others are linked if they have an equal draw and their words align to at
    least ``similarity`` (paired words over all words of both).  Each group of texts with an
    equal draw is first compared with one leader after another, which joins
    most of its near copies at little cost.  Then all texts of a group that
    are still in different classes are compared with each other, so every
    similar pair with an equal draw ends in one class.  Pairs whose sizes or
    parities rule out the similarity need no alignment.

    A document without words, null texts included, is a class of its own, and
    so is a row without an id (class_id null, class_size 1).  Rows that repeat
    an id count as one document and are returned once.
    """
    docs = texts(docs)
    sketched = materialized(sketches(docs, shingle_words, similarity=similarity), "sketches")
    copies = materialized(
        sketched.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("class_id"), *(F.first(c).alias(c) for c in ("draws", "parity", "size"))),
        "copies",
    )
    draws = copies.select(F.col("class_id").alias("doc_id"), "parity", "size", F.explode("draws").alias("draw"))
    groups = draws.groupBy("draw").agg(F.count("*").alias("n")).where("n > 1").select("draw")
    members = materialized(draws.join(groups, "draw"), "members")
    words = materialized(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "member-texts")
    links = None
    classes = members.select("doc_id", F.col("doc_id").alias("class_id")).distinct()
    for turn in range(LEADER_ROUNDS + 1):
        placed = members.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
        leader = F.struct(*(F.col(c).alias(name) for c, name in OTHER.items()))
        leaders = placed.groupBy("draw").agg(F.min_by(leader, F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id")).alias("l")).select("draw", "l.*")
        if turn < LEADER_ROUNDS:
            pairs = placed.join(leaders, (placed["draw"] == leaders["draw"]) & (F.col("class_id") != F.col("leader_class")) & _may_align(similarity))
        else:
            # Of two texts in different classes, one at least is outside the leader's class.
            main = leaders.select("draw", F.col("leader_class").alias("main"))
            strays = placed.join(main, "draw").where("class_id != main")
            others = placed.select(F.col("draw").alias("other_draw"), leader.alias("l")).select("other_draw", "l.*")
            once = (F.col("leader_class") == F.col("main")) | (F.col("doc_id") < F.col("leader"))
            pairs = strays.join(others, (F.col("draw") == F.col("other_draw")) & (F.col("class_id") != F.col("leader_class")) & once & _may_align(similarity))
        found = materialized(_verified(pairs.select("doc_id", "leader").distinct(), words, similarity), "verified")
        if found.limit(1).count():
            links = found if links is None else links.unionByName(found)
            classes = connected(links)
    near = classes.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("joined"))
    joined = (
        sketched.where("doc_id is not null")
        .join(copies.select("content", "class_id"), "content", "left")
        .join(near, "class_id", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("joined", "class_id", "doc_id")).alias("class_id"))
    )
    sizes = joined.groupBy("class_id").agg(F.count("*").alias("class_size"))
    nameless = sketched.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return joined.join(sizes, "class_id").select("doc_id", "class_id", "class_size").unionByName(nameless)
