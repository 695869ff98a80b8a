"""Spelling variants: words that one inserted, deleted or replaced character turns into each other.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer length minus one.  Blocks of words are compared at
once as padded matrices of code points.

A single edit leaves most of a word as it is, so only words that agree on all
but one of a few segments are compared.  Words of a segment group that is too
large for one task are dealt into blocks, and every two blocks are compared
in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, materialized

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
RATIO = 2
SEGMENTS = 3
BLOCK_WORDS = 2_000
_TILE_PAIRS = 1 << 19
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts, for the words that are long and frequent enough; A-Z are lower-cased."""
    words = docs.select(F.explode(F.regexp_extract_all(F.translate(text_col, _UPPER, _UPPER.lower()), F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _cut(size: Column, k: int) -> Column:
    """Where segment ``k`` of a word of this length starts."""
    return F.floor(size * k / SEGMENTS).cast("int")


def _segment_groups(words: DataFrame, least_length: int) -> DataFrame:
    """Each word once for every way to leave out one segment, as a word of its length and as one with a letter more.

    ``size`` is the length of the group's shorter words, ``segment`` the one
    left out, ``rest`` what comes before and after it.
    """
    own = F.length("word")
    ways = []
    for more in (0, 1):
        size = own - more
        for k in range(SEGMENTS):
            rest = F.concat(F.substring("word", F.lit(1), _cut(size, k)), F.substring("word", _cut(size, k + 1) + more + 1, own))
            ways.append(F.struct(size.alias("size"), F.lit(k).alias("segment"), rest.alias("rest")))
    return words.select("word", "n", F.explode(F.array(*ways)).alias("g")).where(F.col("g.size") >= least_length).select("g.*", "word", "n")


def _dealt(members: DataFrame, block_words: int) -> DataFrame:
    """Groups of two words and more as rows with their words; large ones as one row for every two blocks."""
    group = ["size", "segment", "rest"]
    sizes = members.groupBy(group).agg(F.count("*").alias("words")).where("words > 1")
    blocks = F.ceil(F.col("words") / block_words).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sizes.withColumn("blocks", blocks), group)
        .withColumn("block", own)
        .select("*", other.alias("other"))
        .groupBy(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.sort_array(F.collect_list(F.struct(F.length("word").alias("length"), "word", "n", "block"))).alias("members"))
        .select("size", "segment", "low", "high", "members")
    )


def _matrix(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, padded at the end and at the start."""
    points = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    lengths = (points > 0).sum(axis=1)
    back = np.arange(width) - (width - lengths)[:, None]
    return points, np.where(back >= 0, np.take_along_axis(points, np.maximum(back, 0), axis=1), 0)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many leading columns each two rows agree."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def single_edits(words: list[str], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of different words, whether one edit parts them, and the length of their common suffix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    start, end = _matrix(words, max(1, int(lengths.max(initial=1))))
    suffix = _common(end[a][:, ::-1], end[b][:, ::-1])
    suffix = np.minimum(suffix, np.minimum(lengths[a], lengths[b]))
    prefix = np.minimum(_common(start[a], start[b]), np.minimum(lengths[a], lengths[b]))
    longer = np.maximum(lengths[a], lengths[b])
    return (prefix + suffix >= longer - 1) & (longer - np.minimum(lengths[a], lengths[b]) <= 1), suffix


def _pairs(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (earlier, later) places within consecutive groups of the given sizes, in tiles."""
    ends = np.cumsum(counts)
    after = np.repeat(ends, counts) - np.arange(ends[-1] if len(ends) else 0) - 1
    upto = np.cumsum(after)
    first = 0
    while first < len(after):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] - after[first] + _TILE_PAIRS, side="right")))
        own = after[first:last]
        earlier = np.repeat(np.arange(first, last), own)
        step = np.arange(len(earlier)) - np.repeat(np.cumsum(own) - own, own)
        yield earlier, earlier + 1 + step
        first = last


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Both directions of every pair of ``words`` (word, n) that one edit parts: word, near and near_n."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = batch.column("members")
        counts = np.diff(groups.offsets.to_numpy())
        members = groups.flatten()
        text = members.field("word").to_pylist()
        n, length, block = (members.field(c).to_numpy() for c in ("n", "length", "block"))
        size, segment, low, high = (np.repeat(batch.column(c).to_numpy(), counts) for c in ("size", "segment", "low", "high"))
        found = [np.zeros((2, 0), dtype=np.int64)]
        for a, b in _pairs(counts):
            # Two longer words meet in the group of their own length, two words of one block in its own row.
            due = (length[a] == size[a]) & ((low[a] == high[a]) | (block[a] != block[b]))
            a, b = a[due], b[due]
            used, places = np.unique(np.concatenate((a, b)), return_inverse=True)
            near, suffix = single_edits([text[k] for k in used], places[: len(a)], places[len(a) :])
            # A pair that agrees on the rest of several segments counts in the first of them.
            near &= (segment[a] == 0) | (suffix < size[a] - size[a] * segment[a] // SEGMENTS)
            found.append(np.stack((a[near], b[near])))
        a, b = np.concatenate(found, axis=1)
        one, two = np.concatenate((a, b)), np.concatenate((b, a))
        column = members.field("word")
        return pa.RecordBatch.from_arrays([column.take(pa.array(one)), column.take(pa.array(two)), pa.array(n[two])], names=["word", "near", "near_n"])

    groups = _dealt(_segment_groups(words, least_length), block_words)
    return map_batches(groups, compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where each chain of forms ends.

    Each round doubles the steps taken.  Counts grow along a chain at least by
    the ratio, so chains and rounds are few.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialized(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = step.select("word", "root")
        if not step.where("moved").limit(1).count():
            return reached


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: float = RATIO) -> DataFrame:
    """The likely right form of every frequent word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters with at least ``least_length`` letters and
    ``least_count`` occurrences (n) in all texts.  The form of a word is the
    most frequent of its near words, the first in code-point order among equal
    ones, if that is at least ``ratio`` times as frequent as the word; else it
    is null.  root follows the forms to the last one and is the word itself if
    it has no form.  n_near counts its near words.

    Null texts have no words; ids and other columns are not read.  Rows that
    repeat count each time.
    """
    words = materialized(word_counts(docs, "text", least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, least_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.col("n") * ratio <= -F.col("best.less")
    judged = materialized(
        words.join(near, "word", "left").select(
            "word",
            F.when(formed, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(formed, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
