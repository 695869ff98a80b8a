"""Quality rules: repetition counts and how far a text strays from its language.

Every language gets two reference histograms over all its documents: the
shares of character classes, and the shares of its most common words.  A
document is compared with them by Jensen-Shannon distance (0: equal, 1:
nothing in common).  Short texts stray by chance, so each limit grows as texts
get shorter, and very short ones are not judged this way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, materialized
from reconcile.llm.rolling import Block, blocks, mix, shingles

COMMON_WORDS = 40
REPEAT_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Texts with fewer words, and languages with fewer, are not compared.
COMPARED_WORDS, REFERENCE_WORDS = 40, 2_000
#: Largest distance of long texts, and what a text of n words may exceed it by, times the root of n.
CHARACTER_LIMIT, CHARACTER_ALLOWANCE = 0.22, 0.5
WORD_LIMIT, WORD_ALLOWANCE = 0.25, 2.0

_SYMBOLS = b"#*$%&|<>"
_CLASSES = np.full(256, 6, dtype=np.int64)  # other punctuation and control bytes
for _class, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 11, 12, 13, 32), (10,), _SYMBOLS)):
    _CLASSES[list(_members)] = _class
_CLASSES[128:192] = -1  # continuation bytes belong to the character before
_CLASSES[192:] = 7
CHARACTER_CLASSES = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values of texts: how often each occurs in its text, and whether it is the first such."""
    keys = mix(values + mix(owner.astype(np.uint64)))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(keys), dtype=bool)
    leads[first] = True
    return counts[inverse], leads


def measure(block: Block) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text, its character classes, and the text and hash of every word."""
    n = len(block.offsets) - 1
    starts, ends, first = block.words()
    owner = np.repeat(np.arange(n), np.diff(first))
    words = block.hashes(starts, ends)
    characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    text_of = np.repeat(np.arange(n), np.diff(block.offsets))
    classes = _CLASSES[block.data]
    seen = classes >= 0
    histogram = np.bincount(text_of[seen] * CHARACTER_CLASSES + classes[seen], minlength=n * CHARACTER_CLASSES).reshape(n, CHARACTER_CLASSES)

    breaks = np.flatnonzero(block.data == 10)
    line_starts = np.unique(np.concatenate((block.offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts[1:], len(block.data)) if len(line_starts) else line_starts
    line_ends = line_ends - (block.data[line_ends - 1] == 10) if len(line_starts) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(block.offsets, line_starts, side="right") - 1
    _, leads = _repeats(line_owner, block.hashes(line_starts, line_ends))

    windows = shingles(words, REPEAT_WORDS)
    within = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    often, _ = _repeats(owner[within], windows[within])
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    again = within[often > 1]
    np.add.at(steps, again, 1)
    np.add.at(steps, again + REPEAT_WORDS, -1)
    repeated = np.cumsum(steps[:-1]) > 0
    counts = {
        "n_words": np.diff(first),
        "word_chars": np.bincount(owner, weights=characters[ends] - characters[starts], minlength=n),
        "n_symbols": histogram[:, 5],
        "n_dup_lines": np.bincount(line_owner[~leads], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
    }
    return counts, histogram, owner, words


def _with_language(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))


def references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: shares of character classes, hashes of its common words, and their shares with the rest last."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages, codes = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
        characters = np.zeros((len(languages), CHARACTER_CLASSES), dtype=np.int64)
        keys, owners = [], []
        for block in blocks(batch.column("text")):
            _, histogram, owner, words = measure(block)
            own = codes[block.first : block.first + len(histogram)]
            np.add.at(characters, own, histogram)
            keys.append(words)
            owners.append(own[owner])
        out: list[list] = [[], [], []]
        for k, language in enumerate(languages):
            values, counts = np.unique(np.concatenate([w[o == k] for w, o in zip(keys, owners, strict=True)]), return_counts=True)
            out[0] += [language] * (len(values) + CHARACTER_CLASSES)
            out[1] += [*range(CHARACTER_CLASSES), *values.view(np.int64).tolist()]
            out[2] += [*characters[k].tolist(), *counts.tolist()]
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())], names=["lang", "key", "n"])

    totals = map_batches(_with_language(docs), count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    totals = materialized(totals, "language-totals")
    is_class = F.col("key").between(0, CHARACTER_CLASSES - 1)
    words = totals.where(~is_class)
    # Each task keeps only its own first words of a language before they meet in one place.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    first = words.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).collect()
    classes = {(r["lang"], r["key"]): r["n"] for r in totals.where(is_class).collect()}
    found = {}
    for language, total in words.groupBy("lang").agg(F.sum("n")).collect():
        if total < REFERENCE_WORDS:
            continue
        common = sorted((r["key"], r["n"]) for r in first if r["lang"] == language)
        shares = np.array([n for _, n in common], dtype=float) / total
        characters = np.array([classes.get((language, c), 0) for c in range(CHARACTER_CLASSES)], dtype=float)
        found[language] = (characters / characters.sum(), np.array([k for k, _ in common], dtype=np.int64), np.append(shares, 1 - shares.sum()))
    return found


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The distance between each row of ``p`` and ``q``: the root of the divergence in bits."""
    middle = (p + q) / 2

    def against(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=-1)

    return np.sqrt(np.maximum(0, (against(p) + against(np.broadcast_to(q, p.shape))) / 2))


def judge(docs: DataFrame) -> DataFrame:
    """The counts, distances and verdict of each row of ``docs`` (doc_id, text, lang).

    Returns doc_id, the ``COUNTS``, base_failed (too short or too repetitive),
    kept, and the distances character_distance and word_distance, null where
    a text or its language is too short to compare.  Null texts are empty and
    fail; a null language is one of its own.
    """
    known = docs.sparkSession.sparkContext.broadcast(references(docs))

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        columns: dict[str, list[np.ndarray]] = {c: [] for c in (*COUNTS, "characters", "common")}
        for block in blocks(batch.column("text")):
            counts, histogram, owner, words = measure(block)
            for c in COUNTS:
                columns[c].append(counts[c].astype(np.int64))
            own = languages[block.first : block.first + len(histogram)]
            distances = np.full((2, len(own)), np.nan)
            for language, (characters, common, shares) in known.value.items():
                rows = np.flatnonzero((own == language) & (counts["n_words"] >= COMPARED_WORDS))
                if not len(rows):
                    continue
                distances[0, rows] = jensen_shannon(histogram[rows] / histogram[rows].sum(axis=1, keepdims=True), characters)
                at = np.minimum(np.searchsorted(common, words.view(np.int64)), len(common) - 1)
                slot = np.where(common[at] == words.view(np.int64), at, len(common))
                table = np.bincount(owner * len(shares) + slot, minlength=len(own) * len(shares)).reshape(len(own), -1)[rows]
                distances[1, rows] = jensen_shannon(table / table.sum(axis=1, keepdims=True), shares)
            columns["characters"].append(distances[0])
            columns["common"].append(distances[1])
        joined = {c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in columns.items()}
        failed = (joined["n_words"] < LEAST_WORDS) | (100 * joined["n_repeat_words"] > MOST_REPEATED_PERCENT * joined["n_words"])
        root = np.sqrt(np.maximum(joined["n_words"], 1))
        strays = (joined["characters"] > CHARACTER_LIMIT + CHARACTER_ALLOWANCE / root) | (joined["common"] > WORD_LIMIT + WORD_ALLOWANCE / root)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(joined[c]) for c in COUNTS), pa.array(failed), pa.array(~failed & ~strays)]
            + [pa.array(joined[c].astype(float), pa.float64(), from_pandas=True) for c in ("characters", "common")],
            names=["doc_id", *COUNTS, "base_failed", "kept", "character_distance", "word_distance"],
        )

    counts = ", ".join(f"{c} long" for c in COUNTS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        _with_language(docs), rate, f"doc_id {id_type}, {counts}, base_failed boolean, kept boolean, character_distance double, word_distance double"
    )
