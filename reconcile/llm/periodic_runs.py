"""Periodic runs in texts: stretches of words that repeat themselves back to back.

A run is a stretch of consecutive words in which words a period apart are
equal, at least two periods long, and which no neighbouring word extends.
Templates, stuck generators and scraped menus leave such runs.

For each period, only every period-th word and the one a period later are
compared, a grid of about n log n pairs for n words.  How far two places
agree is answered from the order of a few suffixes: those that start at a
difference cover, a set of residues whose differences give all others.  From
any two places, a few words on, both fall on the cover; there a range minimum
over the sorted suffixes tells the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, texts

LEAST_WORDS = 12
#: Every number is the difference of two of these modulo the width.
COVER, WIDTH = np.array([0, 1, 3, 9]), 13
_GRID_PAIRS = 1 << 20
_IN_COVER = np.isin(np.arange(2 * WIDTH) % WIDTH, COVER)
_COVER_PLACE = np.searchsorted(COVER, np.arange(WIDTH))
#: How many words on two residues both fall on the cover.
_TO_COVER = np.array([[next(h for h in range(WIDTH) if _IN_COVER[a + h] and _IN_COVER[b + h]) for b in range(WIDTH)] for a in range(WIDTH)])


class Extensions:
    """How many words agree from any two places of a text on.

    The suffixes on the cover are only sorted once a question needs them.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        self.words = np.concatenate((words, np.full(2 * WIDTH, -1)))
        self.lowest: list[np.ndarray] = []

    def _place(self, at: np.ndarray) -> np.ndarray:
        """The number of the cover place ``at`` among all of them."""
        return at // WIDTH * len(COVER) + _COVER_PLACE[at % WIDTH]

    def _sort(self) -> None:
        """Rank the suffixes on the cover by doubling, and tabulate range minima of what neighbours share."""
        at = np.flatnonzero(_IN_COVER[np.arange(self.size) % WIDTH])
        count = len(at)
        order = np.arange(count)
        different = np.zeros(count, dtype=bool)
        for k in range(WIDTH - 1, -1, -1):
            order = order[np.argsort(self.words[at[order] + k], kind="stable")]
        for k in range(WIDTH):
            column = self.words[at[order] + k]
            different[1:] |= column[1:] != column[:-1]
        levels, reach = [], WIDTH
        while True:
            ranks = np.full(count + 1, -1)
            ranks[order] = np.cumsum(different)
            levels.append(ranks)
            if different[1:].all():
                break
            later = ranks[np.minimum(np.arange(count) + reach // WIDTH * len(COVER), count)]
            keys = ranks[:count] * (count + 1) + later + 1
            order = np.argsort(keys, kind="stable")
            different[1:] = keys[order][1:] != keys[order][:-1]
            reach *= 2
        self.ranks = levels[-1]
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(max(count - 1, 0), dtype=np.int64)
        for k in range(len(levels) - 2, -1, -1):
            same = levels[k][np.minimum(a, count)] == levels[k][np.minimum(b, count)]
            step = same * (len(COVER) << k)
            a, b = a + step, b + step
            shared += same * (WIDTH << k)
        left, right = at[order[:-1]] + shared, at[order[1:]] + shared
        shared += self._compare(left, right, np.full(len(left), WIDTH))
        self.lowest = [shared]
        while 2 << (len(self.lowest) - 1) <= len(shared):
            half = 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words (up to the width) agree, word by word."""
        same = np.zeros(len(a), dtype=np.int64)
        going = np.flatnonzero(most > 0)
        for k in range(WIDTH):
            going = going[(self.words[a[going] + k] == self.words[b[going] + k]) & (most[going] > k)]
            if not len(going):
                break
            same[going] += 1
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from places ``a`` and ``b`` on; the places of a pair differ."""
        ahead = _TO_COVER[a % WIDTH, b % WIDTH]
        same = self._compare(a, b, ahead)
        whole = np.flatnonzero((same == ahead) & (np.maximum(a, b) + ahead < self.size))
        if len(whole):
            # One more word settles most pairs.
            whole = whole[self.words[a[whole] + ahead[whole]] == self.words[b[whole] + ahead[whole]]]
        if len(whole):
            if not self.lowest:
                self._sort()
            one, two = (self.ranks[self._place(x[whole] + ahead[whole])] for x in (a, b))
            first, last = np.minimum(one, two), np.maximum(one, two)
            level = np.frexp((last - first).astype(np.float64))[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                same[whole[at]] += np.minimum(self.lowest[k][first[at]], self.lowest[k][last[at] - (1 << int(k))])
        return same


def _grid(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (place, period) with the place and the one a period later in the text and the place on the period's grid, in blocks."""
    periods = np.arange(1, longest + 1)
    ends = np.cumsum((n - 1) // periods)
    for start in range(0, int(ends[-1]) if longest else 0, _GRID_PAIRS):
        flat = np.arange(start, min(start + _GRID_PAIRS, int(ends[-1])))
        own = np.searchsorted(ends, flat, side="right")
        before = np.concatenate(([0], ends))[own]
        yield (flat - before) * periods[own], periods[own]


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of each run of at least ``least`` words and two periods, by start and period.

    ``words`` has a number from 0 on for each word, the same for equal words.
    """
    n = len(words)
    forward, backward = Extensions(words), Extensions(words[::-1])
    found = [np.zeros((0, 3), dtype=np.int64)]
    for place, period in _grid(n, n // 2) if n >= least else ():
        later = place + period
        # A run of two periods holds a grid place whose word recurs a period later, with enough equal pairs around it.
        same = np.flatnonzero(words[place] == words[later])
        place, period, later = place[same], period[same], later[same]
        needed = np.maximum(period, least - period)
        after = forward(place, later)
        before = backward(n - place, n - later)
        good = np.flatnonzero(before + after >= needed)
        start, end = place[good] - before[good], later[good] + after[good]
        # Periods ascend, so the first of equal stretches has the smallest one.
        first = np.unique(start * (n + 1) + end, return_index=True)[1]
        found.append(np.stack((start[first], (end - start)[first], period[good][first]), axis=1))
    runs = np.concatenate(found)
    runs = runs[np.unique(runs[:, 0] * (n + 1) + runs[:, 1], return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of each text: doc_id, runs (start, length and period in words) and collapsed.

    ``collapsed`` is the text with one period left of each run and one space
    between words.  Words lie between ASCII white space and count from 0.  A
    null text is an empty one and has no runs.  Each row is judged on its own,
    so repeated rows and null ids stay.  Time and memory of a text grow with
    its length n as n log n.
    """

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, left = [], []
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            words = text.split()
            number = {word: k for k, word in enumerate(dict.fromkeys(words))}
            found = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), least)
            runs.append(found)
            left.append(b" ".join(collapse(words, found)))
        rows = np.concatenate([*runs, np.zeros((0, 3), dtype=np.int64)])
        spans = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], names=["start", "length", "period"])
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs], dtype=np.int64))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(left, pa.binary()).cast(pa.string())],
            names=["doc_id", "runs", "collapsed"],
        )

    docs = texts(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, scan, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def digest(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and hashes of all runs and of the collapsed text, per document."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as shorter, r.start as start, r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.withColumn("_l", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_l.start").alias("start"),
        (-F.col("_l.shorter")).alias("length"),
        F.col("_l.period").alias("period"),
        F.expr("-1000 * _l.shorter div _l.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
