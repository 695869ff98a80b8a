"""Packing of tokenized documents into sequences of a fixed capacity.

Only lengths matter for packing, so the plan is made for the histogram of
lengths, which never has more entries than the capacity, and is then carried
out on all documents at once:

1. Patterns of up to four length classes that fill a sequence are listed, and
   non-negative least squares fits how often to use each.
2. The fitted counts are rounded down and filled with real lengths, and what
   room is left takes the longest lengths that still fit.
3. The remaining lengths are packed the same way, the longest first.

A document finds its place from its rank among the documents of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, materialized, texts

CAPACITY = 4096
END_OF_TEXT = 1
CLASSES = 32
PATTERN_DOCUMENTS = 4
GROUP_ROWS = 200_000
_REMEMBERED = 600_000
#: Texts tokenized together; their words and ids take many times as much memory, which a worker keeps for later tasks.
_BLOCK_BYTES = 1 << 21
#: Separators that the tokenizer does not split at, and marks that may join the letter before them: such texts are tokenized whole.
_ODD = r"[\x1c-\x1f]|\p{M}"
#: Full stops and commas after a word; after other signs they would belong to those.
_CLOSING = r"([0-9a-zß-öø-ÿ])([.,]+)(\s|$)"


class WordTokenizer:
    """Token ids of texts, for vocabularies that never join words across white space.

    Each worker tokenizes a word once and keeps the ids of all words in one
    array, so the ids of many texts are looked up together.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {"": 0}
        self.ids = np.zeros(0, dtype="<u4")
        self.bounds = np.zeros(2, dtype=np.int64)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, fresh: list[str]) -> None:
        ids = self._encode(fresh)
        self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh)), strict=True))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), "<u4")))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text starts, with a final total.

        Full stops and commas are cut off, and A-Z are lower-cased, so that
        fewer words are different; the ids stay the same.
        """
        lists = pc.utf8_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), _CLOSING, r"\1 \2\3"))
        words = lists.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) > _REMEMBERED:
            self._forget()
        fresh = [word for word in different if word not in self.places]
        if fresh:
            self._learn(fresh)
        places = np.fromiter(map(self.places.__getitem__, different), np.int64, len(different))[words.indices.to_numpy()]
        starts, sizes = self.bounds[places], self.bounds[places + 1] - self.bounds[places]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return ids, ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]

    def whole(self, text: str) -> np.ndarray:
        """The ids of a text given to the tokenizer as it is."""
        return np.array(self._encode([text])[0], dtype="<u4")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and vocabulary."""
    return WordTokenizer(path)


def _token_ids(texts: pa.Array, encode: WordTokenizer) -> Iterator[np.ndarray]:
    """The ids of each text, worked out for about two megabytes of texts at a time."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    odd = pc.match_substring_regex(texts, _ODD).to_numpy(zero_copy_only=False)
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + _BLOCK_BYTES, side="right")))
        part = texts.slice(first, last - first)
        ids, starts = encode(part)
        for k in range(len(part)):
            yield encode.whole(part[k].as_py()) if odd[first + k] else ids[starts[k] : starts[k + 1]]
        first = last


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """The token sequences to pack: doc_id, piece, start, length and ids_crc32.

    Each document is its token ids and the ``end`` id; only longer ones than
    ``capacity`` are cut.  A null text is an empty one: the ``end`` id alone.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        closing = np.array([end], dtype="<u4")
        rows, numbers, starts, lengths, sums = [], [], [], [], []
        for row, own in enumerate(_token_ids(batch.column("text"), tokenizer(vocabulary))):
            ids = np.concatenate((own, closing))
            for number, at in enumerate(range(0, len(ids), capacity)):
                part = ids[at : at + capacity]
                rows.append(row)
                numbers.append(number)
                starts.append(at)
                lengths.append(len(part))
                sums.append(zlib.crc32(part))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(rows, pa.int64())),
                pa.array(numbers, pa.int32()),
                *(pa.array(x, pa.int64()) for x in (starts, lengths, sums)),
            ],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    docs = texts(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that brings a @ x closest to b, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[free] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, np.abs(b).max(initial=0)):
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (best <= 1e-12)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x += step * (best - x)
            free &= x > 1e-12
            x[~free] = 0
        x = best
    return x


def _patterns(total: int, most: int, largest: int) -> list[tuple[int, ...]]:
    """Descending tuples of at most ``most`` classes with the given total."""
    if total == 0:
        return [()]
    if most == 0:
        return []
    return [(c, *rest) for c in range(min(total, largest), 0, -1) for rest in _patterns(total - c, most - 1, c)]


@dataclass
class Plan:
    """For each length, which sequences and offsets its documents take, in order of rank."""

    left: dict[int, int]
    capacity: int
    sequences: int = 0
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.order = sorted(n for n, count in self.left.items() if count)
        self.used = dict.fromkeys(self.left, 0)

    def _longest(self, room: int) -> int | None:
        at = bisect_right(self.order, room)
        return self.order[at - 1] if at else None

    def fill(self, lengths: list[int], most: int | None = None) -> int:
        """Start sequences with the given lengths, add what else fits, and repeat as often as the histogram and ``most`` allow."""
        chosen: dict[int, int] = {}
        for n in lengths:
            chosen[n] = chosen.get(n, 0) + 1
        room = self.capacity - sum(lengths)
        limit = room
        while (n := self._longest(min(room, limit))) is not None:
            spare = min(room // n, self.left[n] - chosen.get(n, 0))
            if spare > 0:
                chosen[n] = chosen.get(n, 0) + spare
                room -= spare * n
            limit = n - 1
        times = min(self.left[n] // count for n, count in chosen.items())
        times = times if most is None else min(times, most)
        offset = 0
        for n, count in sorted(chosen.items(), reverse=True):
            self.slots.append((n, self.used[n], self.sequences, offset, count))
            self.used[n] += times * count
            self.left[n] -= times * count
            offset += n * count
            if not self.left[n]:
                self.order.remove(n)
        self.sequences += times
        return times


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Pack a histogram of lengths (1 to ``capacity``) into as few sequences as the patterns allow."""
    result = Plan(dict(histogram), capacity)
    width = -(-capacity // CLASSES)
    totals = np.zeros(CLASSES + 1)
    for n, count in histogram.items():
        totals[-(-n // width)] += count
    patterns = _patterns(CLASSES, PATTERN_DOCUMENTS, CLASSES)
    table = np.zeros((CLASSES + 1, len(patterns)))
    for k, pattern in enumerate(patterns):
        np.add.at(table[:, k], list(pattern), 1)
    repeats = np.floor(non_negative_least_squares(table, totals)).astype(int)
    for k in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[k])
        while wanted > 0:
            lengths: list[int] = []
            for place, c in enumerate(patterns[k]):
                room = capacity - sum(lengths)
                last = place == len(patterns[k]) - 1
                at = bisect_right(result.order, room if last else min(c * width, room)) - 1
                while at >= 0 and result.left[result.order[at]] <= lengths.count(result.order[at]):
                    at -= 1
                if at < 0 or result.order[at] <= (c - 1) * width:
                    break
                lengths.append(result.order[at])
            if len(lengths) < len(patterns[k]):
                break
            wanted -= result.fill(lengths, wanted)
    while result.order:
        result.fill([result.order[-1]])
    return result


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``parts`` (any columns with length) with the sequence_id and offset of each row.

    Rows of equal length are interchangeable, so repeated rows and null ids
    need no special care.
    """
    parts = materialized(parts, "pieces")
    histogram = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    made = plan(histogram, capacity)
    groups = 1 + sum(histogram.values()) // GROUP_ROWS
    keyed = parts.withColumn("_group", F.pmod(F.xxhash64(*parts.columns), F.lit(groups)))
    sizes = keyed.groupBy("length", "_group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select("length", "_group", F.coalesce(before, F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*parts.columns))
    ranked = keyed.withColumn("_own", own).join(firsts, ["length", "_group"]).withColumn("_rank", F.col("_first") + F.col("_own") - 1)
    slots = np.array(sorted(made.slots), dtype=np.int64).reshape(-1, 5)
    shared = parts.sparkSession.sparkContext.broadcast(slots)
    names = parts.columns

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = shared.value
        span = np.int64(1) << np.int64(40)
        length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
        slot = slots[np.searchsorted(slots[:, 0] * span + slots[:, 1], length * span + rank, side="right") - 1]
        within = rank - slot[:, 1]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array(slot[:, 2] + within // slot[:, 4]), pa.array(slot[:, 3] + within % slot[:, 4] * length)],
            names=[*names, "sequence_id", "offset"],
        )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return map_batches(ranked.select(*parts.columns, "_rank"), place, f"{fields}, sequence_id long, offset long")
