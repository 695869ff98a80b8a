"""Removal of every long byte string that occurs more than once in a corpus.

Sorting all suffixes of a corpus moves many times its size, so the suffix
order is refined only where texts can repeat:

1. Every window of ``length`` bytes names its initial bucket by the smallest
   q-gram hash in it.  Equal windows share the bucket wherever they stand.
   Neighbouring windows mostly share it too and travel as one run.
2. Buckets met once are done, unless their gram recurs within the run, as in
   periodic text.  A run whose whole surroundings recur is repeated as a whole.
3. The other runs of a bucket go through bucket-pointer refinement: the
   buckets of short grams are sorted by the bucket numbers found one gram
   further on, which doubles the length that a number stands for, and the new
   numbers are used for the next doubling until they stand for ``length``
   bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, materialized, texts
from reconcile.llm.rolling import Block, blocks

GRAM = 32
REFINED_IN_PLACE = 10_000


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:])


def _runs(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each run of windows with one bucket, the bucket, and whether its gram recurs in the run."""
    gram = min(GRAM, length)
    if len(block.data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    width = length - gram + 1
    grams = block.gram_hashes(gram)
    lowest = _over_windows(np.minimum, grams, width)
    long = np.diff(block.offsets) >= length
    opening, closing = block.offsets[:-1][long], block.offsets[1:][long] - length + 1
    edges = np.zeros(len(lowest) + 1, dtype=np.int8)
    edges[opening] += 1
    edges[closing] -= 1
    within = np.cumsum(edges[:-1]) > 0
    fresh = np.ones(len(lowest) + 1, dtype=bool)
    fresh[1:-1] = lowest[1:] != lowest[:-1]
    fresh[opening] = True
    fresh[closing] = True
    starts = np.flatnonzero(within & fresh[:-1])
    ends = np.flatnonzero(within & fresh[1:])
    around = np.concatenate((np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)))
    minima = np.flatnonzero(grams == _over_windows(np.maximum, around, width))
    twice = np.flatnonzero((grams[minima[1:]] == grams[minima[:-1]]) & (np.diff(minima) <= width))
    later = np.concatenate(([0], np.cumsum(np.bincount(minima[twice + 1], minlength=len(grams)))))
    return starts, ends, lowest[starts], later[np.minimum(ends + width, len(grams))] > later[starts]


def _window_runs(docs: DataFrame, length: int) -> DataFrame:
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, starts, sizes, buckets, contexts, loops = [], [], [], [], [], []
        for block in blocks(batch.column("text")):
            first, last, bucket, loop = _runs(block, length)
            row = np.searchsorted(block.offsets, first, side="right") - 1
            rows.append(row + block.first)
            starts.append(first - block.offsets[row])
            sizes.append(last - first + 1)
            buckets.append(bucket)
            contexts.append(block.hashes(first, last + length))
            loops.append(loop)
        if not rows:
            rows = starts = sizes = buckets = contexts = loops = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(np.concatenate(rows))) for c in ("doc_id", "nameless")),
                pa.array(np.concatenate(starts).astype(np.int64)),
                pa.array(np.concatenate(sizes).astype(np.int32)),
                pa.array(np.concatenate(buckets).view(np.int64)),
                pa.array(np.concatenate(contexts).view(np.int64)),
                pa.array(np.concatenate(loops).astype(np.int32)),
            ],
            names=["doc_id", "nameless", "start", "windows", "bucket", "context", "loops"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, scan, f"doc_id {id_type}, nameless string, start long, windows int, bucket long, context long, loops int")


def refine(pieces: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its windows of ``length`` bytes occur twice or more in all pieces.

    A piece that stands for several equal ones counts as often (``copies``).
    """
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    block = Block(0, np.frombuffer(b"".join(pieces), dtype=np.uint8), offsets)
    reach = length
    while reach % 2 == 0 and reach > 16:
        reach //= 2
    numbers = np.unique(block.gram_hashes(reach), return_inverse=True)[1].astype(np.uint64)
    while reach < length:
        pairs = (numbers[:-reach] << np.uint64(32)) | numbers[reach:]
        numbers = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        reach *= 2
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + offsets[owner]
    own = numbers[at].astype(np.int64)
    often = np.bincount(own, weights=copies[owner]) > 1
    return np.split(often[own], np.cumsum(windows)[:-1])


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the stretches of true flags."""
    steps = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _refined_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated spans of runs, for whole buckets that lie together and in order within a partition."""

    def flush(table: pa.Table) -> pa.RecordBatch:
        flags = refine(table["bytes"].to_pylist(), table["copies"].to_numpy().astype(np.float64), length)
        found = [_spans(f) for f in flags]
        rows = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
        base = table["start"].to_numpy()[rows]
        return pa.RecordBatch.from_arrays(
            [
                table["doc_id"].combine_chunks().take(pa.array(rows)),
                pa.array(base + np.concatenate([s for s, _ in found])),
                pa.array(base + np.concatenate([e for _, e in found]) + length - 1),
            ],
            names=["doc_id", "start", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            bucket = batch.column("bucket").to_numpy()
            if waiting and waiting[-1].column("bucket")[-1].as_py() != bucket[0]:
                yield flush(pa.Table.from_batches(waiting))
                waiting = []
            cut = int(np.searchsorted(bucket, bucket[-1]))
            if cut:
                yield flush(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield flush(pa.Table.from_batches(waiting))

    id_type = contexts.schema["doc_id"].dataType.simpleString()
    return contexts.mapInArrow(run, f"doc_id {id_type}, start long, end long")


def _spread_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated spans of runs whose bucket is too large for one task: one row per window, counted by its hash."""

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams = [Block(0, np.frombuffer(b, dtype=np.uint8), np.array([0, len(b)])).gram_hashes(length) for b in batch.column("bytes").to_pylist()]
        counts = [len(g) for g in grams]
        rows = pa.array(np.repeat(np.arange(len(grams)), counts))
        within = np.concatenate([np.arange(n) for n in counts] or [np.zeros(0, np.int64)])
        return pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(rows) for c in ("doc_id", "bucket", "copies")),
                pa.array(batch.column("start").to_numpy()[rows.to_numpy()] + within),
                pa.array(np.concatenate(grams or [np.zeros(0, np.uint64)]).view(np.int64)),
            ],
            names=["doc_id", "bucket", "copies", "start", "gram"],
        )

    id_type = contexts.schema["doc_id"].dataType.simpleString()
    windows = map_batches(contexts, scan, f"doc_id {id_type}, bucket long, copies long, start long, gram long")
    often = windows.groupBy("bucket", "gram").agg(F.sum("copies").alias("n")).where("n > 1").select("bucket", "gram")
    return windows.join(often, ["bucket", "gram"]).select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200, in_place: int = REFINED_IN_PLACE) -> DataFrame:
    """Byte spans (doc_id, start, end) that together cover every repeated string of ``length`` bytes.

    ``docs`` has doc_id and text.  Spans of a text may overlap.  A bucket with
    more than ``in_place`` different surroundings is counted window by window
    over many tasks instead of being refined in one.  Rows without an id are
    told apart by a hash of their text.
    """
    docs = docs.select("doc_id", "text", F.when(F.col("doc_id").isNull(), F.sha2(F.col("text").cast("binary"), 256)).alias("nameless"))
    runs = materialized(_window_runs(docs, length), "window-runs")
    met_again = runs.groupBy("bucket").agg(F.sum(F.col("loops") + 1).alias("n")).where("n > 1").select("bucket")
    runs = materialized(runs.join(met_again, "bucket", "left_semi"), "shared-runs")
    contexts = materialized(
        runs.groupBy("bucket", "context")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "nameless", "start", "windows", "loops")).alias("one")),
        "window-contexts",
    )
    shared = runs.join(contexts.where("copies > 1").select("bucket", "context"), ["bucket", "context"], "left_semi")
    whole = shared.select("doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    kinds = contexts.groupBy("bucket").agg(F.sum(F.col("one.loops") + 1).alias("kinds")).where("kinds > 1")
    wanted = contexts.join(kinds, "bucket").select("bucket", "copies", "kinds", "one.*")
    places = wanted.groupBy("doc_id", "nameless").agg(F.collect_list(F.struct("start", "windows", "bucket", "copies", "kinds")).alias("places"))
    cut = F.col("text").cast("binary")
    named = docs.join(places.drop("nameless"), "doc_id").select("doc_id", "text", "places")
    unnamed = docs.where("doc_id is null").join(places.where("doc_id is null").drop("doc_id"), "nameless").select("doc_id", "text", "places")
    pieces = (
        named.unionByName(unnamed)
        .select("doc_id", "text", F.explode("places").alias("p"))
        .select("doc_id", "p.*", F.substring(cut, (F.col("p.start") + 1).cast("int"), F.col("p.windows") + (length - 1)).alias("bytes"))
        .drop("windows")
    )
    small = pieces.where(F.col("kinds") <= in_place).drop("kinds").repartition("bucket").sortWithinPartitions("bucket")
    spans = whole.unionByName(_refined_spans(small, length))
    if kinds.where(F.col("kinds") > in_place).limit(1).count():
        spans = spans.unionByName(_spread_spans(pieces.where(F.col("kinds") > in_place), length))
    return spans


def without_repeats(docs: DataFrame, length: int = 200, in_place: int = REFINED_IN_PLACE) -> DataFrame:
    """Each text without the bytes that a string of ``length`` bytes found twice or more covers.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept
    (the remaining bytes).  Both occurrences go, overlapping ones included.
    A null text is an empty one, a shorter text than ``length`` stays whole.
    Rows that repeat an id are copies of one document; rows without an id are
    compared like all others but stay whole.
    """
    docs = texts(docs)
    gathered = repeated_spans(docs, length, in_place).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, stretches, kept = [], [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
            sizes.append(len(text))
            parts, done, gone, count = [], 0, 0, 0
            reach = -1
            for start, end in sorted((s["start"], min(s["end"], len(text))) for s in spans or ()):
                if start > reach:
                    count += 1
                    parts.append(text[done:start])
                gone += max(0, end - max(start, reach))
                reach = done = max(reach, end)
            removed.append(gone)
            stretches.append(count)
            kept.append(b"".join([*parts, text[done:]]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, stretches)), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Both joins of the texts see the same rows, so Spark shuffles the texts once.
    named = docs.where("doc_id is not null").join(gathered, "doc_id", "left").select("doc_id", "text", "spans")
    nameless = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast(gathered.schema["spans"].dataType).alias("spans"))
    return map_batches(
        named.unionByName(nameless),
        cut,
        f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def digest(result: DataFrame) -> DataFrame:
    """The result of ``without_repeats`` with a SHA-256 in place of the remaining bytes."""
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
