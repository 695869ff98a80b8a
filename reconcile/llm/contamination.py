"""Benchmark passages in training text, found by winnowing.

Of every ``WINDOW - GRAM + 1`` neighbouring word grams the one with the
smallest hash is kept as a fingerprint.  Two texts that share ``WINDOW`` words
in a row therefore share a fingerprint in them.  Documents and benchmark items
meet on fingerprints, and each meeting is extended word by word to both sides
before it counts, so the result is exact.

Only the few fingerprints that may belong to an item leave a document: a
filter of fixed size over the items' fingerprints travels with the query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.llm.frames import let, materialized, texts

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM
FILTER_BITS = 1 << 20
BROADCAST_SPOTS = 100_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def _places(count: Column) -> Column:
    """0, 1, ... up to ``count`` places; none if there is none."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _grams(w: Column, size: int) -> Column:
    return F.transform(_places(F.size(w) - (size - 1)), lambda i: F.xxhash64(F.lit(size), *(w[i + k] for k in range(size))))


def _spot(w: Column, at: Column, size: int, gram: Column, reach: int) -> Column:
    """A gram with the words around it, nearest first."""
    return F.struct(
        gram.alias("gram"),
        at.alias("at"),
        F.slice(w, at + 1, size).alias("words"),
        F.reverse(F.slice(w, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))).alias("before"),
        F.slice(w, at + size + 1, reach).alias("after"),
    )


def fingerprints(w: Column, wanted: Column | None = None) -> Column:
    """The spots of a word array's fingerprints; with ``wanted``, only of those that its bits may hold."""

    def selected(grams: Column) -> Column:
        minima = F.array_distinct(
            F.transform(_places(F.size(grams) - REACH), lambda i: F.least(*(grams[i + k] for k in range(REACH + 1))))
        )
        kept = minima if wanted is None else F.filter(minima, lambda g: _may_hold(wanted, g))
        return let(
            kept,
            lambda k: F.when(F.size(k) == 0, F.array().cast("array<int>")).otherwise(
                F.filter(_places(F.size(grams)), lambda i: F.array_contains(k, grams[i]))
            ),
        )

    return let(_grams(w, GRAM), lambda g: F.transform(selected(g), lambda i: _spot(w, i, GRAM, g[i], REACH)))


def whole_grams(w: Column, size: int, wanted: Column | None = None) -> Column:
    """The spots of all grams of ``size`` words, for items too short for a window."""

    def spots(grams: Column) -> Column:
        at = _places(F.size(grams))
        at = at if wanted is None else F.filter(at, lambda i: _may_hold(wanted, grams[i]))
        return F.transform(at, lambda i: _spot(w, i, size, grams[i], 0))

    return let(_grams(w, size), spots)


def _bits(gram: Column) -> list[Column]:
    """The two bits that a gram sets in the filter."""
    return [F.pmod(gram, F.lit(FILTER_BITS)).cast("int"), F.pmod(F.shiftright(gram, 24), F.lit(FILTER_BITS)).cast("int")]


def _may_hold(wanted: Column, gram: Column) -> Column:
    return reduce(lambda a, b: a & b, ((F.getbit(wanted[F.shiftright(bit, 6)], F.pmod(bit, F.lit(64))) == 1) for bit in _bits(gram)))


def _filter_of(spots: DataFrame) -> Column:
    """The filter over all grams as a constant array of FILTER_BITS / 64 numbers, whatever the number of grams."""
    bits = spots.select(F.explode(F.array(*_bits(F.col("gram")))).alias("bit"))
    words_of = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value")
    )
    values = ["0"] * (FILTER_BITS // 64)
    for row in words_of.collect():
        values[row["word"]] = str(row["value"])
    return F.split(F.lit(",".join(values)), ",").cast("array<bigint>")


def _agreeing(a: str, b: str) -> Column:
    """How many words from the front two arrays have in common, up to REACH."""
    same = [F.coalesce(F.get(a, F.lit(k)) == F.get(b, F.lit(k)), F.lit(False)) for k in range(REACH)]
    return reduce(lambda rest, s: F.when(s, rest + 1).otherwise(0), reversed(same), F.lit(0))


def hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside shared windows) and items (ids of the items found, in text order of the ids).

    ``docs`` has doc_id and text, ``items`` item_id and text.  A window is
    ``WINDOW`` words of an item in a row, or all words of a shorter item.
    Null texts have no words, items without words match nothing, and an item
    without an id marks words but is not listed.  Rows that repeat a doc_id
    share their hits; a row without a doc_id has none.
    """
    item_words = F.col("words")
    prepared = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.coalesce("text", F.lit(""))).alias("words"))
    prepared = materialized(prepared.where(F.size("words") > 0), "benchmark-words")
    short = sorted(r[0] for r in prepared.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    found = F.when(F.size(item_words) >= WINDOW, fingerprints(item_words))
    for size in short:
        found = found.when(F.size(item_words) == size, whole_grams(item_words, size))
    spots = materialized(
        prepared.select("item_id", F.least(F.size("words"), F.lit(WINDOW)).alias("needed"), F.explode(found).alias("s"))
        .select("item_id", "needed", "s.gram", F.col("s.words").alias("item_words"), F.col("s.before").alias("item_before"), F.col("s.after").alias("item_after")),
        "benchmark-spots",
    )
    wanted = _filter_of(spots)

    def marked(w: Column) -> Column:
        places = [fingerprints(w, wanted), *(whole_grams(w, size, wanted) for size in short)]
        return F.struct(F.size(w).cast("long").alias("n_words"), F.concat(*places).alias("spots"))

    scanned = materialized(
        texts(docs).select("doc_id", let(words(F.col("text")), marked).alias("m")).select("doc_id", "m.*"), "document-spots"
    )
    if spots.count() <= BROADCAST_SPOTS:
        spots = F.broadcast(spots)
    ahead, behind = _agreeing("after", "item_after"), _agreeing("before", "item_before")
    spans = (
        scanned.where(F.size("spots") > 0)
        .select("doc_id", F.explode("spots").alias("s"))
        .select("doc_id", "s.*")
        .join(spots, "gram")
        .where(F.col("words") == F.col("item_words"))
        .select("doc_id", "item_id", "needed", (F.col("at") - behind).alias("start"), (F.col("at") + F.size("words") + ahead).alias("end"))
        .where(F.col("end") - F.col("start") >= F.col("needed"))
    )
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    covered = F.aggregate(
        F.array_sort("spans"),
        nothing,
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.reach))).alias("n"), F.greatest(a.reach, s.end).alias("reach")
        ),
        lambda a: a.n,
    )
    per_document = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_id").alias("items"))
    return (
        scanned.select("doc_id", "n_words")
        .join(per_document, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("spans").isNull(), F.lit(0).cast("long")).otherwise(covered).alias("n_hit"),
            F.array_sort(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
        )
    )


def digest(found: DataFrame) -> DataFrame:
    """The hits with the number and a SHA-256 of the items in place of their ids."""
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
