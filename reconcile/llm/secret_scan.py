"""Secrets in text: fixed patterns and a battery of randomness tests.

The patterns find assigned passwords, access keys and long hex strings.  The
battery then looks at the other long tokens with a digit.  The alphabet of a
token tells its likely encoding, and three tests ask whether its symbols look
random: a chi-squared test of even use, the number of runs of one character
class, and the correlation of neighbouring symbols.  Ordinary text fails the
first two the more clearly the longer it is, so each token gets a chance of
being text that allows for its length, and a false-discovery rate is held
within each band of lengths over the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.llm.frames import let, texts

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 8

FALSE_DISCOVERIES = 0.01
#: Tokens below each length share a threshold; longer ones have the last band.
BANDS = (24, 32, 48, 64, 96)
LEVELS = 300
#: Chance that two symbols of ordinary text are equal, the sampling variance of
#: that per symbol, and how often neighbours differ in class (lower, upper, digit, sign).
TEXT_EQUAL, TEXT_EQUAL_VARIANCE, TEXT_CHANGES = 0.066, 0.0076, 0.12
#: Spreads by which a random token may miss what each test expects.
TOLERATED = 4.0
_DIGITS, _LOWER, _UPPER, _SIGNS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "+/_=-"
_ALL = _DIGITS + _UPPER + _LOWER + _SIGNS


def _found(text: Column, pattern: str, kind: int, value_group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end), in code points; those with a shorter value are dropped afterwards."""

    def placed(found: Column, between: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

        def step(done: Column, i: Column) -> Column:
            start = done.at + F.length(between[i])
            end = start + F.length(found[i])
            return F.struct(end.alias("at"), F.array_append(done.spans, F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), empty, step, lambda done: done.spans)

    def kept(spans: Column) -> Column:
        if not least:
            return spans
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
        return let(values, lambda v: F.filter(spans, lambda s, i: F.length(v[i]) >= least))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    spans = let(matches, lambda m: let(F.split(text, pattern, -1), lambda b: placed(m, b)))
    return F.when(text.rlike(pattern), kept(spans)).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def pattern_spans(text: Column) -> Column:
    """All matches of the fixed patterns by start, then kind."""
    return F.array_sort(F.concat(_found(text, ASSIGN, 0, 2, LEAST_VALUE), _found(text, ACCESS, 1), _found(text, HEX, 2)))


def _alphabet_size(token: Column) -> Column:
    """Symbols of the inferred encoding; null for plain numbers, which keep no secret."""
    return (
        F.when(token.rlike(r"^[0-9_=+/-]*$"), None)
        .when(token.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(token.rlike(r"^[A-Z2-7]+=*$"), 32)
        .when(token.rlike(r"^([0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
    )


def _tail(z: Column) -> Column:
    """The logarithm of a bound on the chance of a normal value beyond ``z``; 0 on the near side."""
    return F.when(z > 0, -z * z / 2).otherwise(F.lit(0.0))


def text_level(token: Column) -> Column:
    """How unlikely the token is as ordinary text, in tenths of powers of ten (0 to LEVELS); null if it does not look random."""
    n = F.length(token).cast("double")

    def judged(t: Column, size: Column) -> Column:
        counts = F.transform(F.split(F.lit(_ALL), ""), lambda c: (n - F.length(F.replace(t, c, F.lit("")))).cast("double"))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
        symbols = F.split(t, "")
        ranks = F.transform(symbols, lambda c: F.position(c, F.lit(_ALL)).cast("double"))
        return let(squares, lambda q: let(ranks, lambda r: _verdict(n, size, q, r)))

    return let(token, lambda t: let(_alphabet_size(t), lambda size: F.when(size.isNotNull(), judged(t, size))))


def _verdict(n: Column, size: Column, squares: Column, ranks: Column) -> Column:
    # Chi-squared test of even use of the alphabet.
    chi = size * squares / n - n
    even = (chi - (size - 1)) / F.sqrt(2.0 * (size - 1)) < TOLERATED
    equal = (squares - n) / (n * (n - 1))
    spread = F.sqrt(2 * TEXT_EQUAL / (n * (n - 1)) + TEXT_EQUAL_VARIANCE / n)
    # Runs of one character class.
    kind = F.transform(ranks, lambda r: F.when(r <= 10, 0).when(r <= 36, 1).when(r <= 62, 2).otherwise(3))
    pairs = F.sequence(F.lit(1), F.size(ranks) - 1)
    changes = let(kind, lambda k: F.aggregate(pairs, F.lit(0.0), lambda a, i: a + F.when(k[i] != k[i - 1], 1.0).otherwise(0.0)))
    more_runs = (changes - TEXT_CHANGES * (n - 1)) / F.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) * (n - 1))
    # Correlation of neighbours.
    mean = F.aggregate(ranks, F.lit(0.0), lambda a, r: a + r) / n
    serial = let(
        mean,
        lambda m: F.aggregate(pairs, F.lit(0.0), lambda a, i: a + (ranks[i] - m) * (ranks[i - 1] - m))
        / F.greatest(F.aggregate(ranks, F.lit(0.0), lambda a, r: a + (r - m) * (r - m)), F.lit(1e-9)),
    )
    unrelated = F.abs(serial) * F.sqrt(n) < TOLERATED
    # Fisher's sum of the two chances of being text; its survival function for two tests has a closed form.
    both = -_tail((TEXT_EQUAL - equal) / spread) - _tail(more_runs)
    level = (both - F.log(1 + both)) * (10 / 2.302585092994046)
    return F.when(even & unrelated, F.least(F.floor(level), F.lit(LEVELS)).cast("int"))


def _band(length: Column) -> Column:
    return reduce(lambda rest, b: F.when(length < BANDS[b], b).otherwise(rest), reversed(range(len(BANDS))), F.lit(len(BANDS)))


def _candidates(text: Column, known: Column) -> Column:
    """Long tokens with a digit that no pattern touches, with band and level: (start, end, band, level)."""

    def judge(s: Column) -> Column:
        token = F.substring(text, s.start + 1, s.end - s.start)
        return F.struct(s.start.alias("start"), s.end.alias("end"), _band(s.end - s.start).alias("band"), text_level(token).alias("level"))

    def free(s: Column) -> Column:
        touched = F.exists(known, lambda k: (k.start < s.end) & (s.start < k.end))
        return ~touched & F.substring(text, s.start + 1, s.end - s.start).rlike("[0-9]")

    return F.filter(F.transform(F.filter(_found(text, TOKEN, 3), free), judge), lambda c: c.level.isNotNull())


def thresholds(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[int]:
    """The level from which tokens of each length band count as secrets.

    Within a band, at most a share of ``rate`` of the tokens at or above the
    level is expected to be text.  Only counts per band and level are
    collected, whatever the size of the corpus.
    """
    text = F.col("text")
    candidates = let(pattern_spans(text), lambda known: _candidates(text, known))
    counted = (
        texts(docs).where(text.rlike(TOKEN)).select(F.explode(candidates).alias("c")).groupBy("c.band", "c.level").count().collect()
    )
    levels = [LEVELS + 1] * (len(BANDS) + 1)
    for band in range(len(levels)):
        counts = {r["level"]: r["count"] for r in counted if r["band"] == band}
        total, above = sum(counts.values()), 0
        for level in sorted(counts, reverse=True):
            above += counts[level]
            if total * 10 ** (-level / 10) <= rate * above:
                levels[band] = level
    return levels


def _random_spans(text: Column, known: Column, levels: list[int]) -> Column:
    least = F.array(*map(F.lit, levels))
    chosen = F.filter(_candidates(text, known), lambda c: c.level >= least[c.band])
    spans = F.transform(chosen, lambda c: F.struct(c.start.alias("start"), F.lit(3).alias("kind"), c.end.alias("end")))
    return F.when(text.rlike(TOKEN), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """doc_id, known (pattern matches) and spans (these and the random tokens) of each document.

    A span has start, kind (its place in ``KINDS``) and end in code points, end
    exclusive.  Null and empty texts have no spans; rows are judged one by one,
    so repeated rows and null ids are kept as they are.
    """
    levels = thresholds(docs, rate)
    text = F.col("text")
    both = let(
        pattern_spans(text),
        lambda known: F.struct(known.alias("known"), F.array_sort(F.concat(known, _random_spans(text, known, levels))).alias("spans")),
    )
    return texts(docs).select("doc_id", both.alias("s")).select("doc_id", "s.known", "s.spans")


def redacted(text: Column, levels: list[int]) -> Column:
    """The text with every secret replaced by [secret]; touching spans become one."""

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("reach"))

        def step(done: Column, s: Column) -> Column:
            gap = F.substring(text, done.reach + 1, F.greatest(s.start - done.reach, F.lit(0)))
            fresh = (s.start > done.reach) | (done.reach == 0)
            return F.struct(
                F.when(fresh, F.concat(done.text, gap, F.lit("[secret]"))).otherwise(done.text).alias("text"),
                F.greatest(done.reach, s.end).alias("reach"),
            )

        whole = F.aggregate(spans, start, step, lambda done: F.concat(done.text, F.substring(text, done.reach + 1, F.length(text))))
        return F.when(F.size(spans) > 0, whole).otherwise(text)

    return let(pattern_spans(text), lambda known: let(F.array_sort(F.concat(known, _random_spans(text, known, levels))), cut))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")


def digest(found: DataFrame) -> DataFrame:
    """Counts per pattern, a SHA-256 of the pattern matches, and all spans as text."""

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(_listed("known").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
