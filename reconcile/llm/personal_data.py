"""Personal data: fixed patterns, and a semi-Markov conditional random field for other spellings.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual forms.  The random field reads the stretches of words
that hold digits or an @.  It scores whole candidate spans of a few words by
their features (shape, groups of digits, checksums) and picks the best
division of a stretch into spans and plain words with one pass of dynamic
programming.  It learns from pattern matches of the whole corpus, some of each
kind, from other spellings of these and from everyday numbers.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches, texts

KINDS = ("email", "ip", "card", "phone")
#: Different pattern matches of each kind that the random field learns from.
EXAMPLES = 500
SPAN_WORDS = 5
WORD_CHARS = 80
PASSES = 12
#: Nats by which a span must beat plain words.
MARGIN = 2.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behinds change no match; they spare a second look at the same digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARKED = re.compile(r"[0-9@]\S*")
_PART = re.compile(r"[^\s\"',:;=&/|<>{}\[\]]+")
_NUMBER = r"[+(]{0,2}[0-9](?:[-.()+]{0,2}[0-9])*\)?"
_NUMBERS = re.compile(_NUMBER)
_ADDRESSES_AND_NUMBERS = re.compile(rf"[\w.%+-]{{1,64}}+@[\w.-]+|{_NUMBER}")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every pattern match, by start, then kind."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _pieces(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The numbers and addresses in a long word, such as JSON, a URL or a sentence in a script without spaces."""
    for part in _PART.finditer(text, start, end):
        for m in (_ADDRESSES_AND_NUMBERS if "@" in part[0] else _NUMBERS).finditer(text, *part.span()):
            yield m.start(), m.end() - (m[0][-1] == ")" and "(" not in m[0])


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Neighbouring words with a digit or an @, as (start, end) without outer punctuation; overlong words are cut into pieces."""
    found: list[list[tuple[int, int]]] = []
    reach = -2
    for m in _MARKED.finditer(text):
        start, least = m.start(), max(reach, m.start() - WORD_CHARS, 0)
        while start > least and not text[start - 1].isspace():
            start -= 1
        whole = m.end() - start <= WORD_CHARS
        for start, end in [(start, m.end())] if whole else _pieces(text, start, m.end()):
            near = found and start == reach + 1 and text[reach].isspace()
            reach = end
            while end > start and text[end - 1] in ".,;:!?\"'>]}":
                end -= 1
            while start < end and text[start] in "\"'<[{":
                start += 1
            if near:
                found[-1].append((start, end))
            else:
                found.append([(start, end)])
    return found


def features(span: str, words: int) -> list[str]:
    """What a whole candidate span looks like."""
    groups = [str(len(g)) for g in _NOT_DIGIT.split(span) if g]
    digits = _NOT_DIGIT.sub("", span)
    letters = sum(c.isalpha() for c in span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))
    out = [f"shape {shape[:24]}", f"digits {min(len(digits), 20)}", f"groups {'-'.join(groups[:6])}", f"last {'-'.join(groups[-2:])}", f"words {words}"]
    out.append("letters" if letters else "no letters")
    if 12 <= len(digits) <= 19 and not letters:
        out.append(f"luhn {luhn(digits)}")
    if span.count(".") == 3 and len(groups) == 4 and not letters:
        out.append(f"octets {all(int(p) <= 255 for p in _NOT_DIGIT.split(span) if p)}")
    if "@" in span:
        out.append(f"at {span.count('@')} {'.' in span.partition('@')[2]}")
    return out


class SpanModel:
    """Weights of span features per kind; plain words score 0."""

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = defaultdict(float)

    def _scored(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int, list[str], float]]:
        out = []
        for i in range(len(words)):
            for j in range(i + 1, min(len(words), i + SPAN_WORDS) + 1):
                seen = features(text[words[i][0] : words[j - 1][1]], j - i)
                out += [(i, j, kind, seen, sum(self.weights.get((kind, f), 0.0) for f in seen)) for kind in range(len(KINDS))]
        return out

    def learn(self, text: str, words: list[tuple[int, int]], gold: set[Span], rate: float) -> None:
        """One gradient step on the likelihood of the right division (word positions and kinds)."""
        scored = self._scored(text, words)
        n = len(words)
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        starting, ending = defaultdict(list), defaultdict(list)
        for i, j, _, _, s in scored:
            starting[i].append((j, s))
            ending[j].append((i, s))

        def total(values: list[float]) -> float:
            top = max(values)
            return top + math.log(sum(math.exp(v - top) for v in values))

        for j in range(1, n + 1):
            ahead[j] = total([ahead[j - 1], *(ahead[i] + s for i, s in ending[j])])
        for i in range(n - 1, -1, -1):
            behind[i] = total([behind[i + 1], *(behind[j] + s for j, s in starting[i])])
        for i, j, kind, seen, s in scored:
            step = rate * (((i, kind, j) in gold) - math.exp(ahead[i] + s + behind[j] - ahead[n]))
            if abs(step) > 1e-6:
                for f in seen:
                    self.weights[kind, f] += step

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The spans of the best division, as character positions."""
        value, choice = [0.0] * (len(words) + 1), [None] * (len(words) + 1)
        ending = defaultdict(list)
        for i, j, kind, _, s in self._scored(text, words):
            ending[j].append((i, kind, s - MARGIN))
        for j in range(1, len(words) + 1):
            value[j] = value[j - 1]
            for i, kind, s in ending[j]:
                if value[i] + s > value[j]:
                    value[j], choice[j] = value[i] + s, (i, kind)
        spans, j = [], len(words)
        while j:
            if choice[j] is None:
                j -= 1
                continue
            i, kind = choice[j]
            spans.append((words[i][0], kind, words[j - 1][1]))
            j = i
        return spans[::-1]


def _respelled(kind: int, span: str, rng: random.Random) -> str:
    """Another way to write the same data."""
    digits = _NOT_DIGIT.sub("", span)
    if kind == 3 and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"001 {a} {b} {c}"])
    if kind == 2 and len(digits) == 16:
        return rng.choice([" ", "-", "."]).join(digits[k : k + 4] for k in range(0, 16, 4))
    return span


def _everyday_number(rng: random.Random) -> str:
    n = rng.randrange
    return rng.choice([
        f"{n(1900, 2100)}", f"{n(1, 13)}/{n(1, 29)}/{n(1990, 2040)}", f"{n(1990, 2040)}-{n(10, 13)}-{n(10, 29)}", f"{n(24)}:{n(10, 60)}",
        f"{n(1, 999)},{n(100, 999)}.{n(10, 99)}", f"{n(9)}.{n(20)}.{n(20)}", f"{n(10**rng.randint(1, 18))}", f"{n(99)}%", f"${n(9999)}",
        f"{n(1990, 2040)} {n(1990, 2040)}", f"{n(10**6)} {n(10**4)} {n(10**5)}", f"{n(16**12):x}", f"v{n(9)}.{n(9)}", f"@{n(99)}", f"{n(900, 999)}.{n(300, 999)}.{n(9)}.{n(9)}",
    ])


def fit(docs: DataFrame, examples_per_kind: int = EXAMPLES) -> SpanModel:
    """Learn from the pattern matches in all documents: of each kind at most ``examples_per_kind`` different ones, drawn by hash."""

    def matched(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {(kind, text[start:end]) for text in batch.column("text").to_pylist() for start, kind, end in pattern_spans(text) if end - start <= WORD_CHARS}
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([s for _, s in found], pa.string())], names=["kind", "span"])

    different = map_batches(texts(docs).select("text"), matched, "kind int, span string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("span"), "span"))
    matches = different.withColumn("place", place).where(F.col("place") <= examples_per_kind).orderBy("kind", "span").collect()
    rng = random.Random(0)
    examples = []
    for row in matches:
        for span in {row["span"], _respelled(row["kind"], row["span"], rng)}:
            parts = [(None, _everyday_number(rng)) for _ in range(rng.randint(0, 1))] + [(row["kind"], span)]
            rng.shuffle(parts)
            examples.append(parts)
        examples.append([(None, _everyday_number(rng)) for _ in range(rng.randint(1, 2))])
    model = SpanModel()
    for turn in range(PASSES):
        rng.shuffle(examples)
        for parts in examples:
            text = " ".join(p for _, p in parts)
            words = [w for s in stretches(text) for w in s]
            gold, at = set(), 0
            for kind, part in parts:
                inside = [k for k, (start, _) in enumerate(words) if at <= start < at + len(part)]
                if kind is not None and inside:
                    gold.add((inside[0], kind, inside[-1] + 1))
                at += len(part) + 1
            model.learn(text, words, gold, 0.3 / (1 + turn))
    model.weights = {k: w for k, w in model.weights.items() if abs(w) > 1e-3}
    return model


def find(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """doc_id, known (pattern matches) and spans (these and what the random field adds) of each row.

    A span has start, kind (its place in ``KINDS``) and end in code points, end
    exclusive.  Added spans touch no pattern match.  Null and empty texts have
    none; repeated rows and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fit(docs))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: tuple[list, list] = ([], [])
        for text in batch.column("text").to_pylist():
            known = pattern_spans(text)
            added = []
            if "@" in text or _DIGIT.search(text):
                for words in stretches(text):
                    free = [w for w in words if not any(s < w[1] and w[0] < e for s, _, e in known)]
                    if free:
                        added += [a for a in shared.value.best(text, free) if not any(s < a[2] and a[0] < e for s, _, e in known)]
            for column, spans in zip(columns, (known, sorted(known + added)), strict=True):
                column.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, kind) for c in columns)], names=["doc_id", "known", "spans"])

    docs = texts(docs)
    spans = "array<struct<start:int,kind:int,end:int>>"
    return map_batches(docs, scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, known {spans}, spans {spans}")


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")


def digest(found: DataFrame) -> DataFrame:
    """Counts per pattern, a SHA-256 of the pattern matches, and all spans as text."""

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(_listed("known").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
