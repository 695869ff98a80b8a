"""Token counts of byte-level byte-pair encoding, without making the tokens.

A word starts as one symbol per byte, in a linked list.  A heap yields the
adjacent pair that the vocabulary merges first; each merge removes a symbol.
The count is the number of bytes minus the number of merges.  Each worker
remembers the counts of the words it has met.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reconcile.llm.frames import map_batches, texts

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How this kind of vocabulary cuts text into words before merging.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: A space between white space: there, cutting at spaces first would change the words.
_INNER_SPACE = regex.compile(rf"(?<=[{_SPACE}]) (?=[{_SPACE}]|\Z)")
_REMEMBERED = 1_000_000


def _byte_symbols() -> list[str]:
    """The printable character that vocabulary files write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary file at ``path`` would make them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        self.bytes = [ids[c] for c in _byte_symbols()]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(content["model"]["merges"])}
        special = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words: dict[str, int] = {}
        self.spaced: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Symbols left of one word after all merges."""
        symbols = [self.bytes[b] for b in word.encode()]
        n = count = len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        merges = self.merges
        pending = [-1] * n
        heap = []

        def offer(i: int) -> None:
            found = merges.get((symbols[i], symbols[after[i]])) if after[i] >= 0 else None
            pending[i] = found[0] if found else -1
            if found:
                heapq.heappush(heap, (found[0], i, found[1]))

        for i in range(n):
            offer(i)
        while heap:
            rank, i, merged = heapq.heappop(heap)
            if pending[i] != rank:
                continue
            gone = after[i]
            symbols[i], after[i], pending[gone] = merged, after[gone], -1
            if after[i] >= 0:
                before[after[i]] = i
            count -= 1
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return count

    def _cut(self, text: str) -> int:
        total = 0
        for word in WORDS.findall(text):
            known = self.words.get(word)
            if known is None:
                known = self.words[word] = self.word(word)
            total += known
        return total

    def _plain(self, text: str) -> int:
        if _INNER_SPACE.search(text):
            return self._cut(text)
        first, *others = text.split(" ")
        for piece in set(others).difference(self.spaced):
            self.spaced[piece] = self._cut(" " + piece)
        return self._cut(first) + sum(map(self.spaced.__getitem__, others))

    def __call__(self, text: str) -> int:
        if len(self.words) + len(self.spaced) > _REMEMBERED:
            self.words.clear()
            self.spaced.clear()
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per worker process and vocabulary."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each row; a null text is an empty one with no tokens.

    ``vocabulary`` is a byte-level BPE file in JSON that every executor can read
    at the same path.  Its special tokens count as one where a text spells them.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = counter(vocabulary)
        rows = batch.column("text").to_pylist()
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t.encode()) for t in rows], pa.int64()), pa.array(map(tokens, rows), pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens"],
        )

    docs = texts(docs)
    return map_batches(docs, count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
