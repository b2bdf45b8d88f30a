"""Remove every byte of passages that occur more than once in the corpus.

Passages are compared through suffix arrays of their anchored suffixes (see
``repeats``): the texts that follow one anchor, in sorted order.  The arrays form
a logarithmic family.  New batches get an array of their own; an array is merged
with an existing one once they are of like size, and the merged array is scanned
for long matches.  So each suffix takes part in few merges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import batched
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from regulars.llm.repeats import ByteText, Passage, merged, repeated_spans

BATCH = 256
SPANS = ArrayType(StructType().add("start", "integer").add("end", "integer"))


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class Suffix:
    """Text from an anchor on, the reversed text before it, and how far matches
    of full length reach to both sides."""

    __slots__ = ("context", "at", "after", "before", "left", "right")

    def __init__(self, passage: Passage) -> None:
        self.context, self.at = passage.context, passage.at
        self.after, self.before = passage.data[passage.at :], passage.data[: passage.at][::-1]
        self.left = self.right = 0


def scan(array: list[Suffix], window: int) -> None:
    """Record for each suffix how far its matches of ``window`` bytes reach.

    Neighbours are joined into blocks from the longest common prefix down, so
    that suffixes of two blocks joined at ``n`` match for ``n`` bytes after the
    anchor.  A block is kept in order of the text *before* the anchor.  The best
    match to the left then is a neighbour there, and any other match is covered
    by one already seen.  The smaller block moves into the larger.
    """
    blocks = [[s] for s in array]
    block_of = list(range(len(array)))

    def find(i: int) -> int:
        while block_of[i] != i:
            block_of[i] = i = block_of[block_of[i]]
        return i

    prefixes = [common_prefix(a.after, b.after) for a, b in zip(array, array[1:])]
    for i in sorted(range(len(prefixes)), key=lambda i: -prefixes[i]):
        after = prefixes[i]
        small, large = sorted((find(i), find(i + 1)), key=lambda b: len(blocks[b]))
        into = blocks[large]
        for suffix in blocks[small]:
            at = bisect_left(into, suffix.before, key=attrgetter("before"))
            for other in into[max(0, at - 1) : at + 1]:
                before = common_prefix(suffix.before, other.before)
                if before + after >= window:
                    for s in (suffix, other):
                        s.left, s.right = max(s.left, before), max(s.right, after)
            into.insert(at, suffix)
        blocks[small] = []
        block_of[small] = large


class SuffixArrays:
    """The family of arrays, largest first."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.levels: list[list[Suffix]] = []

    def _merge_last(self, array: list[Suffix]) -> list[Suffix]:
        both = list(merge(self.levels.pop(), array, key=attrgetter("after")))
        scan(both, self.window)
        return both

    def add(self, batch: Iterable[Suffix]) -> None:
        array = sorted(batch, key=attrgetter("after"))
        scan(array, self.window)
        while self.levels and len(self.levels[-1]) <= len(array):
            array = self._merge_last(array)
        self.levels.append(array)

    def finish(self) -> list[Suffix]:
        """Merge what is left, smallest first, and return all suffixes."""
        array = self.levels.pop() if self.levels else []
        while self.levels:
            array = self._merge_last(array)
        return array


def match_anywhere(passages: Iterable[Passage], window: int) -> Iterator[tuple[int, int, int]]:
    """For each passage, the span it shares with any other."""
    arrays = SuffixArrays(window)
    for batch in batched(passages, BATCH):
        arrays.add(map(Suffix, batch))
    for s in arrays.finish():
        if s.right:
            yield s.context, s.at - s.left, s.at + s.right


def drop_repeated_bytes(documents: DataFrame, window: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, spans, kept)`` for every document: ``kept`` is its UTF-8
    text without the bytes in ``spans``, which are covered by strings of
    ``window`` bytes found anywhere else, in this document or another.

    Null texts count as empty.  A repeated row is a repeated text like any other.
    ``kept`` is binary, as a span may begin or end within a character.
    """
    found = repeated_spans(documents, ByteText, window, match_anywhere, False, key, text)
    found = found.select(F.col(key).alias("_key"), "spans")
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, value, places in zip(batch["key"], batch["text"], batch["spans"]):
                data = (value or "").encode()
                spans = merged(places) if places is not None else []
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((name, len(data), [{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["key", "n_bytes", "spans", "kept"])

    joined = source.join(found, source["key"] == found["_key"], "left").drop("_key")
    schema = StructType([source.schema["key"]]).add("n_bytes", "long").add("spans", SPANS).add("kept", "binary")
    return joined.mapInPandas(cut, schema).withColumnRenamed("key", key)
