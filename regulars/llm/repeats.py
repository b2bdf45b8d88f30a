"""Find long passages that occur more than once in a corpus.

A passage is found through its windows, all runs of ``window`` units (bytes or
words).  Each window is owned by an anchor, the lowest-hashed short piece in it,
so equal windows have equal anchors wherever they stand.  Consecutive windows of
one anchor form a context, and only contexts of one anchor can share a window.
That takes about two small rows per window length of text, and gives groups that
can be compared on their own:

1. contexts are counted by anchor and content; equal ones need no comparison;
2. where an anchor has different contexts, one copy of each is fetched, and a
   matcher finds the windows they share;
3. the results go back to all documents that have the context.

All windows of a context contain its anchor, so what it shares is one span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from regulars.session import stored

SEGMENT = 1 << 20  # windows looked at together
WIDE = 20_000  # contexts of one anchor that one task may compare
MIX_A, MIX_B = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)
POSITION_BITS = np.uint64(22)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * MIX_B
    return h ^ (h >> np.uint64(32))


class ByteText:
    """A text as UTF-8 bytes; anchors are 16 bytes long."""

    anchor = 16

    def __init__(self, text: str | None) -> None:
        self.data = (text or "").encode()
        self.size = len(self.data)

    def slice(self, start: int, end: int) -> bytes:
        return self.data[start:end]

    def anchors(self, start: int, end: int) -> np.ndarray:
        """Hashes of the anchors that start in a range of positions."""
        raw = np.frombuffer(self.data, np.uint8, end - start + self.anchor - 1, start)
        eights = np.ndarray(len(raw) - 7, "<u8", raw.tobytes(), strides=(1,))
        return _mixed(eights[: end - start] * MIX_A ^ eights[8 : 8 + end - start] * MIX_B)


class WordText:
    """A text as words; anchors are 4 words long."""

    anchor = 4

    def __init__(self, text: str | None) -> None:
        self.words = (text or "").encode().split()
        self.size = len(self.words)
        self.data = b" ".join(self.words)
        self.starts = [0, *accumulate(len(w) + 1 for w in self.words)]
        self.hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, self.words)), "<u8")

    def slice(self, start: int, end: int) -> bytes:
        return self.data[self.starts[start] : self.starts[end] - 1]

    def anchors(self, start: int, end: int) -> np.ndarray:
        h = np.zeros(end - start, np.uint64)
        for k in range(self.anchor):
            h = h * MIX_A + self.hashes[start + k : end + k]
        return _mixed(h)


def contexts(text: ByteText | WordText, window: int) -> Iterator[tuple[int, int, int, int]]:
    """``(start, windows, at, anchor)``: runs of windows with one owner.  ``at``
    is where the anchor stands, counted from ``start``."""
    width = window - text.anchor + 1  # anchors in a window
    total = text.size - window + 1
    for first in range(0, total, SEGMENT):
        n = min(SEGMENT, total - first)
        hashes = text.anchors(first, first + n + width - 1)
        # The position in the low bits finds the leftmost lowest hash.
        low = (hashes << POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        step = 1
        while 2 * step <= width:
            low, step = np.minimum(low[:-step], low[step:]), 2 * step
        if step < width:
            low = np.minimum(low[: step - width], low[width - step :])
        owner = (low & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(starts, append=len(owner))
        owners = owner[starts]
        yield from zip((first + starts).tolist(), sizes.tolist(), (owners - starts).tolist(), hashes[owners].view(np.int64).tolist())


@dataclass(frozen=True)
class Passage:
    """One of the different contexts of an anchor.  ``first`` is the smallest key
    that has it."""

    context: int
    first: object
    at: int
    data: bytes


Matcher = Callable[[Iterable[Passage], int], Iterator[tuple[int, int, int]]]


def _signed_digest(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(data), "big", signed=True)


def repeated_spans(documents: DataFrame, unit: type[ByteText] | type[WordText], window: int, matcher: Matcher, keep_first: bool, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, spans)``: for each document with repeated windows, the spans
    ``(start, end)`` they cover, in units; spans may overlap.

    With ``keep_first`` a window counts as repeated only where a smaller key has
    it too; else all its places count, also within one document.  ``matcher``
    compares the different contexts of an anchor, sorted by ``first``, and yields
    ``(context, start, end)`` for what each shares with others (with smaller
    ones, if ``keep_first``).
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, value in zip(batch["key"], batch["text"]):
                units = unit(value)
                for start, n, at, anchor in contexts(units, window):
                    rows.append((name, start, n, at, anchor, _signed_digest(units.slice(start, start + n + window - 1))))
            yield pd.DataFrame(rows, columns=["key", "start", "windows", "at", "anchor", "context"])

    numbers = [StructField(n, IntegerType()) for n in ("start", "windows", "at")] + [StructField(n, LongType()) for n in ("anchor", "context")]
    places = stored(source.mapInPandas(find, StructType([StructField("key", kind), *numbers])), "repeat_places")

    copies = F.count("*").alias("copies")
    distinct = places.groupBy("anchor", "context").agg(
        copies, F.min("key").alias("first"), F.max("key").alias("last"), F.min_by("start", "key").alias("start"), F.first("windows").alias("windows"), F.first("at").alias("at")
    )
    distinct = stored(distinct, "repeat_contexts")
    open_cases = F.lit(True) if keep_first else F.col("copies") == 1
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("contexts"), F.max(open_cases).alias("open"))
    anchors = stored(anchors.where("contexts > 1 AND open").select("anchor", "contexts"), "repeat_anchors")

    wanted = distinct.join(anchors, "anchor").groupBy(F.col("first").alias("key")).agg(F.collect_list(F.struct("anchor", "context", "contexts", "start", "windows", "at")).alias("wanted"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, value, parts in zip(batch["key"], batch["text"], batch["wanted"]):
                units = unit(value)
                for p in parts:
                    end = p["start"] + p["windows"] + window - 1
                    # Rows may repeat a key with other texts.
                    if end <= units.size and _signed_digest(data := units.slice(p["start"], end)) == p["context"]:
                        rows.append((p["anchor"], p["context"], p["contexts"], name, p["at"], data))
            yield pd.DataFrame(rows, columns=["anchor", "context", "contexts", "first", "at", "data"])

    fetched = StructType([StructField("anchor", LongType()), StructField("context", LongType()), StructField("contexts", LongType()), StructField("first", kind), StructField("at", IntegerType())])
    passages = source.join(wanted, "key").mapInPandas(fetch, fetched.add("data", "binary"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("anchor", "context", "first", "at", "data"))))
        found = []
        for anchor, group in groupby(rows, itemgetter(0)):
            found += [(anchor, *x) for x in matcher((Passage(*row[1:]) for row in group), window)]
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["anchor", "context", "lo", "hi"])
                found = []
        yield pd.DataFrame(found, columns=["anchor", "context", "lo", "hi"])

    grouped = passages.where(F.col("contexts") <= WIDE).repartition("anchor").sortWithinPartitions("anchor", "first", "context")
    shared = stored(grouped.mapInPandas(match, "anchor long, context long, lo int, hi int"), "repeat_matches")
    if anchors.where(F.col("contexts") > WIDE).limit(1).count():
        shared = shared.unionByName(stored(_shared_in_wide_groups(passages.where(F.col("contexts") > WIDE), unit, window, keep_first), "repeat_wide_matches"))

    whole = (F.col("key") > F.col("first")) if keep_first else (F.col("copies") > 1)
    known = distinct.where("first < last" if keep_first else "copies > 1").select("anchor", "context", "copies", "first")
    decided = known.join(shared, ["anchor", "context"], "full")
    decided = stored(decided, "repeat_decisions")
    hits = places.join(decided, ["anchor", "context"])
    everything = F.coalesce(whole, F.lit(False))
    span = F.struct(
        (F.col("start") + F.when(everything, 0).otherwise(F.col("lo"))).alias("start"),
        (F.col("start") + F.when(everything, F.col("windows") + window - 1).otherwise(F.col("hi"))).alias("end"),
    )
    return hits.where(everything | F.col("lo").isNotNull()).groupBy("key").agg(F.collect_list(span).alias("spans")).withColumnRenamed("key", key)


def _shared_in_wide_groups(passages: DataFrame, unit: type[ByteText] | type[WordText], window: int, keep_first: bool) -> DataFrame:
    """The same result for anchors with very many different contexts: windows are
    compared by hash, which spreads one anchor over all tasks."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, context, first, data in zip(*(batch[c] for c in ("anchor", "context", "first", "data"))):
                units = unit(data.decode("latin-1")) if unit is WordText else ByteText(None)
                if unit is ByteText:
                    units.data, units.size = data, len(data)
                starts = range(units.size - window + 1)
                hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(units.slice(i, i + window)) for i in starts), "<i8").reshape(-1, 2)
                yield pd.DataFrame({"anchor": anchor, "context": context, "first": first, "i": np.arange(len(hashes)), "a": hashes[:, 0], "b": hashes[:, 1]})

    schema = StructType([StructField("anchor", LongType()), StructField("context", LongType()), passages.schema["first"], StructField("i", IntegerType()), StructField("a", LongType()), StructField("b", LongType())])
    windows = stored(passages.select("anchor", "context", "first", "data").mapInPandas(explode, schema), "repeat_windows")
    common = windows.groupBy("a", "b").agg(F.min("first").alias("lowest"), F.max("first").alias("highest"), F.count("*").alias("n"))
    common = stored(common.where("lowest < highest" if keep_first else "n > 1").select("a", "b", "lowest"), "repeat_common_windows")
    found = windows.join(common, ["a", "b"])
    if keep_first:
        found = found.where("first > lowest")
    return found.groupBy("anchor", "context").agg(F.min("i").alias("lo"), (F.max("i") + window).cast("int").alias("hi"))


def merged(spans: Iterable) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out
