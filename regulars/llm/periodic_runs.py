"""Find and collapse stretches in which a text repeats itself.

A run is a stretch of consecutive words in which words ``period`` apart are equal,
``period`` being the smallest such number, that fills at least ``MIN_WORDS`` words
and three periods and cannot be extended.

A run with a period from ``m`` to ``2 m``, ``m`` a power of two, contains a whole
block of ``m`` words that starts at a multiple of ``m`` and occurs once more
``period`` words later.  So for each block the search asks where it occurs in the
window just after it.  In a window that short, three or more occurrences form an
arithmetic progression, which two numbers describe; it gives at most two candidate
periods.  Comparing ranks of blocks then shows how far a candidate's run reaches.

All texts of a piece of a batch are searched together, with a separator of its own
after each text, so that no run crosses texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MIN_WORDS = 24
MIN_PERIODS = 3
PIECE_BYTES = 1 << 21  # texts searched together; a longer one is searched alone


def block_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``symbols``, whose last one must be unique, and for each
    power of two the rank of the block of that length at every position.

    A block's rank is the first place in the suffix array of the suffixes that start
    with it, so equal ranks mean equal blocks.  The list ends with the first length
    at which all blocks differ.  Each doubling sorts only what was still tied.
    """
    order = np.argsort(symbols, kind="stable")
    tied = np.arange(len(symbols))
    keys, ranks = symbols[order], []
    rank = np.empty(len(symbols), np.int32)
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        ranks.append(rank.copy())
        alone = new & np.concatenate([new[1:], [True]])
        tied = tied[~alone]
        if not len(tied):
            return order, ranks
        at = order[tied]
        keys = rank[at].astype(np.int64) * len(symbols) + rank[at + (1 << (len(ranks) - 1))]
        by = np.argsort(keys, kind="stable")
        order[tied], keys = at[by], keys[by]


class WaveletMatrix:
    """Answers, for many ranges of an array at once, which of its numbers are next
    in size.  The numbers must lie below the array's length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros, zeros[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, first: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers in places ``first`` to ``end`` are below ``bound``."""
        n = np.zeros(len(first), np.int64)
        bound = np.minimum(bound, len(self.levels[0][1]) - 1)
        for bit, zeros, ones_from in self.levels:
            a, b = zeros[first], zeros[end]
            one = (bound >> bit & 1).astype(bool)
            n += np.where(one, b - a, 0)
            first, end = np.where(one, ones_from + first - a, a), np.where(one, ones_from + end - b, b)
        return n

    def smallest(self, first: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number that ``n`` others in places ``first`` to ``end`` are below."""
        value = np.zeros(len(first), np.int64)
        for bit, zeros, ones_from in self.levels:
            a, b = zeros[first], zeros[end]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value |= one.astype(np.int64) << bit
            first, end = np.where(one, ones_from + first - a, a), np.where(one, ones_from + end - b, b)
        return value


def reach(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from ``a`` on equal those from ``b`` on, or with ``back``,
    how many before ``a`` equal those before ``b``; ``a`` is below ``b``."""
    n = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        x, y = (a - n - (1 << k), b - n - (1 << k)) if back else (a + n, b + n)
        n += np.where((x >= 0) & (ranks[k][np.maximum(x, 0)] == ranks[k][np.maximum(y, 0)]), 1 << k, 0)
    return n


def candidates(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and periods that may belong to a run, as positions and distances."""
    found = []
    smallest = MIN_WORDS // MIN_PERIODS  # one block length serves all periods up to this
    tree = WaveletMatrix(order) if len(ranks) > smallest.bit_length() - 1 else None
    for k in range(smallest.bit_length() - 1, len(ranks)):
        m, rank = 1 << k, ranks[k]
        sizes = np.bincount(rank, minlength=len(rank))
        block = np.arange(0, len(rank), m)
        block = block[sizes[rank[block]] > 1]
        first = rank[block].astype(np.int64)
        end = first + sizes[first]

        def occurrences(after: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            skipped = tree.count_below(first, end, after)
            return skipped, tree.count_below(first, end, until) - skipped

        if m <= smallest:
            skipped, n = occurrences(block + 1, block + m)
            some = n > 0
            found.append((block[some], tree.smallest(first[some], end[some], skipped[some]) - block[some]))
        skipped, n = occurrences(block + m, block + 2 * m)
        block, first, end, skipped, n = (x[n > 0] for x in (block, first, end, skipped, n))
        one = tree.smallest(first, end, skipped)
        several = n > 1
        two = tree.smallest(first[several], end[several], skipped[several] + 1)
        found += [(block, one - block), (block[several], two - block[several])]
        row = n[several] > 2
        step = (two - one[several])[row]
        a, b = block[several][row], one[several][row]
        # Both the block and the progression lie in stretches of period ``step``;
        # where these start or end alike, a longer period may join them.
        for back in (False, True):
            shift = reach(ranks, b, b + step, back) - reach(ranks, a, a + step, back)
            found.append((a, b - a + np.where(back, -shift, shift)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    block, period = (np.concatenate(x) for x in zip(*found))
    fits = (period > 0) & (block + period < len(order))
    return block[fits], period[fits]


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start, then period.  The last
    symbol must be unique."""
    order, ranks = block_ranks(symbols)
    block, period = candidates(order, ranks)
    before = reach(ranks, block, block + period, back=True)
    start, length = block - before, before + period + reach(ranks, block, block + period)
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = np.unique(np.stack([start, length, period], 1)[long], axis=0)
    # A multiple of a period repeats the same stretch; the smallest comes first.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs and the text without its repeats."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    is_word = pc.not_equal(lists.flatten(), "").to_numpy(zero_copy_only=False)
    words = lists.flatten().filter(pa.array(is_word))
    ends = np.concatenate([[0], np.cumsum(is_word)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]

    codes = words.dictionary_encode()
    n, separators = len(texts), np.arange(len(texts)) + len(codes.dictionary)
    symbols = np.insert(codes.indices.to_numpy().astype(np.int64), ends[1:], separators)
    runs = find_runs(symbols)
    shifted = ends + np.arange(n + 1)  # where texts start among the symbols
    owner = np.searchsorted(shifted, runs[:, 0], "right") - 1
    at = runs[:, 0] - owner  # separators before the run

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at + runs[:, 2], 1)
    np.add.at(change, at + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[ends]
    texts_left = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")

    fields = [pa.array(at - ends[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    rows = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
    counts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows), texts_left


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, runs, collapsed)``: all runs of each text as ``(start, length, period)``
    in words from 0, and its words, joined by one blank, without those that any run
    repeats after its first period.

    A null or empty text has no runs and an empty ``collapsed``.  Repeated rows stay
    separate; other columns are ignored.  Memory grows with the longest text: four
    bytes for each of its words and each doubling of its longest repeated passage.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
            piece = np.cumsum(sizes) // PIECE_BYTES
            borders = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)] if len(sizes) else []
            for a, b in zip(borders, borders[1:]):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column(0), *search_texts(part.column(1))], names=["key", "runs", "collapsed"])

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    runs = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))
    schema = StructType([source.schema["key"], StructField("runs", runs), StructField("collapsed", StringType())])
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
