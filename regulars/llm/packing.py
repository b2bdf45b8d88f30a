"""Pack tokenised documents into sequences of fixed length.

Best fit runs over the histogram of piece lengths, not over the documents: at
most one count per length reaches the driver, whatever the size of the corpus.
The plan it makes says which ranks of which length go where, and each piece
finds its place from its rank among pieces of the same length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from regulars.llm import token_files
from regulars.llm.ranks import rank_within
from regulars.session import stored

# How a byte-level BPE of the GPT-2 family cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
LONG_GAP = re.compile(r"\s{50000}")  # the fast tokenizer gives up on much longer ones


@lru_cache
def encoding(folder: str) -> tiktoken.Encoding:
    """The tokenizer whose ranks lie in ``folder``; loaded once per process."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode(text: str, folder: str) -> np.ndarray:
    """Token ids of a text.  Texts with a very long gap take a slower tokenizer with
    the same vocabulary."""
    if LONG_GAP.search(text):
        return np.frombuffer(token_files.encode(text, os.path.join(folder, token_files.TOKENIZER_FILE)), "<i4")
    return np.array(encoding(folder).encode(text, allowed_special="all"), "<u4")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: one if it fits, else full
    ones after a first that takes the remainder."""
    starts = [0, *range(length % capacity or capacity, length, capacity)]
    return list(zip(starts, np.diff([*starts, length]).tolist()))


def token_pieces(documents: DataFrame, capacity: int = 2048, separator: int = 0, tokenizers: str | None = None, with_ids: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, piece, start, length, ids_crc32, ids)``: each document's token ids
    and a closing ``separator``, cut to ``capacity``.  ``ids`` are little-endian
    unsigned 32-bit numbers, null unless ``with_ids``.  Null texts are empty and
    give one piece with the separator alone."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, value in zip(batch["key"], batch["text"]):
                ids = np.append(encode(value or "", folder), separator).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    data = ids[start : start + length].tobytes()
                    rows.append((name, piece, start, length, zlib.crc32(data), data if with_ids else None))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", "ids"])

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    numbers = [StructField(n, LongType()) for n in ("start", "length", "ids_crc32")]
    schema = StructType([source.schema["key"], StructField("piece", IntegerType()), *numbers, StructField("ids", BinaryType())])
    return source.mapInPandas(run, schema).withColumnRenamed("key", key)


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit decreasing over counts of lengths.

    Returns rows ``(length, first_rank, first_sequence, offset)``: pieces of that
    length from that rank on go, one each, into sequences from that number on, at
    that offset.  Sequences in the same state are handled as one run.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, how many)
    rooms: list[int] = []
    plan, opened = [], 0

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            at = bisect_left(rooms, length)  # the tightest room that is enough
            if at == len(rooms):
                n = -(-left // (capacity // length))
                add(capacity, opened, n)
                opened += n
                continue
            room = rooms[at]
            first, n = runs[room].pop()
            if not runs[room]:
                rooms.pop(at)
            taken = min(n, left)
            plan.append((length, rank, first, capacity - room))
            add(room, first + taken, n - taken)
            add(room - length, first, taken)
            rank += taken
    return np.array(plan, np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to
    ``capacity``.  Offsets in a sequence have no gaps.  ``order`` tells pieces of
    one length apart; repeated rows get places of their own."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_slots(counts, capacity)
    by_rank = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = by_rank[:, 0] * (1 << 50) + by_rank[:, 1]
    slot = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])

    @F.pandas_udf(slot)
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        move = by_rank[np.searchsorted(starts, length.to_numpy() * (1 << 50) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": move[:, 2] + rank.to_numpy() - move[:, 1], "offset": move[:, 3]})

    ranked = rank_within(pieces, "length", order, "_rank")
    return ranked.withColumn("_slot", place("length", "_rank")).select(*pieces.columns, "_slot.*")


def pack_documents(documents: DataFrame, capacity: int = 2048, separator: int = 0, tokenizers: str | None = None, with_ids: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place."""
    pieces = token_pieces(documents, capacity, separator, tokenizers, with_ids, key, text)
    return place_pieces(stored(pieces if with_ids else pieces.drop("ids"), "token_pieces"), [key, "piece"], capacity)
