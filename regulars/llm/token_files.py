"""Token ids of a corpus in ORC files, in the order of document ids.

A folder holds two tables.  ``tokens`` has a row per document.  Its stripes can be
read in parallel; ids are run-length encoded integers.  Row indexes and Bloom
filters on the document id let a reader who wants some documents skip the stripes
and row groups without them.  ``parts`` has a row per file and says how many ids
all files before it hold, so each document knows its place in the whole corpus
although tasks write their files independently.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
INDEX_ROWS = 1000  # documents per entry of the row index and per Bloom filter
FALSE_HITS = 0.01
KEPT_WORDS, KEPT_LENGTH = 1 << 20, 32  # what each process remembers of words and their tokens

# A byte-level BPE starts a token at every blank between other characters, and where
# a punctuation mark follows a letter.
_WORD = re.compile(r"(?<=\S)(?= \S)|(?<=[A-Za-z])(?=[,.;:!?\n])")


@lru_cache
def tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer stored at ``path``, loaded once per process, and the tokens of
    the words it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return Tokenizer.from_file(path), {}


def encode(text: str | None, path: str) -> bytes:
    """Token ids of a text as 32-bit numbers; null counts as empty.

    Words are tokenised one by one, which changes no token, takes little memory on
    long texts and lets frequent words be tokenised once.
    """
    tokens, known = tokenizer(path)
    words = _WORD.split(text or "")
    new = [w for w in set(words) if w not in known]
    for word, found in zip(new, tokens.encode_batch_fast(new, add_special_tokens=False)):
        known[word] = array("i", found.ids).tobytes()
    ids = b"".join(map(known.__getitem__, words))
    for word in new:
        if len(known) > KEPT_WORDS or len(word) > KEPT_LENGTH:
            del known[word]  # frequent words come early and stay
    return ids


def write_tokens(documents: DataFrame, folder: str, end_id: int = 2, tokenizers: str | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Write every document's token ids, closed by ``end_id``, in ascending order
    of ``key`` (null first).  Null texts count as empty; other columns are ignored.

    Texts are shuffled before they are tokenised, so each is tokenised once.
    """
    path, end = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), array("i", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encode(t, path) + end for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            columns = [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends[:-1]), pa.array(np.diff(ends)), lists]
            before += int(ends[-1])
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "offset", "n_tokens", "ids"])

    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    numbers = [StructField("part", IntegerType()), StructField("offset", LongType()), StructField("n_tokens", LongType())]
    schema = StructType([source.schema["doc_id"], *numbers, StructField("ids", ArrayType(IntegerType()))])
    tokens = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, schema)
    index = {"orc.create.index": True, "orc.row.index.stride": INDEX_ROWS, "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": FALSE_HITS}
    tokens.write.options(compression="zstd", **index).orc(f"{folder}/tokens")

    stored = documents.sparkSession.read.schema(schema).orc(f"{folder}/tokens")
    parts = stored.groupBy("part").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    parts.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).write.orc(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document; ``start`` counts
    the ids of all documents before it.  A filter on ``doc_id`` reaches the files,
    and ``ids`` are read only if they are used."""
    parts = spark.read.orc(f"{folder}/parts").select("part", "start")
    tokens = spark.read.orc(f"{folder}/tokens").join(F.broadcast(parts), "part")  # a row per file
    return tokens.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian
    unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            values, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], names=[*batch.schema.names[:-1], "ids_crc32"])

    others = [c for c in tokens.columns if c != "ids"]
    schema = StructType([*(tokens.schema[c] for c in others), StructField("ids_crc32", LongType())])
    return tokens.select(*others, "ids").mapInArrow(run, schema)
