"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint, a majority vote over the hashes of its
word shingles.  Documents whose fingerprints differ in a few bits are linked.
Candidates come from a family of bit masks built so that *every* pair within
the distance agrees on all bits of at least one mask; no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regulars.llm.components import connected_components
from regulars.session import stored

BITS = 64
HASH_SEED = 42
BLOCK = 1 << 16  # shingles voted on at a time, so long texts need little memory


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: lower-cased A-Z, words joined by one space; a bit is
    set if more than half of the shingle hashes have it.  A text with fewer
    words than a shingle is one shingle; one without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)) :]
    votes = np.zeros(BITS, np.int64)  # highest bit first, as in a digest
    for i in range(0, n, BLOCK):
        spans = zip(starts[i : i + BLOCK], ends[i : i + BLOCK])
        digests = b"".join([xxhash.xxh64_digest(joined[a : b - 1], HASH_SEED) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` with the fingerprint's 64 bits in a long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [_signed(fingerprint(x, shingle_words)) for x in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "fingerprint": np.array(prints, np.int64)})

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([source.schema["key"], StructField("fingerprint", LongType())])
    return source.mapInPandas(run, schema).withColumnRenamed("key", key)


def covering_masks(distance: int) -> list[int]:
    """``2**(distance+1) - 1`` masks of which every set of up to ``distance``
    bits misses at least one.

    Bit positions get non-zero vectors of ``distance + 1`` binary digits, and
    mask ``v`` holds the positions whose vector has an odd product with ``v``.
    Any ``distance`` vectors leave some ``v`` orthogonal to all of them.
    """
    size = 1 << (distance + 1)
    vectors = [i % (size - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)]


def _flips(bits: int) -> list[int]:
    return [sum(1 << i for i in chosen) for chosen in combinations(range(BITS), bits)]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ids whose fingerprints differ in at
    most ``distance`` bits.  ``prints`` holds one ``id`` per ``fingerprint``.

    The masks nominate fingerprints that share a bucket with another.  Pairs
    within a bucket are never listed: two fingerprints are within the distance
    exactly if some value lies within half of it from both, so each nominee
    names the values around it and links to the smallest id at each of them.
    """
    masks = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for t, m in enumerate(covering_masks(distance))])
    tables = prints.select("id", "fingerprint", F.explode(masks).alias("m")).select("id", "fingerprint", "m.*")
    buckets = tables.groupBy("t", "bits").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    buckets = stored(buckets.select("t", "bits"), "simhash_buckets")
    nominees = stored(tables.join(buckets, ["t", "bits"]).select("id", "fingerprint").distinct(), "simhash_nominees")

    half = distance // 2
    inner = [(x, True) for k in range(half + 1) for x in _flips(k)]
    outer = [(x, False) for x in _flips(half + 1)] if distance % 2 else []
    around = F.array(*[F.struct(F.lit(_signed(x)).alias("flip"), F.lit(near).alias("near")) for x, near in inner + outer])
    values = nominees.select("id", "fingerprint", F.explode(around).alias("f")).select(
        "id", F.col("fingerprint").bitwiseXOR(F.col("f.flip")).alias("value"), "f.near"
    )
    # With an odd distance one side may lie one bit further out, but not both.
    hubs = values.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("id"))).alias("hub"), F.min("id").alias("low"), F.max("id").alias("high"))
    hubs = stored(hubs.where("hub IS NOT NULL AND low <> high").select("value", "hub"), "simhash_hubs")
    return values.join(hubs, "value").select(F.col("id").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every document; the component is
    the smallest key reachable over links of at most ``distance`` bits.

    Texts without words (null, empty, blank) share fingerprint 0 and link like
    any other.  Repeated rows are repeated in the result.  Other columns are not
    read.  Distances up to 4 are supported.
    """
    if not 0 <= distance <= 4:
        raise ValueError("distance must be between 0 and 4")
    prints = stored(fingerprints(documents, shingle_words, key, text), "simhash_prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("id")), "simhash_distinct")
    roots = connected_components(near_links(distinct, distance))
    groups = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(stored(groups, "simhash_groups"), "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without all but the first (smallest key) of each group."""
    found = near_duplicates(documents, shingle_words, distance, key, text)
    extra = stored(found.where(F.col(key) > F.col("component_id")).select(F.col(key).alias("_extra_key")).distinct(), "simhash_extra")
    return documents.join(extra, documents[key] == extra["_extra_key"], "left_anti")
