"""Document fingerprints that can be updated paragraph by paragraph.

A fingerprint is the sum, lane by lane modulo 2**32, of one wide vector per
paragraph (line).  Addition makes it independent of the order of paragraphs,
and lets a paragraph be inserted or deleted without reading the rest of the
document.  Two groups of lanes serve two questions:

* identity lanes hold a cryptographic hash of the paragraph, so that equal
  fingerprints mean equal multisets of paragraphs;
* likeness lanes hold signed counts of the paragraph's word triples, so that
  the angle between two fingerprints estimates how much text they share.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

IDENTITY_LANES = 16
LIKENESS_LANES = 128
LANES = IDENTITY_LANES + LIKENESS_LANES
TRIPLE = 3
BLOCK = 1 << 16


def _identity(paragraph: bytes) -> np.ndarray:
    return np.frombuffer(blake2b(paragraph, digest_size=4 * IDENTITY_LANES).digest(), "<u4")


def _triples(paragraph: bytes) -> list[bytes]:
    words = paragraph.split()
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    return [joined[a : b - 1] for a, b in zip(starts, starts[min(TRIPLE, len(words)) :])] if words else []


def vector(paragraphs: Iterable[bytes]) -> np.ndarray:
    """The summed vector of some paragraphs.  Add vectors to insert paragraphs,
    subtract to delete them; unsigned 32-bit lanes wrap around."""
    out = np.zeros(LANES, np.uint32)
    pending: list[bytes] = []

    def flush() -> None:
        h = np.frombuffer(b"".join(pending), ">u8").astype(np.uint64)
        lanes = (h % np.uint64(LIKENESS_LANES)).astype(np.int64)
        signs = np.where(h >> np.uint64(63), 1.0, -1.0)
        counts = np.bincount(lanes, signs, LIKENESS_LANES).astype(np.int64)
        out[IDENTITY_LANES:] += counts.astype(np.uint32)
        pending.clear()

    for paragraph in paragraphs:
        out[:IDENTITY_LANES] += _identity(paragraph)
        pending.extend(map(xxhash.xxh3_64_digest, _triples(paragraph)))
        if len(pending) >= BLOCK:
            flush()
    flush()
    return out


def encode(lanes: np.ndarray) -> str:
    return lanes.astype("<u4").tobytes().hex()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), "<u4").copy()


def text_fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text.  Null counts as empty, which is one empty
    paragraph."""
    return encode(vector((text or "").encode().split(b"\n")))


def text_likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, else the cosine of the likeness lanes, at
    least 0.  Texts without words are unlike any other text."""
    if a == b:
        return 1.0
    x, y = (decode(f)[IDENTITY_LANES:].view("<i4").astype(float) for f in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / size, 0.0, 1.0)) if size else 0.0


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    return text.map(text_fingerprint)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([text_likeness(x, y) for x, y in zip(a, b)], dtype=float)
