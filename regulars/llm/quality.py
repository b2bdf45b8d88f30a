"""Quality rules for documents: plain length and repetition rules, then a
comparison of each text's distributions with those of its language.

A text is described by two histograms: classes of characters, and frequent
function words of its language against all other words.  The references are
the summed histograms of all documents of a language.  A text whose language is
unknown or has no word list is compared in characters with the whole corpus, where
letters of all scripts count alike.  A text far from its
reference in Jensen-Shannon distance (tables, code dumps, word lists, mojibake)
is rejected, but only if it is long enough for its histograms to mean anything.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

# Frequent function words by language.
FUNCTION_WORDS = {
    "en": "a an and are as at be by for from has in is it not of on or that the this to was which with",
    "de": "als auch auf aus das dem den der des die ein eine für im in ist mit nicht sich sie und von zu",
    "fr": "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
    "es": "a como con de del el en es la las lo los más no para por que se su un una y",
}

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
CLASSES = ("lower", "upper", "digit", "space", "symbol", "other ASCII", "beyond ASCII")


def _class_of(byte: int) -> int:
    """Class of a UTF-8 byte; continuation bytes (the last class) are dropped."""
    c = chr(byte)
    if byte >= 128:
        return 6 if byte >= 0xC0 else 7
    for i, found in enumerate((c.islower(), c.isupper(), c.isdigit(), c in WHITE_SPACE, c in SYMBOLS)):
        if found:
            return i
    return 5


BYTE_CLASSES = np.array([_class_of(b) for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Rules:
    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    # Distribution rules: texts shorter than these are not judged by them.
    min_characters: int = 200
    min_words_for_language: int = 100
    max_character_distance: float = 0.3
    max_word_distance: float = 0.3


def repeated_words(words: list[bytes], window: int) -> int:
    """Words lying in a run of ``window`` words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    vocabulary: dict[bytes, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int64)
    runs = ids[:n]
    for k in range(1, window):  # number the runs of k + 1 words
        pairs = runs * len(vocabulary) + ids[k : k + n]
        runs = np.unique(pairs, return_inverse=True)[1]
    found = np.flatnonzero(np.bincount(runs)[runs] > 1)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + window, -1)
    return int((np.cumsum(cover[:-1]) > 0).sum())


def measures(text: str | None, rules: Rules = Rules()) -> tuple[int, int, int, int, int]:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    return (
        len(words),
        len(text) - sum(text.count(c) for c in WHITE_SPACE),
        sum(text.count(c) for c in SYMBOLS),
        sum(lines.values()) - len(lines),
        repeated_words(words, rules.repeat_window),
    )


def any_script(classes: np.ndarray) -> np.ndarray:
    """Character counts with those beyond ASCII taken as lower-case letters, so
    that a text in another script is not odd for its script alone."""
    return np.array([classes[0] + classes[6], *classes[1:6], 0])


def histograms(text: str | None, lang: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of the language's function words with
    all other words last.  For a language without a word list, the classes are
    those of any script and the words are empty."""
    data = (text or "").encode()
    classes = np.bincount(BYTE_CLASSES[np.frombuffer(data, np.uint8)], minlength=len(CLASSES) + 1)[: len(CLASSES)]
    known = FUNCTION_WORDS.get(lang or "", "").encode().split()
    if not known:
        return any_script(classes), np.zeros(0, np.int64)
    words = data.lower().split()
    index = {w: i for i, w in enumerate(known)}
    found = Counter(i for i in map(index.get, words) if i is not None)
    counts = np.array([found[i] for i in range(len(known))] + [len(words) - found.total()])
    return classes, counts


def language_references(documents: DataFrame, lang: str = "lang", text: str = "text") -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """Summed histograms of all documents by language, and under None the
    characters of the whole corpus.  Only languages with a word list have a
    reference of their own, so a handful of short rows reaches the driver whatever
    the size of the corpus."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[str | None, str, int], int] = {}
        for batch in batches:
            for language, value in zip(batch["lang"], batch["text"]):
                known = language if language in FUNCTION_WORDS else None
                for kind, counts in zip(("characters", "words"), histograms(value, known)):
                    for i, n in enumerate(counts.tolist()):
                        totals[known, kind, i] = totals.get((known, kind, i), 0) + n
        yield pd.DataFrame([(*k, n) for k, n in totals.items()], columns=["lang", "kind", "i", "n"])

    parts = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).mapInPandas(run, "lang string, kind string, i int, n long")
    found: dict = {}
    for row in parts.groupBy("lang", "kind", "i").agg(F.sum("n").alias("n")).collect():
        found.setdefault(row["lang"], {}).setdefault(row["kind"], {})[row["i"]] = row["n"]
    references = {k: tuple(np.array([v.get(kind, {})[i] for i in sorted(v.get(kind, {}))], np.int64) for kind in ("characters", "words")) for k, v in found.items()}
    whole = sum((characters for characters, _ in references.values()), np.zeros(len(CLASSES), np.int64))
    return references | {None: (any_script(whole), np.zeros(0, np.int64))}


def jensen_shannon(a: np.ndarray, b: np.ndarray) -> float:
    """Distance between two histograms, from 0 (same shares) to 1 (disjoint)."""
    p, q = a / a.sum(), b / b.sum()
    m = (p + q) / 2

    def divergence(x: np.ndarray) -> float:
        return float((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum())

    return max(0.0, (divergence(p) + divergence(q)) / 2) ** 0.5


def distances(text: str | None, lang: str | None, references: dict) -> tuple[float, float]:
    """Distance of a text to its language in characters and in words, or to the
    whole corpus in characters; 0 where there is nothing to compare."""
    reference = references.get(lang if lang in FUNCTION_WORDS else None)
    if reference is None:
        return 0.0, 0.0
    pairs = zip(histograms(text, lang), reference)
    return tuple(jensen_shannon(a, b) if a.sum() and b.sum() else 0.0 for a, b in pairs)


MEASURE_FIELDS = [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
VERDICT_FIELDS = [StructField("base_failed", BooleanType()), StructField("character_distance", DoubleType()), StructField("word_distance", DoubleType()), StructField("kept", BooleanType())]


def judge(text: str | None, lang: str | None, references: dict, rules: Rules) -> tuple:
    """All measures and the verdict on one text."""
    found = measures(text, rules)
    n_words, n_repeat = found[0], found[4]
    failed = n_words < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * n_words
    characters, words = distances(text, lang, references)
    odd = (len(text or "") >= rules.min_characters and characters > rules.max_character_distance) or (
        n_words >= rules.min_words_for_language and words > rules.max_word_distance
    )
    return (*found, failed, characters, words, not failed and not odd)


def judge_documents(documents: DataFrame, rules: Rules = Rules(), key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``(key, measures, base_failed, distances, kept)`` for every document.

    Null texts count as empty and fail.  Texts of a null or unlisted language are
    compared with the whole corpus, in characters only.  Repeated rows are judged
    alike.
    """
    references = language_references(documents, lang, text)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [judge(t, g, references, rules) for t, g in zip(batch["text"], batch["lang"])]
            out = pd.DataFrame(found, columns=[f.name for f in MEASURE_FIELDS + VERDICT_FIELDS])
            out.insert(0, "key", batch["key"])
            yield out

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    return source.mapInPandas(run, StructType([source.schema["key"], *MEASURE_FIELDS, *VERDICT_FIELDS])).withColumnRenamed("key", key)


def keep_good_documents(documents: DataFrame, rules: Rules = Rules(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass all rules, with all their columns.  Texts are
    judged where they are read; nothing is shuffled."""
    references = language_references(documents, lang, text)

    @F.pandas_udf(BooleanType())
    def passes(texts: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series([judge(t, g, references, rules)[-1] for t, g in zip(texts, langs)], dtype=bool)

    return documents.where(passes(F.col(text), F.col(lang)))
