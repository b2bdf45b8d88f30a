"""Remove passages that an earlier document already has, word for word.

The reference is the corpus itself, so it comes in shards: the different
contexts of one passage anchor (see ``repeats``).  Each shard grows a suffix
automaton from its contexts in order of document, and each context is streamed
through it first.  The automaton's matching statistics, the longest match ending
at each word, tell which windows an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regulars.llm.repeats import Passage, WordText, merged, repeated_spans


class SuffixAutomaton:
    """The smallest automaton that accepts every run of words of the sequences
    added to it."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def _state(self, length: int, steps: dict[bytes, int]) -> int:
        self.steps.append(steps)
        self.links.append(0)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly the run that reaches ``state`` plus ``word``."""
        target = self.steps[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._state(self.lengths[state] + 1, dict(self.steps[target]))
        self.links[clone], self.links[target] = self.links[target], clone
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = clone
            state = self.links[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.lengths[last] + 1, {})
            state = last
            while state >= 0 and word not in self.steps[state]:
                self.steps[state][word] = new
                state = self.links[state]
            self.links[new] = self._split(state, word) if state >= 0 else 0
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """Matching statistics: for each word, the length of the longest run
        ending there that the automaton accepts."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        for word in words:
            while word not in steps[state] and state:
                state = links[state]
                length = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            yield length


def match_earlier(passages: Iterable[Passage], window: int) -> Iterator[tuple[int, int, int]]:
    """For each passage, the span of windows that passages of smaller keys have."""
    automaton = SuffixAutomaton()
    for _, same_key in groupby(passages, lambda p: p.first):
        new: list[list[bytes]] = []
        for passage in same_key:
            words = passage.data.split()
            found = [i - window + 1 for i, n in enumerate(automaton.matches(words)) if n >= window]
            if found:
                yield passage.context, found[0], found[-1] + window
            # Only windows not known yet have to be added.
            before = -1
            for at in [*found, len(words) - window + 1]:
                if at > before + 1:
                    new.append(words[before + 1 : at + window - 1])
                before = at
        for words in new:
            automaton.add(words)


def drop_repeated_passages(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_removed, kept)`` for every document: ``kept`` is its
    words, joined by one space, without those in a run of ``window`` words that a
    document with a smaller key also has.

    Null texts count as empty.  Rows that repeat a key count as one document and
    do not remove each other's text.
    """
    spans = repeated_spans(documents, WordText, window, match_earlier, True, key, text)
    spans = spans.select(F.col(key).alias("_key"), "spans")
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, value, found in zip(batch["key"], batch["text"], batch["spans"]):
                words = (value or "").encode().split()
                n = len(words)
                for start, end in reversed(merged(found) if found is not None else []):
                    del words[start:end]
                rows.append((name, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["key", "n_words", "n_removed", "kept"])

    joined = source.join(spans, source["key"] == spans["_key"], "left").drop("_key")
    schema = StructType([source.schema["key"]]).add("n_words", "long").add("n_removed", "long").add("kept", StringType())
    return joined.mapInPandas(cut, schema).withColumnRenamed("key", key)
