"""Repeated passages against brute force over every window."""

import random
from collections import defaultdict

import pytest

from regulars.llm import repeats
from regulars.llm.substring_dedup import SuffixAutomaton, drop_repeated_passages
from regulars.llm.suffix_dedup import drop_repeated_bytes

SCHEMA = "doc_id long, text string, n_words int, spans string"


def made_up_corpus(rng, n_docs=60, words=120, vocabulary=400):
    """Random texts that copy pieces of each other, some with small edits."""
    pool = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(vocabulary)]
    docs = []
    for i in range(n_docs):
        text = [rng.choice(pool) for _ in range(rng.randrange(words))]
        for _ in range(rng.randrange(4) if docs else 0):
            other = rng.choice(docs)
            start = rng.randrange(len(other) + 1)
            piece = other[start : start + rng.randrange(10, 90)]
            if piece and rng.random() < 0.5:
                piece[rng.randrange(len(piece))] = "edit"
            at = rng.randrange(len(text) + 1)
            text[at:at] = piece
        docs.append(text)
    rows = [(3 * i, rng.choice([" ", "\n", "  "]).join(d), 1, "x") for i, d in enumerate(docs)]
    rows += [(1000, None, 1, "x"), (1001, "", 1, "x"), (1002, "same " * 300, 1, "x"), (1003, "same " * 90, 1, "x"), (1004, rows[5][1], 1, "x"), (1005, rows[5][1], 1, "x"), (1006, "ab" * 700, 1, "x")]
    return rows


def covered(n, window, hit):
    out = [False] * n
    for i in range(n - window + 1):
        if hit(i):
            out[i : i + window] = [True] * window
    return out


def earlier_windows(rows, window):
    first = {}
    texts = {d: (t or "").encode().split() for d, t, *_ in rows}
    for d in sorted(texts):
        for i in range(len(texts[d]) - window + 1):
            first.setdefault(tuple(texts[d][i : i + window]), d)
    for d, words in texts.items():
        gone = covered(len(words), window, lambda i: first[tuple(words[i : i + window])] < d)
        yield d, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()


def common_windows(rows, window):
    seen = defaultdict(int)
    texts = {d: (t or "").encode() for d, t, *_ in rows}
    for b in texts.values():
        for i in range(len(b) - window + 1):
            seen[b[i : i + window]] += 1
    for d, b in texts.items():
        gone = covered(len(b), window, lambda i: seen[b[i : i + window]] > 1)
        yield d, len(b), sum(gone), bytes(c for c, g in zip(b, gone) if not g)


@pytest.mark.parametrize("wide", [20_000, 1])
@pytest.mark.parametrize("seed", [1, 2])
def test_passages_of_earlier_documents(spark, monkeypatch, seed, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)
    rows = made_up_corpus(random.Random(seed))
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4), 12)
    assert sorted(map(tuple, found.collect())) == sorted(earlier_windows(rows, 12))


@pytest.mark.parametrize("wide", [20_000, 1])
@pytest.mark.parametrize("seed", [3, 4])
def test_bytes_found_anywhere_else(spark, monkeypatch, seed, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)
    rows = made_up_corpus(random.Random(seed))
    found = drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(4), 60).collect()
    got = sorted((r["doc_id"], r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), bytes(r["kept"])) for r in found)
    assert got == sorted(common_windows(rows, 60))


def test_segments_do_not_change_the_result(spark, monkeypatch):
    rows = made_up_corpus(random.Random(5))
    monkeypatch.setattr(repeats, "SEGMENT", 37)
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), 12)
    assert sorted(map(tuple, found.collect())) == sorted(earlier_windows(rows, 12))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(empty).count() == 0
    assert drop_repeated_bytes(empty).count() == 0


def test_automaton_knows_exactly_the_runs_added():
    rng = random.Random(6)
    automaton, runs = SuffixAutomaton(), set()
    for _ in range(30):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(12))]
        longest = [max((n for n in range(i + 2) if tuple(words[i + 1 - n : i + 1]) in runs or n == 0)) for i in range(len(words))]
        assert list(automaton.matches(words)) == longest
        automaton.add(words)
        runs |= {tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
