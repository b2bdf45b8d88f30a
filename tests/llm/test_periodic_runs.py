"""Runs of repeated words against a scan over every period."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulars.llm import jobs, periodic_runs


def all_runs(words):
    """Every stretch in which words some distance apart are equal; of equal
    stretches, the one with the smallest distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng, depth):
    if not depth:
        return rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randrange(1, 14))
    inner = repetitive(rng, depth - 1)
    again = inner * rng.randrange(1, 6) + inner[: rng.randrange(len(inner) + 1)]
    return again + (repetitive(rng, depth - 1) if rng.random() < 0.6 else [])


@pytest.mark.parametrize("seed", range(8))
def test_runs_within_runs(seed):
    rng, total = random.Random(seed), 0
    for _ in range(100):
        words = repetitive(rng, rng.randrange(4))[:400]
        expected = all_runs(words)
        assert list(map(tuple, periodic_runs.find_runs(np.array([*words, 99])).tolist())) == expected
        total += len(expected)
    assert total


def test_texts_keep_the_first_period(spark):
    rng = random.Random(9)
    texts = [" \t".join(f"w{i}" for i in repetitive(rng, rng.randrange(4))) for _ in range(300)]
    long = " ".join(f"é{i % 70_000}" for i in range(250_000))
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", " \n ", "a " * 1_000_000, " " * 2_000_000, long])] + [(None, texts[0], "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == ["doc_id", "runs", "collapsed"]
    found = sorted(((r["doc_id"] is None, r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in out.collect()))
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        if len(words) == 1_000_000:
            runs = [(0, 1_000_000, 1)]
        elif len(words) == 250_000:
            runs = [(0, 250_000, 70_000)]
        else:
            runs = all_runs(words)
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        expected.append((i is None, i or 0, runs, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    assert found == sorted(expected)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_digest_shows_the_run_with_most_periods(spark):
    texts = ["a b " * 15 + "x " * 26 + "y", "a " * 30 + "b " * 30, "no runs"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = jobs.run_digests(docs).orderBy("doc_id").select("n_runs", "start", "length", "period", "exponent_milli", "collapsed_sha256").collect()
    assert [tuple(r)[:5] for r in out] == [(2, 30, 26, 1, 26000), (2, 0, 30, 1, 30000), (0, None, None, None, None)]
    assert out[1]["collapsed_sha256"] == spark.range(1).select(F.sha2(F.lit("a b"), 256)).first()[0]
