import random

import numpy as np

from regulars.llm import fingerprints, quality


def test_measures_by_hand():
    text = "one two  #three\nsame line\n\nsame line\n \u00a0x <b>"
    assert quality.measures(text) == (9, 33, 3, 1, 0)  # a no-break space is part of a word
    assert quality.measures(None) == (0, 0, 0, 0, 0)


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(40))]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
        assert quality.repeated_words(words, 5) == len(hit)


def test_jensen_shannon_ends():
    a, b = np.array([1, 2, 0]), np.array([0, 0, 5])
    assert quality.jensen_shannon(a, 3 * a) == 0 and quality.jensen_shannon(a, b) == 1


def prose(rng, n):
    """Made-up English: function words between invented ones."""
    common = quality.FUNCTION_WORDS["en"].split()
    return " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{chr(97 + i % 26)}{chr(97 + i % 7)}o" for i in range(n))


def test_odd_distributions_are_rejected_and_prose_is_kept(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 300), "en", 1) for i in range(30)]
    table = " ".join(f"{rng.randrange(10**6)} | $ {rng.random()}" for _ in range(150))
    names = " ".join(f"name{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    rows += [(100, table, "en", 1), (101, names, "en", 1), (102, names, "xx", 1), (103, names, None, 1), (104, None, "en", 1), (105, "too short", "en", 1), (106, "say it again and again please " * 9, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    out = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert all(out[i]["kept"] for i in range(30))
    assert [out[i]["kept"] for i in range(100, 107)] == [False, False, True, True, False, False, False]
    assert [out[i]["base_failed"] for i in range(100, 107)] == [False, False, False, False, True, True, True]
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in out.items() if r["kept"]}
    assert quality.judge_documents(docs.limit(0)).count() == 0


def test_symbol_junk_is_rejected_in_any_language(spark):
    # Made up for the test: prose with symbols after every word, and words in Cyrillic letters.
    rng = random.Random(4)
    junk = " ".join(f"{w}&&& {w}$$$" for w in prose(rng, 150).split())
    shouts = " ".join(f"{w.upper()}!!" for w in prose(rng, 150).split())
    cyrillic = " ".join("".join(chr(0x430 + rng.randrange(32)) for _ in range(rng.randrange(2, 9))) for _ in range(150))
    rows = [(i, prose(rng, 300), "en") for i in range(30)]
    rows += [(100 + i, text, lang) for i, (text, lang) in enumerate((t, g) for t in (junk, shouts, cyrillic, prose(rng, 300)) for g in (None, "xx"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert not any(r["base_failed"] for r in out.values())
    assert [out[i]["kept"] for i in range(100, 108)] == [False] * 4 + [True] * 4
    assert {r["doc_id"] for r in quality.keep_good_documents(docs).collect()} == {i for i, r in out.items() if r["kept"]}


def test_fingerprint_ignores_order_and_follows_edits():
    lines = [f"paragraph {i} has some words {i * i}".encode() for i in range(50)]
    whole = fingerprints.vector(lines)
    assert (fingerprints.vector(lines[::-1]) == whole).all()
    without = whole - fingerprints.vector(lines[7:8])
    assert (without == fingerprints.vector(lines[:7] + lines[8:])).all()
    assert (without + fingerprints.vector(lines[7:8]) == whole).all()
    assert (fingerprints.vector([*lines, lines[0]]) != whole).any()
    assert (fingerprints.decode(fingerprints.encode(whole)) == whole).all()


def test_likeness_grows_with_shared_text(spark):
    rng = random.Random(3)
    a, b = ([f"w{rng.randrange(5000)}" for _ in range(600)] for _ in range(2))
    rows = [(" ".join(a), " ".join(a[:n] + b[n:])) for n in (0, 200, 400, 600)] + [(None, ""), (" ", "x")]
    docs = spark.createDataFrame(rows, "a string, b string")
    pairs = docs.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    found = [r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect()]
    assert found[0] < 0.3 < found[1] + 0.15 < found[2] + 0.15 and found[3] == 1
    assert found[4] == 1 and found[5] == 0
