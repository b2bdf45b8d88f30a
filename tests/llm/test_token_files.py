"""Token files against the tokenizer itself, and what a filter on ids reads."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from regulars.llm import token_files


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_give_back_every_id_in_order(spark, tmp_path, plain):
    rng = random.Random(1)
    words = ["été", "run's", "42", "\n\n", "漢字", "<|endoftext|>", "word", "  "]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)]
    rows = [(i * 7, t, 0, "x") for i, t in enumerate([*texts, None, "", "word " * 50_000, " " * 2_000_000])] + [(None, "no id", 0, "x"), (7, texts[1], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, part string").repartition(5)
    token_files.write_tokens(docs, str(tmp_path / "out"))
    found = token_files.read_tokens(spark, str(tmp_path / "out"))
    out = sorted(found.collect(), key=lambda r: r["start"])
    sums = {r["start"]: r["ids_crc32"] for r in token_files.with_checksums(found).collect()}
    expected = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert [r["doc_id"] for r in out] == [r[0] for r in expected]
    start = 0
    for r, (_, text, _, _) in zip(out, expected):
        ids = [*plain(text), 2]
        assert r["ids"] == ids and (r["start"], r["n_tokens"]) == (start, len(ids))
        assert sums[start] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert token_files.with_checksums(token_files.read_tokens(spark, str(tmp_path / "none"))).count() == 0


def test_words_have_the_tokens_of_the_whole_text(plain, monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 50)
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), random.Random(2)
    signs = [" ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "\xa0", "a", "B", "é", "漢", "7", "'s", "'", "!?", ",", ".", "<|endoftext|>", "\u0301", "🙂"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randrange(30)))
        assert np.frombuffer(token_files.encode(text, path), np.int32).tolist() == plain(text), text


def test_filter_on_ids_skips_row_groups(spark, tmp_path):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    docs = spark.range(0, 40_000, 2).selectExpr("id AS doc_id", "'some text' AS text")
    token_files.write_tokens(docs, str(tmp_path / "many"))

    def rows_read(wanted):
        found = token_files.read_tokens(spark, str(tmp_path / "many")).where(wanted)
        found.collect()
        return found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scans
    try:
        assert rows_read("doc_id = 20000") == token_files.INDEX_ROWS
        assert rows_read("doc_id = 20001") == 0  # between two ids: only the Bloom filter can tell
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
