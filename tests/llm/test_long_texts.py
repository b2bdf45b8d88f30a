"""A text with millions of blanks in a row, and one long word, pass every operator."""

import time

import pytest
from pyspark.sql import functions as F

from regulars.llm import jobs

GAP = 2_000_000
JOBS = [
    jobs.near_duplicate_groups, jobs.balanced_shards, jobs.repeated_passages, jobs.boilerplate_free_documents, jobs.judged_documents,
    jobs.repeated_bytes, jobs.mixed_documents, jobs.packed_documents, jobs.stored_tokens,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("long"))
    texts = ["a few words", "one" + " " * GAP + "two", "x" * GAP, "line\n" + "\t" * GAP + "\nline"]
    rows = [(i, t, "en", f"src{i}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_long_gaps_take_no_longer_than_other_texts(spark, folder, job):
    started = time.time()
    assert job(spark, folder).agg(F.count_distinct("doc_id")).first()[0] == 4
    assert time.time() - started < 60
