"""From raw documents to packed training sequences.

Each stage reads what the one before kept, as a Parquet table, and calls one
operator of ``regulars.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import jobs, line_dedup, mixing, packing, quality, simhash
from regulars.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources repeat; ``n_chars`` follows the text."""
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target mixture; scarce sources repeat."""
    return mixing.mix(docs, jobs.mixture_levels(), jobs.WEIGHTS, jobs.BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and place every document in sequences of fixed length."""
    return packing.pack_documents(docs, jobs.PACK_TOKENS, with_ids=False)


STAGES = [
    ("quality_rules", quality_rules),
    ("drop_boilerplate_lines", drop_boilerplate_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
