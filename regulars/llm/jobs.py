"""The operators applied to the tables of a folder.

Each job takes ``(spark, folder)``, reads whole tables and returns a row for each
document, or for each of its pieces or passes.  Most texts come back as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import line_dedup, mixing, packing, periodic_runs, quality, sharding, simhash, substring_dedup, suffix_dedup, token_files
from regulars.session import run_folder
from regulars.sources.tables import table_path

SHARDS = 8
PACK_TOKENS = 2048
SHINGLE_WORDS, MAX_BITS = 3, 2

# Which sources make up a domain; all others are "web".
DOMAINS = {"reference": ["src1", "src2", "src3", "src4"], "books": ["src5", "src6", "src7"]}
# Target weights among siblings.  Nodes not listed weigh their size to the power 0.7.
WEIGHTS = {("reference",): 3.0, ("books",): 2.0, ("web",): 5.0}
# Asking for more tokens than there are repeats scarce sources and keeps common ones nearly whole.
BUDGET = 1.5


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, folder), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_documents(documents(spark, folder), shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that an
    earlier document has."""
    cut = substring_dedup.drop_repeated_passages(documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources repeat."""
    cleaned = line_dedup.drop_boilerplate(documents(spark, folder), removed="n_removed")
    return cleaned.select("doc_id", "n_removed", "text")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge_documents(documents(spark, folder))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "character_distance", "word_distance")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without any passage of 400 bytes or more that
    the corpus has twice, as digest and as bytes."""
    cut = suffix_dedup.drop_repeated_bytes(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "kept")


def mixture_levels() -> dict[str, Column]:
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture, one row for each pass that has them."""
    mixed = mixing.mix(documents(spark, folder), mixture_levels(), WEIGHTS, BUDGET, epoch="epoch")
    return mixed.select("doc_id", "epoch", mixture_levels()["domain"].alias("domain"), "lang", "source", mixing.estimated_tokens().alias("tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), PACK_TOKENS, with_ids=False)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place among all token ids, and their checksum, as read back
    from the token files that this job writes."""
    files = run_folder(spark, "token_files")
    token_files.write_tokens(documents(spark, folder), files)
    return token_files.with_checksums(token_files.read_tokens(spark, files))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its runs of repeated words: their number, the one with most
    periods, and digests of all runs and of the text without the repeats."""
    found = periodic_runs.collapse_runs(docs)
    by_periods = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r["length"].alias("length")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("*", F.array_max(by_periods).alias("best"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.early")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
