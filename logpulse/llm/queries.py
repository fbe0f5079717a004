"""The corpus operators applied to the standard tables with production parameters.

Each function takes the session and the folder that holds the tables
(``documents``, ``pages``, ``benchmark``) and returns the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import (
    balanced_shards,
    collocations,
    decontaminate,
    host_rules,
    license_digests,
    quality_model,
    repeated_text,
    secret_scan,
    shingle_join,
    url_model,
)
from logpulse.llm.piece_codec import decoded, encoded
from logpulse.llm.tables import text_session
from logpulse.llm.token_counts import token_count
from logpulse.llm.vocabulary import Vocabulary
from logpulse.sources.tables import load_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(text_session(spark), data_dir, name)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document, and whether it and its host pass."""
    judged = host_rules.judge_documents(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *host_rules.MEASURES, "base_failed", "kept")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the least id of its group of near duplicates."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with the rule or model verdict."""
    judged = url_model.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets: counts of the base kinds, their digest, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secret_scan.BASE_KINDS),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text or notice in the documents."""
    return license_digests.find_licenses(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of tokens of its whole text."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), Vocabulary.load()).alias("n_tokens"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality, its toxicity and whether to keep it."""
    return quality_model.classify(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "quality", "toxicity", "keep")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives the text back."""
    vocabulary = Vocabulary.load()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", encoded(F.col("text"), vocabulary).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", decoded(F.col("ids"), vocabulary).eqNullSafe(F.col("text")).alias("restored")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also edited."""
    return decontaminate.find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes and more that occur more than once."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_text.without_repeats(docs, keep_first=False)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal size; copies of a text stand together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies")
    )
    placed = balanced_shards.into_shards(docs, 24, size="size", group="copies")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to five words."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
