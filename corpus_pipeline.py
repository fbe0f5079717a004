"""Turn the raw ``documents`` table into token ids for training.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables, and returns a DataFrame. All but the last return documents: the
same columns, fewer or cleaner rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import decontaminate, host_rules, secret_scan, shingle_join
from logpulse.llm.piece_codec import encoded
from logpulse.llm.tables import fresh_name, settled, text_session
from logpulse.llm.vocabulary import Vocabulary
from logpulse.session import scratch_path, small_side
from logpulse.sources.tables import load_table, table_path


def _with_row_name(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that names each row by its id and text, and that column.

    Ids may be missing or repeated; a verdict on one text must not strike another.
    """
    name = fresh_name(docs, "row_name")
    return docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("content"))), name


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules, and those of hosts where most do."""
    text_session(spark)
    return host_rules.judge_documents(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the least id; of repeated rows, one."""
    named, row = _with_row_name(docs)
    groups = settled(shingle_join.near_duplicates(named, id=row))
    others = groups.where(F.col(row) != F.col("component_id")).select(row).distinct()
    kept = named.join(small_side(others), row, "left_anti")
    repeated = groups.groupBy(row).count().where("count > 1").select(row)
    if not repeated.isEmpty():
        again = small_side(repeated)
        kept = kept.join(again, row, "left_anti").unionByName(kept.join(again, row, "left_semi").dropDuplicates([row]))
    return kept.select(docs.columns)


def drop_test_material(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    named, row = _with_row_name(docs)
    found = settled(decontaminate.find_test_items(named, load_table(spark, data_dir, "benchmark"), id=row).select(row).distinct())
    return named.join(small_side(found), row, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    clean = secret_scan.find_secrets(docs).withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, language, source and piece ids."""
    return docs.select("doc_id", "lang", "source", encoded(F.col("text"), Vocabulary.load()).alias("ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_test_material),
    ("secrets", hide_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each result is stored, so a lost executor costs no more than one stage."""
    text_session(spark)
    path = table_path(data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, spark.read.parquet(path), data_dir)
        path = f"{folder}/{number}"
        result.write.parquet(path)
    return spark.read.parquet(path)
