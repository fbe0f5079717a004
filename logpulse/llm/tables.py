"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.session import checkpoint_root, prepare_session

TEXTS_PER_BATCH = 2000


def text_session(spark: SparkSession) -> SparkSession:
    """Prepare the session for jobs on long texts: few rows at a time go to Python workers.

    Spark's default of 10,000 rows suits numbers; as many texts and their
    working copies would fill an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return prepare_session(spark)


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it without lineage.

    The copy is on storage that all executors share, so it survives the loss of
    any of them, and later steps read it instead of computing it again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
