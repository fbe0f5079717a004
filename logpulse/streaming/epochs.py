"""Small tables versioned by micro-batch (epoch) for ``foreachBatch`` jobs.

Every output of epoch ``n`` goes to ``<root>/<name>/epoch=<n>`` and is written
with overwrite, so a micro-batch replayed after a failure replaces its own
earlier attempt and nothing is counted twice. A job that carries state writes
it in every epoch and reads only the folder of the epoch before, so a
micro-batch opens the same number of files however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class EpochTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table, or the folder ``<table>/epoch=<n>``, has been written."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder(name)}/epoch={int(epoch)}")

    def read(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """All epochs of ``name`` (with an ``epoch`` column), optionally only those before ``before``."""
        full = StructType(list(schema.fields) + [StructField("epoch", LongType())])
        if not self.exists(name):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.folder(name))
        return df if before is None else df.where(F.col("epoch") < before)

    def read_epoch(self, name: str, schema: StructType, epoch: int | None) -> DataFrame:
        """The rows written in one epoch; none if it wrote nothing."""
        if epoch is None or not self.exists(f"{name}/epoch={int(epoch)}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder(name)}/epoch={int(epoch)}")
