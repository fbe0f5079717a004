"""Load uploaded requests into a clean table that holds each request once.

A collector that got no answer sends its upload again, so copies of a request
may arrive in the same upload batch, in a later one, or after a restart. The
clean table is stored by ranges of request ids. Ids ascend with arrival, so a
micro-batch touches few ranges and is compared only with what is stored there:
the work of a micro-batch does not grow with the table.

Everything a micro-batch writes carries its number and is replaced if it runs
again, and it is compared only with earlier micro-batches. A crash at any point
therefore leaves neither copies nor gaps, in the table or in the ledger.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from logpulse import schemas
from logpulse.streaming.epochs import EpochTables

IDS_PER_RANGE = 100_000_000

_LEDGER = StructType([StructField(name, LongType()) for name in ("batch_id", "rows", "loaded")])
_RUNS = StructType([StructField("rows", LongType()), StructField("seconds", DoubleType())])


class CleanLoad:
    """``foreachBatch`` handler: adds the requests that are new, and accounts for every row that arrived."""

    def __init__(self, spark: SparkSession, out_dir: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark = spark
        self.tables = EpochTables(spark, out_dir)
        self.ids_per_range = ids_per_range

    def process(self, batch: DataFrame, epoch: int) -> None:
        began = time.monotonic()
        batch = batch.withColumn("id_range", F.floor(F.col("request_id") / self.ids_per_range)).persist()
        others = [name for name in batch.columns if name != "request_id"]
        # Of copies in one micro-batch the one that arrived first counts.
        first = batch.groupBy("request_id").agg(F.min_by(F.struct(*others), "batch_id").alias("r")).select("request_id", "r.*")
        new = first.join(self._stored_ids(batch, epoch), "request_id", "left_anti").persist()
        try:
            stored = new.withColumn("epoch", F.lit(epoch)).write.partitionBy("id_range", "epoch").mode("overwrite")
            stored.option("partitionOverwriteMode", "dynamic").parquet(self.tables.folder("requests"))
            arrived = batch.groupBy("batch_id").agg(F.count("*").alias("rows"))
            loaded = new.groupBy("batch_id").agg(F.count("*").alias("loaded"))
            ledger = arrived.join(loaded, "batch_id", "left").select("batch_id", "rows", F.coalesce("loaded", F.lit(0)).alias("loaded"))
            self.tables.write(ledger, "ledger", epoch)
            run = self.spark.createDataFrame([(batch.count(), time.monotonic() - began)], _RUNS)
            self.tables.write(run, "runs", epoch)
        finally:
            new.unpersist()
            batch.unpersist()

    def _stored_ids(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Ids stored by earlier micro-batches in the ranges that ``batch`` touches."""
        ranges = [f"requests/id_range={r[0]}" for r in batch.select("id_range").distinct().collect()]
        folders = [self.tables.folder(name) for name in ranges if self.tables.exists(name)]
        schema = "request_id long, id_range long, epoch long"
        if not folders:
            return self.spark.createDataFrame([], schema).select("request_id")
        stored = self.spark.read.schema(schema).option("basePath", self.tables.folder("requests")).parquet(*folders)
        return stored.where(F.col("epoch") < epoch).select("request_id")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    def requests(self) -> DataFrame:
        """The clean table as of the last finished micro-batch."""
        if not self.tables.exists("requests"):
            return self.spark.createDataFrame([], schemas.COLLECTED_REQUEST)
        finished = self.tables.read("runs", _RUNS).agg(F.max("epoch")).first()[0]
        schema = StructType([*schemas.COLLECTED_REQUEST.fields, StructField("id_range", LongType()), StructField("epoch", LongType())])
        stored = self.spark.read.schema(schema).parquet(self.tables.folder("requests"))
        return stored.where(F.col("epoch") <= F.lit(finished)).drop("id_range", "epoch")

    def ledger(self) -> DataFrame:
        """Per upload batch: rows that arrived, those added, the copies left out, and the rows so far."""
        batches = self.tables.read("ledger", _LEDGER).groupBy("batch_id").agg(F.sum("rows").alias("rows"), F.sum("loaded").alias("loaded"))
        so_far = Window.orderBy("batch_id")  # one small row per upload batch
        return batches.select(
            "batch_id", "rows", "loaded", (F.col("rows") - F.col("loaded")).alias("duplicates"), F.sum("rows").over(so_far).alias("rows_so_far")
        )

    def speed(self) -> DataFrame:
        """Rows, run time and rows per second of all micro-batches together."""
        total = self.tables.read("runs", _RUNS).agg(F.sum("rows").alias("rows"), F.sum("seconds").alias("run_time_s"))
        return total.withColumn("rows_per_s", F.try_divide("rows", "run_time_s"))
