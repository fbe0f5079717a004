"""Continuous log ingest: raw lines in, typed requests and a quarantine out."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from logpulse.operators import parse as P
from logpulse.streaming.epochs import EpochTables


def parsed_requests(lines: DataFrame) -> DataFrame:
    """Typed request rows of the lines that match the grammar (stream or batch)."""
    df = P.with_path_parts(lines).drop("dataset")
    parsed = P.parse_access_log(df, with_time=True)
    return parsed.select(
        "line_id", "site_id", "request_src", "timestamp", "ts", "utc_offset_s",
        "method", "dest_path", "http_type", "status", "bytes",
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The lines that do not match, verbatim with their file and position."""
    return P.rejected_lines(lines).select("line_id", "file_path", "line_no", "value")


def start_ingest(
    lines: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> list[StreamingQuery]:
    """Start the two append-only file-sink queries; each is exactly-once with its checkpoint."""
    out = []
    for df, path, name in ((parsed_requests(lines), table_dir, "requests"), (quarantined_lines(lines), quarantine_dir, "quarantine")):
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint_dir}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        out.append(w.start())
    return out


class RequestLoad:
    """Append a stream's rows to a table, with a ledger of what each micro-batch brought.

    Table and ledger are written per micro-batch and replaced if it runs again,
    so neither a restart nor a replay loses or repeats rows of the totals.
    """

    LEDGER = StructType([StructField("rows_in_batch", LongType()), StructField("seconds", DoubleType())])

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.tables = EpochTables(spark, out_dir)

    def process(self, batch: DataFrame, epoch: int) -> None:
        began, seen = time.monotonic(), Observation("loaded")
        self.tables.write(batch.observe(seen, F.count(F.lit(1)).alias("rows")), "rows", epoch)
        entry = self.spark.createDataFrame([(seen.get["rows"], time.monotonic() - began)], self.LEDGER)
        self.tables.write(entry, "ledger", epoch)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    def progress(self) -> DataFrame:
        """Per micro-batch: its rows, and rows, run time and rows per second from the first one on."""
        so_far = Window.orderBy("epoch")  # one small row per micro-batch
        totals = self.tables.read("ledger", self.LEDGER).select(
            F.col("epoch").alias("batch_id"), "rows_in_batch",
            F.sum("rows_in_batch").over(so_far).alias("rows_so_far"), F.sum("seconds").over(so_far).alias("run_time_s"),
        )
        return totals.withColumn("rows_per_s", F.try_divide("rows_so_far", "run_time_s"))
