"""Agent metric reports as a stream, kept behind a 10-minute event-time watermark.

Reports arrive grouped by the minute they were received; a report is late,
and dropped, when its minute is older than (the latest minute reported in
earlier receive-minutes) minus the delay. A receive-minute may be spread over
several triggers. Kept reports are appended per micro-batch; the dense
per-minute series is built from them on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse import config as C
from logpulse import schemas
from logpulse.functions import timecols as T
from logpulse.operators.timeseries import dense_metric_series
from logpulse.streaming.epochs import EpochTables
from logpulse.streaming.watermark import LATEST, Latest, advance, batch_maxima, flag_late


class MetricPointCollector:
    """``foreachBatch`` handler: drop late reports, append the kept ones."""

    def __init__(self, spark: SparkSession, out_dir: str, delay_s: int = C.WATERMARK_DELAY_S):
        self.spark = spark
        self.tables = EpochTables(spark, out_dir)
        self.delay_s = delay_s

    def process(self, batch: DataFrame, epoch: int) -> None:
        df = batch.withColumn("_recv", T.bucket_epoch("reported_at", 60)).persist()
        try:
            latest = self.tables.read_epoch("state", LATEST, epoch - 1).first() or ()
            marks, latest = advance(Latest(*latest), batch_maxima(df, "_recv"), self.delay_s)
            kept = flag_late(df, marks, batch_col="_recv").where(~F.col("late") & ~F.col("untimed"))
            self.tables.write(kept.select(*schemas.METRIC_POINT_REPORT.fieldNames()), "kept", epoch)
            self.tables.write(self.spark.createDataFrame([latest], LATEST), "state", epoch)
        finally:
            df.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    def kept(self) -> DataFrame:
        return self.tables.read("kept", schemas.METRIC_POINT_REPORT).drop("epoch")

    def dense_series(self) -> DataFrame:
        """The kept reports as dense per-minute series (latest report per minute, gaps 0)."""
        return dense_metric_series(self.kept(), filled_flag="filled").select(
            "series_id", "ts", "request_count", "bytes", "filled"
        )
