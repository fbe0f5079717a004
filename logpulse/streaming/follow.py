"""Follow log files while servers are still writing them.

Spark's file stream takes each file once, so it suits finished uploads, not
files that grow. The follower keeps how many lines of each file are done. A
round lists the files, reads those that have grown, and adds their new lines:
parsed ones to the request table, the others to the quarantine, both with file
and line number.

A line counts once its line feed is there. The reader does not show line feeds,
but the bytes of all lines with one feed each tell whether the last line ends
within the file's listed size; if not, it waits for the next round. So it plays
no part where a write ends or whether a file grows while it is read.

A round writes under its own number and the line counts last. If it dies, the
next one starts from the same counts and replaces what it left.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logpulse import schemas
from logpulse.functions import parsing
from logpulse.operators import parse
from logpulse.session import small_side
from logpulse.sources.log_files import drop_invalid_utf8, number_lines
from logpulse.streaming.epochs import EpochTables

_PLACE = [StructField("file_path", StringType()), StructField("line_no", LongType())]
REQUESTS = StructType([*_PLACE, *schemas.REQUEST.fields, StructField("ts", TimestampType())])
QUARANTINE = StructType([*_PLACE, StructField("value", StringType())])
DONE = StructType([StructField("uri", StringType()), StructField("size", LongType()), StructField("lines", LongType())])
_ROUNDS = StructType([StructField("finished", TimestampType())])
_BYTE_ORDER_MARK = 3  # bytes that the reader leaves out at the start of a file


class LogFollower:
    """Parses the finished lines of all files below ``folder`` (``pattern`` chooses by name), each once."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.log"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pattern = pattern
        self.tables = EpochTables(spark, out_dir)

    def poll(self) -> bool:
        """One round; whether any file had grown."""
        last = self.tables.read("rounds", _ROUNDS).agg(F.max("epoch")).first()[0]
        done = self.tables.read_epoch("done", DONE, last)
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", self.pattern)
        listed = files.load(self.folder).select(F.col("path").alias("uri"), F.col("length").alias("listed"))
        grown = listed.join(done, "uri", "left").where("listed > coalesce(size, 0)")
        paths = [r["uri"] for r in grown.select("uri").collect()]  # names of the files being written now
        if not paths:
            return False
        epoch = 0 if last is None else last + 1
        lines = self._numbered(paths).persist()
        try:
            ends = F.sum(F.octet_length("value") + 1)
            files = lines.groupBy("uri").agg(F.count("*").alias("all"), ends.alias("bytes"), F.first("size").alias("size"))
            whole = F.col("bytes").isin([F.col("size"), F.col("size") - _BYTE_ORDER_MARK])
            files = files.select("uri", "size", (F.col("all") - F.when(whole, 0).otherwise(1)).alias("lines"))
            files = files.join(done.select("uri", F.col("lines").alias("before")), "uri", "left").persist()
            span = small_side(files.select("uri", F.coalesce("before", F.lit(0)).alias("before"), "lines"))
            new = lines.join(span, "uri").where("line_no > before and line_no <= lines")
            new = new.select(self._short_path().alias("file_path"), "line_no", parsing.strip_trailing_cr(drop_invalid_utf8(F.col("value"))).alias("value"))
            self.tables.write(parse.parse_access_log(new, with_time=True).select(*REQUESTS.fieldNames()), "requests", epoch)
            self.tables.write(parse.rejected_lines(new).select(*QUARANTINE.fieldNames()), "quarantine", epoch)
            others = done.join(files.select("uri"), "uri", "left_anti")
            self.tables.write(files.select(*DONE.fieldNames()).unionByName(others), "done", epoch)
            self.tables.write(self.spark.range(1).select(F.current_timestamp().alias("finished")), "rounds", epoch)
            files.unpersist()
        finally:
            lines.unpersist()
        return True

    def follow(self, every_s: float = 30.0, rounds: int | None = None) -> None:
        """Poll again and again, for ever or ``rounds`` times."""
        while rounds is None or rounds > 0:
            if not self.poll():
                time.sleep(every_s)
            rounds = None if rounds is None else rounds - 1

    def _numbered(self, paths: list[str]) -> DataFrame:
        raw = self.spark.read.option("lineSep", "\n").text(paths).select(
            "value",
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
        )
        return number_lines(raw, "uri").drop("line_id")

    def _short_path(self) -> F.Column:
        """The file's path below the followed folder."""
        name = self.folder.split("://")[-1].rstrip("/").split("/")[-1]
        return F.substring_index("uri", f"/{name}/", -1)

    def _finished(self, name: str, schema: StructType) -> DataFrame:
        last = self.tables.read("rounds", _ROUNDS).agg(F.max("epoch")).first()[0]
        return self.tables.read(name, schema).where(F.col("epoch") <= F.lit(last)).drop("epoch")

    def requests(self) -> DataFrame:
        """The parsed lines of all finished rounds."""
        return self._finished("requests", REQUESTS)

    def quarantine(self) -> DataFrame:
        """The rejected lines of all finished rounds."""
        return self._finished("quarantine", QUARANTINE)
