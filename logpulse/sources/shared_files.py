"""Single files written by many tasks, each its own stretch.

Spark writes a table as many files. In a folder that all machines mount, tasks
copy these side by side into one file, so that neither one task nor one process
handles all of its bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.session import cpu_partitions

_LISTED = "path string, modificationTime timestamp, length long, content binary"


def list_parts(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The files below ``folder`` as ``source``, ``length`` and ``start``, the bytes of those before it by name.

    With ``key``, the column by which the folder is partitioned, each of its values counts on its own.
    """
    files = spark.read.format("binaryFile").schema(_LISTED + (f", {key} string" if key else "")).load(folder)
    keys = [key] if key else []
    before = Window.partitionBy(*keys).orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select(*keys, F.col("path").alias("source"), "length")
    return listed.withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)))


def copy_stretches(stretches: DataFrame) -> None:
    """Copy ``length`` bytes of ``source`` from ``skip`` on to ``target`` from ``start`` on, for each row.

    A target is made where it is missing and keeps its other bytes. All paths are
    absolute ones of a mounted folder, with or without ``file:``.
    """
    n = cpu_partitions(stretches.sparkSession)
    stretches.where("length > 0").repartition(n, "source").foreach(_copy)


def _copy(stretch: Row) -> None:
    source, target = (stretch[name].removeprefix("file:") for name in ("source", "target"))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(source, "rb") as read, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as write:
        read.seek(stretch["skip"])
        write.seek(stretch["start"])
        left = stretch["length"]
        while left:
            data = read.read(min(left, 1 << 20))
            if not data:
                raise EOFError(source)
            write.write(data)
            left -= len(data)
