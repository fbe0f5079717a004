"""Raw log files in, delimited request tables out."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logpulse import schemas
from logpulse.functions import parsing as P
from logpulse.session import small_side, spread_rows
from logpulse.sources.shared_files import copy_stretches, list_parts


def drop_invalid_utf8(value: Column) -> Column:
    """Remove undecodable bytes: invalid sequences are dropped, valid text is untouched."""
    return F.when(F.is_valid_utf8(value), value).otherwise(
        F.regexp_replace(F.make_valid_utf8(value), "\ufffd", "")
    )


def number_lines(df: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Add 1-based ``line_no`` per file and a unique ascending ``line_id``.

    ``df`` must come straight from a text scan with ``_block`` (the split's
    start offset in its file) and ``_rid`` (``monotonically_increasing_id``)
    taken at the scan. Rows of one split are consecutive in ``_rid``, so the
    line number is the split's offset in its file plus the row's place in the
    split; only one small row per split is aggregated and joined back.
    """
    blocks = df.groupBy(file_col, "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = df.join(small_side(blocks.drop("_n")), [file_col, "_block"])
    return out.withColumn("line_no", F.col("_before") + F.col("_rid") - F.col("_first") + 1).withColumn(
        "line_id", F.col("_rid")
    ).drop("_block", "_rid", "_first", "_before")


def read_log_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read log text files into ``line_id, file_path, line_no, value``.

    One row per physical line (split on LF, CRLF or CR), blank lines kept.
    Invalid UTF-8 bytes are dropped and one trailing CR removed. ``file_path``
    is the URI the line came from, so the same reader serves local paths and
    any Hadoop file system (``hdfs://``, ``s3a://``, ``file://``).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    lines = number_lines(raw.withColumn("value", P.strip_trailing_cr(drop_invalid_utf8(F.col("value")))))
    return lines.select("line_id", "file_path", "line_no", "value")


def lines_from_table(access_lines: DataFrame) -> DataFrame:
    """The ``access_lines`` table as read lines: the same columns, one trailing CR removed.

    Parsing is CPU-bound, so an input stored in fewer splits than there are
    task slots is spread over all of them first.
    """
    return spread_rows(access_lines).select(
        "line_id", "file_path", "line_no", P.strip_trailing_cr("value").alias("value")
    )


# CSV dialect of the request exports: comma separated, header row, fields with a
# comma, quote or line break quoted, inner quotes doubled. Empty strings are
# written quoted ("") and nulls as an unquoted empty field; the reader maps the
# unquoted empty field to its null marker, so both read back unchanged.
# Spaces and control characters at the ends of a field are part of it.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "\u0000null\u0000",
}


def write_requests_csv(requests: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write the seven request columns as delimited text with a header, no index column.

    By default the target must not exist yet, so an existing folder is never replaced.
    """
    w = requests.select(*partition_by, *schemas.REQUEST_COLUMNS).write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_requests_csv(spark: SparkSession, path: str, schema: StructType = schemas.REQUEST) -> DataFrame:
    """Read a table written by :func:`write_requests_csv` with its declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


LOG_TABLE_COLUMNS = ("timestamp", "request_src", "method", "dest_path", "status", "bytes")
LOG_TABLE_SCHEMA = "timestamp string, request_src string, method string, dest_path string, status int, bytes bigint"


def export_single_csv(table: DataFrame, order: str, columns: Sequence[str], out_dir: str, name: str) -> str:
    """Write ``table`` in ``order`` as the one CSV file ``<out_dir>/<name>`` and return its path.

    In a mounted folder many tasks write the file, each a range of ``order``. Other
    stores take a file from one writer only: there a single task sorts and writes all rows.
    """
    folder = f"{out_dir}/_writing_{name}"
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        written = _write_in_ranges(table, order, columns, fs.makeQualified(path(folder)).toString(), fs)
    else:
        table.repartition(1).sortWithinPartitions(order).select(*columns).write.options(**CSV_WRITE_OPTIONS).csv(folder)
        written = fs.globStatus(path(f"{folder}/part-*"))[0].getPath()
    target = f"{out_dir}/{name}"
    if not fs.rename(written, path(target)):
        raise FileExistsError(target)
    return target


def _write_in_ranges(table: DataFrame, order: str, columns: Sequence[str], folder: str, fs):
    """Write the rows as parts below the new ``folder``, join these behind a header and return the whole file's path."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    rows = table.repartitionByRange(order).sortWithinPartitions(order).select(*columns)
    rows.write.options(**CSV_WRITE_OPTIONS | {"header": "false"}).csv(folder)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    out = fs.create(path(f"{folder}/header.csv"), False)  # by name before the parts
    out.write(bytearray(header.getvalue().encode()))
    out.close()
    whole = f"{folder}/whole/file.csv"
    copy_stretches(list_parts(spark, folder).withColumns({"skip": F.lit(0), "target": F.lit(whole)}))
    for part in fs.globStatus(path(f"{folder}/part-*")):  # made above, and now in the whole file
        fs.delete(part.getPath(), False)
    return path(whole)


def read_exported_table(spark: SparkSession, path: str, schema: str = LOG_TABLE_SCHEMA) -> DataFrame:
    """Read an exported file back with ``position`` = its 1-based row number after the header.

    Fields may hold line breaks, so rows are not lines: a line goes on with the row
    before it if an odd number of quotes stands before it in the file. Each split counts
    the quotes and rows of its own lines, and one small row per split tells the later ones.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_rid")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    here = Window.partitionBy("_block").orderBy("_rid")
    earlier, so_far = here.rowsBetween(Window.unboundedPreceding, -1), here.rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("_odd", quotes % 2)
    lines = lines.withColumn("_inside", F.coalesce(F.sum("_odd").over(earlier), F.lit(0)) % 2)
    # Rows begun up to each line, if the split begins outside quotes (0) or inside (1).
    lines = lines.withColumns({"_begun0": F.sum(1 - F.col("_inside")).over(so_far), "_begun1": F.sum("_inside").over(so_far)})

    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_block").agg(F.sum("_odd").alias("_odds"), F.max("_begun0").alias("_all0"), F.max("_begun1").alias("_all1"))
    splits = splits.withColumn("_split", F.coalesce(F.sum("_odds").over(before), F.lit(0)) % 2)
    begun = F.sum(F.when(F.col("_split") == 0, F.col("_all0")).otherwise(F.col("_all1"))).over(before)
    splits = splits.select("_block", "_split", F.coalesce(begun, F.lit(0)).alias("_before"))

    row = F.col("_before") + F.when(F.col("_split") == 0, F.col("_begun0")).otherwise(F.col("_begun1")) - 1  # the header is row 0
    lines = lines.join(F.broadcast(splits), "_block").withColumn("position", row)
    one_line = (F.col("_inside") == F.col("_split")) & (F.col("_odd") == 0)
    pieces = F.sort_array(F.collect_list(F.struct("_block", "_rid", "value")))["value"]
    longer = lines.where(~one_line).groupBy("position").agg(F.array_join(pieces, "\n").alias("value"))
    rows = lines.where(one_line).select("position", "value").unionByName(longer).where("position > 0")
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "header"} | {"lineSep": "\n"}
    return rows.orderBy("position").select("position", F.inline(F.array(F.from_csv("value", schema, options))))
