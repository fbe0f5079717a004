"""Exported tables read back as they were, whatever their fields hold."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logpulse.sources import log_files


def test_one_file_keeps_order_line_breaks_and_empty_fields(spark, tmp_path):
    paths = ["/a\nb", "/c\r\nd", '/say "hi", twice', "", None, " /spaced ", "/\u00fc"]
    rows = [(k, "2024-03-04 00:00:00", f"host{k}", "GET", p, 200, k) for k, p in enumerate(paths * 50)]
    table = spark.createDataFrame(rows, f"request_id long, {log_files.LOG_TABLE_SCHEMA}").repartition(7, "dest_path")
    path = log_files.export_single_csv(table, "request_id", log_files.LOG_TABLE_COLUMNS, str(tmp_path), "logs.csv")
    assert Path(path).read_text().startswith(",".join(log_files.LOG_TABLE_COLUMNS) + "\n")
    back = log_files.read_exported_table(spark, path).collect()
    assert [tuple(r) for r in back] == [(k + 1, *r[1:]) for k, r in enumerate(rows)]
    with pytest.raises(AnalysisException):  # an export is never replaced
        log_files.export_single_csv(table.limit(1), "request_id", log_files.LOG_TABLE_COLUMNS, str(tmp_path), "logs.csv")


def test_many_tasks_write_and_read_one_file(spark, tmp_path):
    paths = ['/a\nb"', "/c\r\nd", "/plain", "\n\n\n", "/e\r", '"', "", None, "/f\n" * 40]
    rows = [(k, None if k % 5 else "", f"host{k}", "GET", paths[k * k % 9], None, k) for k in range(900)]
    table = spark.createDataFrame(rows, f"request_id long, {log_files.LOG_TABLE_SCHEMA}").repartition(5, "dest_path")
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "1"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        path = log_files.export_single_csv(table, "request_id", log_files.LOG_TABLE_COLUMNS, str(tmp_path), "logs.csv")
        back = log_files.read_exported_table(spark, path)
        found = back.withColumn("task", F.spark_partition_id()).orderBy("position").collect()
    finally:
        for name in small:
            spark.conf.unset(name)
    assert [tuple(r)[:-1] for r in found] == [(k + 1, *r[1:]) for k, r in enumerate(rows)]
    assert len({r["task"] for r in found}) > 1
    none = log_files.export_single_csv(table.limit(0), "request_id", log_files.LOG_TABLE_COLUMNS, str(tmp_path), "none.csv")
    assert Path(none).read_text() == ",".join(log_files.LOG_TABLE_COLUMNS) + "\n"
    assert log_files.read_exported_table(spark, none).count() == 0
