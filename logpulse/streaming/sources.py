"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse import schemas


def _stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collected requests as they are uploaded (one file per upload batch, in order)."""
    return _stream(spark, schemas.COLLECTED_REQUEST, path, max_files_per_trigger)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines (``line_id, file_path, line_no, value``) as they are uploaded."""
    return _stream(spark, schemas.LOG_LINE, path, max_files_per_trigger)


def metric_point_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Agent metric reports as they arrive."""
    return _stream(spark, schemas.METRIC_POINT_REPORT, path, max_files_per_trigger)
