"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven-column request table written by the converter, in output order.
REQUEST_COLUMNS = ("request_src", "timestamp", "method", "dest_path", "http_type", "status", "bytes")

REQUEST = StructType(
    [
        StructField("request_src", StringType()),
        StructField("timestamp", StringType()),
        StructField("method", StringType()),
        StructField("dest_path", StringType()),
        StructField("http_type", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes", LongType()),
    ]
)

LOG_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

# Typed requests as a log collector delivers them.
COLLECTED_REQUEST = StructType(
    [
        StructField("request_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("site_id", StringType()),
        StructField("request_src", StringType()),
        StructField("timestamp", StringType()),
        StructField("ts", TimestampType()),
        StructField("utc_offset_s", IntegerType()),
        StructField("method", StringType()),
        StructField("dest_path", StringType()),
        StructField("http_type", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes", LongType()),
    ]
)

METRIC_POINT = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("request_count", LongType()),
        StructField("bytes", LongType()),
    ]
)

RECOMMENDATION = StructType(
    [
        StructField("action", StringType()),
        StructField("reason", StringType()),
        StructField("suggested_instances", LongType()),
        StructField("predicted_load_avg", DoubleType()),
        StructField("is_anomaly", BooleanType()),
        StructField("estimated_hourly_cost", DoubleType()),
    ]
)

FORECAST = StructType([StructField("forecast", ArrayType(DoubleType()))])

# Per-minute agent reports.
METRIC_POINT_REPORT = StructType(
    [
        StructField("point_id", LongType()),
        StructField("series_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("request_count", LongType()),
        StructField("bytes", LongType()),
        StructField("reported_at", TimestampType()),
    ]
)
