"""The standard tables, stored as Parquet below one folder.

``sites``          site catalogue: site_id, host_name, utc_offset_s, last_scale_at
``access_lines``   raw log text: line_id, file_path, line_no, value
``requests``       collected, typed requests (see :data:`logpulse.schemas.COLLECTED_REQUEST`)
``metric_points``  per-minute agent reports: point_id, series_id, ts, request_count, bytes, reported_at
``metric_docs``    posted history documents: doc_id, series_id, sent_at, body
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (Parquet; filters and projections push down)."""
    return spark.read.parquet(table_path(data_dir, name))
