"""Traffic-monitoring jobs over the collected ``requests`` table (and ``sites``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse import config as C
from logpulse.functions import estimates as E
from logpulse.functions import formatting as FMT
from logpulse.functions import status as S
from logpulse.functions import timecols as T
from logpulse.operators import buckets as B
from logpulse.operators import traffic as TR
from logpulse.session import prepare_session
from logpulse.sources.tables import load_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return load_table(spark, data_dir, "requests")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sites")


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose status marks a client or server error, all columns copied."""
    return TR.error_requests(_requests(spark, data_dir)).select(
        "request_id", "site_id", "request_src", "ts", "method", "dest_path", "status", "bytes"
    )


def status_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's status labelled Success, 4xx Client Error or 5xx Server Error."""
    return _requests(spark, data_dir).select("request_id", "status", S.status_type("status").alias("status_type"))


def status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's status labelled 2xx, 3xx, 4xx, 5xx or other."""
    return _requests(spark, data_dir).select("request_id", "status", S.status_class("status").alias("status_class"))


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log view's table with each request's local wall-clock time."""
    return TR.log_table(_requests(spark, data_dir))


def export_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log table as one CSV file in arrival order, named after the export time,
    and return the exported rows read back with their positions."""
    import datetime as dt

    from logpulse.session import scratch_path
    from logpulse.sources import log_files

    table = TR.log_table(_requests(spark, data_dir))
    name = dt.datetime.now(dt.timezone.utc).strftime("logs_%Y%m%d_%H%M%S.csv")
    path = log_files.export_single_csv(table, "request_id", log_files.LOG_TABLE_COLUMNS, scratch_path(spark, "log-export"), name)
    return log_files.read_exported_table(spark, path)


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: rows, 2xx share and mean response size."""
    return TR.log_summary(_requests(spark, data_dir))


def last_n_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the newest 5,000 requests by arrival order."""
    last = TR.last_n_by_arrival(_requests(spark, data_dir), C.LOG_VIEW_ROWS)
    return last.select("site_id", F.col("arrival_rank").cast("long").alias("arrival_rank"), "request_id", "ts", "status", "bytes")


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the newest 50 requests by arrival as terminal lines."""
    return TR.log_tail(_requests(spark, data_dir))


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the requests of the 60 seconds up to the site's latest request."""
    return TR.recent_requests(_requests(spark, data_dir)).select("request_id", "site_id", "ts", "status", "bytes")


def current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the dashboard's current request rate, bandwidth, errors, totals and estimates."""
    return TR.current_metrics(_requests(spark, data_dir))


def partial_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the current numbers that remain when a log source delivers no time, size or status."""
    requests = _requests(spark, data_dir)
    layouts = {"no_time": ("timestamp", "ts", "utc_offset_s"), "no_bytes": ("bytes",), "no_status": ("status",)}
    found = [TR.available_metrics(requests.drop(*missing)).select(F.lit(name).alias("layout"), "*") for name, missing in layouts.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def format_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the current bandwidth as a B/s, KB/s or MB/s label."""
    cur = TR.current_metrics(_requests(spark, data_dir))
    return cur.select("site_id", "bytes_per_s", FMT.bandwidth_label("bytes_per_s").alias("label"))


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the dashboard's metric tiles as display text."""
    cur = TR.current_metrics(_requests(spark, data_dir))
    return cur.select(
        "site_id",
        FMT.fixed("requests_per_s", 2).alias("rps_label"),
        FMT.bandwidth_label("bytes_per_s").alias("bandwidth_label"),
        F.concat(FMT.fixed("error_pct", 1), F.lit("%")).alias("error_label"),
        F.concat(F.col("errors").cast("string"), F.lit(" errors")).alias("errors_label"),
        FMT.thousands("total_requests").alias("total_label"),
    )


def estimate_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC minute with traffic, the CPU estimate from that minute's request rate."""
    r = TR.timed(_requests(spark, data_dir))
    g = r.groupBy("site_id", T.minute_of("ts").alias("minute")).agg(F.count(F.lit(1)).alias("requests"))
    return g.withColumn("cpu_est", E.estimate_cpu(F.col("requests"), 60))


def estimate_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the memory estimate from the number of rows held."""
    g = _requests(spark, data_dir).groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("mem_est", E.estimate_memory(F.col("rows")))


def requests_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, requests in every second from first to last, idle seconds 0."""
    return TR.dense_per_second(_requests(spark, data_dir)).select("site_id", "second", "requests")


def bytes_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, bytes in every second from first to last, idle seconds 0, also in KB."""
    d = TR.dense_per_second(_requests(spark, data_dir))
    return d.select("site_id", "second", "bytes", (F.col("bytes") / 1024.0).alias("kb"))


def request_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, last, mean (idle seconds included) and peak requests per second."""
    return TR.request_rate_summary(_requests(spark, data_dir))


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, last, mean and peak KB per second and total MB."""
    return TR.transfer_summary(_requests(spark, data_dir))


def status_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, second and status type, the observed request counts."""
    return TR.status_per_second(_requests(spark, data_dir))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, non-error, client-error and server-error counts and shares."""
    return TR.status_summary(_requests(spark, data_dir))


def status_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the per-second status-type counts as ordered series, success first."""
    return TR.status_series(_requests(spark, data_dir))


def utilization_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and dense second, estimated CPU and memory."""
    return TR.utilization_series(_requests(spark, data_dir))


def utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, current and mean estimated CPU and memory with bands."""
    return TR.utilization_summary(_requests(spark, data_dir))


def traffic_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitoring dashboard per site in one row."""
    return TR.dashboard_snapshot(_requests(spark, data_dir))


def requests_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, requests in every 1, 5, 15, 30 and 60 minute bucket, first to last, empty ones 0."""
    return B.requests_per_bucket(_requests(spark, data_dir), _sites(spark, data_dir))


def bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and bucket width, total, mean and peak per bucket and error share."""
    return B.bucket_summary(_requests(spark, data_dir), _sites(spark, data_dir))


def status_class_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, requests per five-minute bucket and status class."""
    return B.status_class_per_bucket(_requests(spark, data_dir), _sites(spark, data_dir))


def hourly_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and local hour, requests, bytes and status classes, idle hours 0."""
    return B.hourly_site_traffic(_requests(spark, data_dir), _sites(spark, data_dir))


def daily_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and local calendar day, traffic, error and 2xx shares and rates."""
    return B.daily_site_report(_requests(spark, data_dir), _sites(spark, data_dir))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, dense per-minute request counts and bytes, idle minutes 0."""
    return B.minute_counts(_requests(spark, data_dir))


def top_error_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC hour, the ten request paths with the most client and server errors."""
    return TR.top_error_paths(_requests(spark, data_dir), 10)


def busiest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and local day, the ten client hosts sending the most requests, with bytes and errors."""
    return B.busiest_clients(_requests(spark, data_dir), _sites(spark, data_dir), 10)
