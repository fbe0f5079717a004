"""Bucketed traffic rollups aligned to each site's local midnight.

One shared rollup per site and local-midnight-aligned minute carries every
measure the bucket views need; coarser buckets (5, 15, 30, 60 minutes, a day)
are unions of those minutes, so the raw requests are aggregated once and the
wider views only re-aggregate the small rollup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse import config as C
from logpulse.functions import status as S
from logpulse.functions import timecols as T
from logpulse.operators.timeseries import fill_gaps
from logpulse.session import small_side


def with_site_offset(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach each site's ``site_offset_s`` (UTC offset of its log clock)."""
    offsets = sites.select("site_id", F.col("utc_offset_s").cast("long").alias("site_offset_s"))
    return requests.join(small_side(offsets), "site_id")


def local_minute_rollup(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and local-aligned minute: requests, bytes and status-class counts.

    Columns: ``site_id, site_offset_s, minute_s`` (epoch seconds of the bucket
    start), ``requests, bytes, errors, client_4xx, server_5xx, ok_2xx``.
    Untimed rows are left out.
    """
    r = with_site_offset(requests.where(F.col("ts").isNotNull()), sites)
    return r.groupBy("site_id", "site_offset_s", T.bucket_epoch("ts", 60, "site_offset_s").alias("minute_s")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.count_if(S.is_error("status")).alias("errors"),
        F.count_if(S.is_client_error("status")).alias("client_4xx"),
        F.count_if(S.is_server_error("status")).alias("server_5xx"),
        F.count_if(S.is_ok_2xx("status")).alias("ok_2xx"),
    )


def _rebucket(minute_s, width_s, offset_s):
    return F.floor((minute_s + offset_s) / width_s).cast("long") * width_s - offset_s


def rollup_by_width(rollup: DataFrame, widths_min: Sequence[int] = C.BUCKET_WIDTHS_MIN) -> DataFrame:
    """Re-aggregate the minute rollup into buckets of every width (sparse).

    Columns: ``site_id, width_min, bucket_start`` and the summed measures.
    """
    w = rollup.withColumn("width_min", F.explode(F.array(*[F.lit(int(x)) for x in widths_min])))
    width_s = F.col("width_min").cast("long") * 60
    b = _rebucket(F.col("minute_s"), width_s, F.col("site_offset_s"))
    return w.groupBy("site_id", "width_min", F.timestamp_seconds(b).alias("bucket_start")).agg(
        *[F.sum(m).alias(m) for m in ("requests", "bytes", "errors", "client_4xx", "server_5xx", "ok_2xx")]
    )


def requests_per_bucket(requests: DataFrame, sites: DataFrame, widths_min: Sequence[int] = C.BUCKET_WIDTHS_MIN) -> DataFrame:
    """Requests in every bucket from each site's first to last occupied one, per width."""
    sparse = rollup_by_width(local_minute_rollup(requests, sites), widths_min).withColumn(
        "width_s", F.col("width_min").cast("long") * 60
    )
    keys = ["site_id", "width_min", "width_s"]
    dense = fill_gaps(sparse.select(*keys, "bucket_start", "requests"), keys, "bucket_start", "width_s", ["requests"])
    return dense.select("site_id", "width_min", "bucket_start", "requests")


def bucket_summary(requests: DataFrame, sites: DataFrame, widths_min: Sequence[int] = C.BUCKET_WIDTHS_MIN) -> DataFrame:
    """Per site and width: total, buckets first to last, mean per bucket (empty ones count), peak, error %."""
    sparse = rollup_by_width(local_minute_rollup(requests, sites), widths_min)
    g = sparse.groupBy("site_id", "width_min").agg(
        F.sum("requests").alias("total"),
        ((T.epoch_s(F.max("bucket_start")) - T.epoch_s(F.min("bucket_start"))) / (F.first("width_min") * 60) + 1).cast("long").alias("buckets"),
        F.max("requests").alias("peak"),
        F.sum("errors").alias("_errors"),
    )
    return g.select(
        "site_id",
        F.col("width_min").cast("int").alias("width_min"),
        "total",
        "buckets",
        (F.col("total") / F.col("buckets")).alias("mean_per_bucket"),
        "peak",
        (100.0 * F.col("_errors") / F.col("total")).alias("error_pct"),
    )


def hourly_site_traffic(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Every local hour per site, first to last occupied: requests, bytes, 4xx, 5xx and 2xx; idle hours 0."""
    sparse = rollup_by_width(local_minute_rollup(requests, sites), (60,))
    measures = ["requests", "bytes", "client_4xx", "server_5xx", "ok_2xx"]
    dense = fill_gaps(sparse.select("site_id", "bucket_start", *measures), ["site_id"], "bucket_start", 3600, measures)
    return dense.withColumnRenamed("bucket_start", "hour_start")


def status_class_per_bucket(requests: DataFrame, sites: DataFrame, width_min: int = C.DEFAULT_BUCKET_MIN) -> DataFrame:
    """Requests per local-aligned bucket and status class ('1xx'..'5xx'), only where they occur."""
    r = with_site_offset(requests.where(F.col("ts").isNotNull() & F.col("status").isNotNull()), sites)
    b = T.bucket_start("ts", width_min * 60, "site_offset_s")
    return r.groupBy("site_id", b.alias("bucket_start"), S.status_digit_class("status").alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def daily_site_report(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and local calendar day: requests, bytes, error and 2xx shares, busiest second, mean rate."""
    r = with_site_offset(requests.where(F.col("ts").isNotNull()), sites)
    per_sec = r.groupBy("site_id", "site_offset_s", T.epoch_s("ts").alias("_s")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bytes").alias("b"),
        F.count_if(S.is_error("status")).alias("e"),
        F.count_if(S.is_ok_2xx("status")).alias("ok"),
    )
    day = F.date_from_unix_date(F.floor((F.col("_s") + F.col("site_offset_s")) / 86400).cast("int"))
    g = per_sec.groupBy("site_id", day.alias("local_date")).agg(
        F.sum("n").alias("requests"),
        F.sum("b").alias("bytes"),
        F.sum("e").alias("_e"),
        F.sum("ok").alias("_ok"),
        F.max("n").alias("peak_rps"),
    )
    return g.select(
        "site_id",
        "local_date",
        "requests",
        "bytes",
        (100.0 * F.col("_e") / F.col("requests")).alias("error_pct"),
        (100.0 * F.col("_ok") / F.col("requests")).alias("ok_2xx_pct"),
        "peak_rps",
        (F.col("requests") / 86400.0).alias("mean_rps"),
    )


def minute_counts(requests: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Dense per-UTC-minute request count and bytes per key, idle minutes 0."""
    sparse = (
        requests.where(F.col("ts").isNotNull())
        .groupBy(*keys, T.minute_of("ts").alias("minute"))
        .agg(F.count(F.lit(1)).alias("request_count"), F.sum("bytes").alias("bytes"))
    )
    return fill_gaps(sparse, keys, "minute", 60, ["request_count", "bytes"])


def busiest_clients(requests: DataFrame, sites: DataFrame, n: int = 10) -> DataFrame:
    """Per site and local calendar day, the ``n`` client hosts with the most requests.

    Counts requests, bytes and errors per (site, day, client) with partial
    aggregation, then keeps at most ``n`` clients per (site, day), ties broken
    by host name; rows without a client host are left out. ``share_pct`` is the
    client's share of the site's timed requests that day.
    """
    from pyspark.sql import Window

    r = with_site_offset(requests.where(F.col("ts").isNotNull()), sites)
    day = F.date_from_unix_date(F.floor((T.epoch_s("ts") + F.col("site_offset_s")) / 86400).cast("int")).alias("local_date")
    per_day = r.groupBy("site_id", day).agg(F.count(F.lit(1)).alias("_day_total"))
    g = (
        r.where(F.col("request_src").isNotNull())
        .groupBy("site_id", day, "request_src")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").alias("bytes"),
            F.count_if(S.is_error("status")).alias("errors"),
        )
    )
    w = Window.partitionBy("site_id", "local_date").orderBy(F.col("requests").desc(), F.col("request_src"))
    top = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return top.join(per_day, ["site_id", "local_date"]).select(
        "site_id", "local_date", "rank", "request_src", "requests", "bytes", "errors",
        (100.0 * F.col("requests") / F.col("_day_total")).alias("share_pct"),
    )
