"""Traffic-monitoring operators over typed requests.

Input is a request table with at least ``ts`` (UTC instant, may be null),
``status`` and ``bytes`` plus the key columns (``site_id`` by default).
Every operator groups by the keys, so one call serves any number of sites.

Scale notes: all rollups aggregate with map-side partial aggregation, so a hot
site (a third of all rows) costs no more than any other at the shuffle. The
list of the last 60 seconds joins each row to its key's anchor time; the anchor
table has one row per key and is broadcast only after its size is checked.
Per-second summaries are computed from the sparse per-second rollup with
closed forms for idle seconds, so only the jobs that return dense series
build a spine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse import config as C
from logpulse.functions import estimates as E
from logpulse.functions import status as S
from logpulse.functions import timecols as T
from logpulse.operators.ranking import first_rows
from logpulse.operators.timeseries import fill_gaps
from logpulse.session import small_side

KEYS = ("site_id",)


def timed(requests: DataFrame) -> DataFrame:
    """Rows with an event time."""
    return requests.where(F.col("ts").isNotNull())


def error_requests(requests: DataFrame) -> DataFrame:
    """Rows whose status text starts with 4 or 5 (client or server errors)."""
    return requests.where(S.is_error("status"))


def per_second(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sparse per-second rollup: ``second``, ``requests``, ``bytes``, ``errors`` for occupied seconds."""
    return (
        timed(requests)
        .groupBy(*keys, T.second_of("ts").alias("second"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").alias("bytes"),
            F.count_if(S.is_error("status")).alias("errors"),
        )
    )


def dense_per_second(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every second from each key's first to last timed second; idle seconds 0."""
    return fill_gaps(per_second(requests, keys), keys, "second", 1, ["requests", "bytes", "errors"])


def second_summary(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key, summaries of the dense per-second series without building it.

    ``span_s`` seconds from first to last timed second; ``active_s`` occupied
    ones; ``last_requests``/``last_bytes`` of the last second; ``total_requests``,
    ``total_bytes``; ``peak_requests`` and ``peak_bytes`` over the dense series
    (idle seconds count as 0); ``cpu_sum`` of the per-second CPU estimate over
    occupied seconds.
    """
    ps = per_second(requests, keys).withColumn("_s", T.epoch_s("second"))
    agg = ps.groupBy(*keys).agg(
        (F.max("_s") - F.min("_s") + 1).alias("span_s"),
        F.count(F.lit(1)).alias("active_s"),
        F.max_by("requests", "_s").alias("last_requests"),
        F.max_by("bytes", "_s").alias("last_bytes"),
        F.sum("requests").alias("total_requests"),
        F.sum("bytes").alias("total_bytes"),
        F.max("requests").alias("peak_requests"),
        F.max("bytes").alias("_peak_bytes"),
        F.sum(E.estimate_cpu(F.col("requests"), 1)).alias("cpu_sum"),
    )
    idle = F.col("span_s") > F.col("active_s")
    return agg.withColumn(
        "peak_bytes", F.when(idle, F.greatest("_peak_bytes", F.lit(0))).otherwise(F.col("_peak_bytes"))
    ).drop("_peak_bytes")


def request_rate_summary(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Last, mean (idle seconds included) and peak requests per second."""
    s = second_summary(requests, keys)
    return s.select(
        *keys,
        "span_s",
        F.col("last_requests").alias("last_rps"),
        (F.col("total_requests") / F.col("span_s")).alias("mean_rps"),
        F.col("peak_requests").alias("peak_rps"),
    )


def transfer_summary(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Last, mean and peak KB per second over the dense series, and total MB."""
    s = second_summary(requests, keys)
    return s.select(
        *keys,
        "span_s",
        (F.col("last_bytes") / 1024.0).alias("last_kbps"),
        (F.col("total_bytes") / 1024.0 / F.col("span_s")).alias("mean_kbps"),
        (F.col("peak_bytes") / 1024.0).alias("peak_kbps"),
        (F.col("total_bytes") / 1048576.0).alias("total_mb"),
    )


def utilization_series(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per dense second: CPU from that second's requests, memory from its position."""
    d = fill_gaps(per_second(requests, keys), keys, "second", 1, ["requests"], position="position")
    pos = F.col("position")
    return d.select(
        *keys,
        "second",
        "position",
        "requests",
        E.estimate_cpu(F.col("requests"), 1).alias("cpu_est"),
        _series_memory(pos).alias("mem_est"),
    )


def _series_memory(position: Column) -> Column:
    mb = F.lit(C.BASE_MEMORY_MB) + F.lit(C.SERIES_ROWS_PER_POSITION) * position * F.lit(C.MEMORY_KB_PER_ROW) / F.lit(1024.0)
    return F.least(F.greatest(mb / F.lit(C.TOTAL_MEMORY_MB) * F.lit(100.0), F.lit(0.0)), F.lit(100.0))


def utilization_summary(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Current (last second) and mean CPU and memory of the dense series, with bands."""
    s = second_summary(requests, keys)
    cur_cpu = E.estimate_cpu(F.col("last_requests"), 1)
    avg_cpu = (F.col("cpu_sum") + (F.col("span_s") - F.col("active_s")) * C.BASE_CPU_PCT) / F.col("span_s")
    cur_mem = _series_memory(F.col("span_s"))
    return s.select(
        *keys,
        cur_cpu.alias("current_cpu"),
        avg_cpu.alias("avg_cpu"),
        E.utilisation_band(cur_cpu).alias("cpu_band"),
        cur_mem.alias("current_mem"),
        E.mean_series_memory(F.col("span_s")).alias("avg_mem"),
        E.utilisation_band(cur_mem).alias("mem_band"),
    )


def status_per_second(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sparse count per second and status type (only observed pairs)."""
    return (
        timed(requests)
        .groupBy(*keys, T.second_of("ts").alias("second"), S.status_type("status").alias("status_type"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def status_series(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The status-type counts as three time-ordered series, success first; empty types omitted."""
    sps = status_per_second(requests, keys).withColumn("series_rank", S.status_type_rank("status_type"))
    w = Window.partitionBy(*keys, "series_rank").orderBy("second")
    return sps.withColumn("position", F.row_number().over(w).cast("long")).select(
        *keys, "series_rank", "status_type", "position", "second", "requests"
    )


def status_summary(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Counts and shares of non-error, client-error and server-error rows (all rows)."""
    agg = requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(S.is_client_error("status")).alias("client_4xx"),
        F.count_if(S.is_server_error("status")).alias("server_5xx"),
    )
    tot = F.col("total")
    return agg.select(
        *keys,
        "total",
        (tot - F.col("client_4xx") - F.col("server_5xx")).alias("non_error"),
        "client_4xx",
        "server_5xx",
        (100.0 * (tot - F.col("client_4xx") - F.col("server_5xx")) / tot).alias("non_error_pct"),
        (100.0 * F.col("client_4xx") / tot).alias("client_4xx_pct"),
        (100.0 * F.col("server_5xx") / tot).alias("server_5xx_pct"),
        (100.0 * (F.col("client_4xx") + F.col("server_5xx")) / tot).alias("error_pct"),
    )


def recent_requests(requests: DataFrame, keys: Sequence[str] = KEYS, window_s: int = C.SNAPSHOT_WINDOW_S) -> DataFrame:
    """Timed rows within ``window_s`` seconds before their key's latest time, both ends included.

    Adds ``anchor`` (the key's latest ``ts``). A table without a time column
    gives the last ``window_s`` rows of each key by arrival instead.
    """
    if "ts" not in requests.columns:
        return last_n_by_arrival(requests, window_s, keys, "_rank").drop("_rank")
    t = timed(requests)
    anchors = t.groupBy(*keys).agg(F.max("ts").alias("anchor"))
    j = t.join(small_side(anchors), list(keys))
    lo = F.unix_micros("anchor") - F.lit(window_s * 1_000_000)
    return j.where(F.unix_micros("ts") >= lo)


def available_metrics(requests: DataFrame, keys: Sequence[str] = KEYS, window_s: int = C.SNAPSHOT_WINDOW_S) -> DataFrame:
    """The dashboard's current rates for a table that may lack its time, size or status column.

    What needs a missing column is 0. ``log_columns`` names the columns that the
    log view can show.
    """
    recent = recent_requests(requests, keys, window_s).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("recent_requests"),
        F.coalesce(F.sum("bytes" if "bytes" in requests.columns else F.lit(0)), F.lit(0)).alias("_bytes"),
        F.count_if(S.is_error("status") if "status" in requests.columns else F.lit(False)).alias("errors"),
    )
    return recent.select(
        *keys,
        "recent_requests",
        (F.col("recent_requests") / float(window_s)).alias("requests_per_s"),
        (F.col("_bytes") / float(window_s)).alias("bytes_per_s"),
        "errors",
        (100.0 * F.col("errors") / F.col("recent_requests")).alias("error_pct"),
        F.array(*[F.lit(name) for name in log_columns(requests)]).cast("array<string>").alias("log_columns"),
    )


def dashboard_numbers(requests: DataFrame, keys: Sequence[str] = KEYS, window_s: int = C.SNAPSHOT_WINDOW_S) -> DataFrame:
    """All numbers of the dashboard per key, from one pass over the requests.

    The requests are counted per key and time first. Of those counts the latest
    time, the sums over the last ``window_s`` seconds before it, the per-second
    extremes and the totals (untimed rows included) are taken together. Keys
    without timed rows give no row.
    """
    by_time = requests.groupBy(*keys, "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"), F.count_if(S.is_error("status")).alias("errors")
    )
    anchored = by_time.withColumn("anchor", F.max("ts").over(Window.partitionBy(*keys))).where("anchor is not null")
    recent = F.unix_micros("ts") >= F.unix_micros("anchor") - F.lit(window_s * 1_000_000)
    counts = ("requests", "bytes", "errors")
    seconds = anchored.groupBy(*keys, "anchor", F.floor(F.unix_micros("ts") / 1_000_000).alias("_s")).agg(
        *[F.sum(c).alias(c) for c in counts], *[F.sum(F.when(recent, F.col(c))).alias(f"recent_{c}") for c in counts]
    )
    is_timed = F.col("_s").isNotNull()
    return seconds.groupBy(*keys, "anchor").agg(
        *[F.sum(f"recent_{c}").alias(f"recent_{c}") for c in counts],
        F.sum("requests").alias("total_requests"),
        F.sum("errors").alias("total_errors"),
        F.sum(F.when(is_timed, F.col("requests"))).alias("timed_requests"),
        F.sum(F.when(is_timed, F.col("bytes"))).alias("timed_bytes"),
        (F.max("_s") - F.min("_s") + 1).alias("span_s"),
        F.count("_s").alias("active_s"),
        F.max_by("requests", "_s").alias("last_requests"),
        F.max(F.when(is_timed, F.col("requests"))).alias("peak_requests"),
        F.max(F.when(is_timed, F.col("bytes"))).alias("peak_bytes"),
    )


def _current(window_s: int) -> dict[str, Column]:
    err_pct = 100.0 * F.col("recent_errors") / F.col("recent_requests")
    return {
        "requests_per_s": F.col("recent_requests") / float(window_s),
        "bytes_per_s": F.col("recent_bytes") / float(window_s),
        "error_pct": err_pct,
        "error_alert": err_pct > C.ERROR_ALERT_PCT,
        "cpu_est": E.estimate_cpu(F.col("recent_requests"), window_s),
        "mem_est": E.estimate_memory(F.col("total_requests")),
    }


def current_metrics(requests: DataFrame, keys: Sequence[str] = KEYS, window_s: int = C.SNAPSHOT_WINDOW_S) -> DataFrame:
    """The dashboard's current numbers per key.

    Over the last ``window_s`` seconds before the key's latest request:
    requests and bytes per second (divided by ``window_s``), errors, error
    share and alert (strictly above 5 %); ``total_requests`` counts every row
    of the key, untimed ones too; CPU from the recent rate, memory from the
    total. Keys without timed rows give no row.
    """
    numbers = dashboard_numbers(requests, keys, window_s).withColumn("errors", F.col("recent_errors"))
    numbers = numbers.withColumns(_current(window_s))
    return numbers.select(
        *keys, "anchor", "recent_requests", "requests_per_s", "bytes_per_s", "errors", "error_pct", "error_alert", "total_requests", "cpu_est", "mem_est"
    )


def dashboard_snapshot(requests: DataFrame, keys: Sequence[str] = KEYS, window_s: int = C.SNAPSHOT_WINDOW_S) -> DataFrame:
    """The whole dashboard in one row per key: current numbers, rates, status mix, utilisation."""
    numbers = dashboard_numbers(requests, keys, window_s)
    idle = F.col("span_s") > F.col("active_s")
    peak_bytes = F.when(idle, F.greatest("peak_bytes", F.lit(0))).otherwise(F.col("peak_bytes"))
    now = _current(window_s)
    return numbers.select(
        *keys,
        *[now[name].alias(name) for name in ("requests_per_s", "bytes_per_s", "error_pct", "error_alert")],
        F.col("total_requests").alias("total"),
        F.col("last_requests").alias("last_rps"),
        (F.col("timed_requests") / F.col("span_s")).alias("mean_rps"),
        F.col("peak_requests").alias("peak_rps"),
        (F.col("timed_bytes") / 1024.0 / F.col("span_s")).alias("mean_kbps"),
        (peak_bytes / 1024.0).alias("peak_kbps"),
        (100.0 * (F.col("total_requests") - F.col("total_errors")) / F.col("total_requests")).alias("non_error_pct"),
        now["cpu_est"].alias("cpu_est"),
        now["mem_est"].alias("mem_est"),
    )


LOG_COLUMNS = ("timestamp", "request_src", "method", "dest_path", "status", "bytes")


def log_columns(requests: DataFrame) -> list[str]:
    """The log view's columns that ``requests`` can fill."""
    return [name for name in LOG_COLUMNS if ("ts" if name == "timestamp" else name) in requests.columns]


def log_table(requests: DataFrame) -> DataFrame:
    """The log view's rows: the log's own wall-clock time as 'yyyy-MM-dd HH:mm:ss' plus the main fields.

    Columns that ``requests`` lacks are left out.
    """
    shown = {name: F.col(name) for name in log_columns(requests)}
    if "timestamp" in shown:
        shown["timestamp"] = T.local_wall_clock("ts", "utc_offset_s")
    return requests.select("request_id", *[column.alias(name) for name, column in shown.items()])


def log_summary(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows, share with a 2xx status and mean size (zeros and negatives included) per key."""
    return requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (100.0 * F.count_if(S.is_ok_2xx("status")) / F.count(F.lit(1))).alias("ok_2xx_pct"),
        F.avg("bytes").alias("mean_bytes"),
    )


def last_n_by_arrival(requests: DataFrame, n: int, keys: Sequence[str] = KEYS, rank_col: str = "arrival_rank") -> DataFrame:
    """The ``n`` newest rows per key by arrival; rank 1 is the newest.

    Requests arrive in upload batches; within a batch the record id gives the
    order. Ids alone would not do, as each node counts its own.
    """
    return first_rows(requests, keys, [F.desc("batch_id"), F.desc("request_id")], n, rank_col)


def tail_line(ts="ts", offset="utc_offset_s") -> Column:
    """'[T] SRC METHOD PATH [STATUS] BYTES bytes', N/A for a null time, source or status."""
    t = F.concat(T.local_wall_clock(ts, offset), T.offset_text(offset))
    na = F.lit("N/A")
    return F.format_string(
        "[%s] %s %s %s [%s] %s bytes",
        F.coalesce(t, na),
        F.coalesce(F.col("request_src"), na),
        F.coalesce(F.col("method"), F.lit("")),
        F.coalesce(F.col("dest_path"), F.lit("")),
        F.coalesce(F.col("status").cast("string"), na),
        F.coalesce(F.col("bytes").cast("string"), na),
    )


def log_tail(requests: DataFrame, n: int = C.TAIL_ROWS, keys: Sequence[str] = KEYS) -> DataFrame:
    """The last ``n`` rows per key by arrival, newest first, each printed as one line."""
    last = last_n_by_arrival(requests, n, keys, rank_col="tail_rank")
    return last.select(*keys, F.col("tail_rank").cast("int").alias("tail_rank"), "request_id", tail_line().alias("line"))


def top_error_paths(requests: DataFrame, n: int = 10, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key and UTC hour, the ``n`` request paths with the most 4xx/5xx responses.

    Errors are counted per (key, hour, path) with partial aggregation; the
    ranking keeps at most ``n`` paths per (key, hour), ties broken by path.
    Columns: keys, ``hour_start``, ``rank``, ``dest_path``, ``errors``,
    ``client_4xx``, ``server_5xx``.
    """
    errs = timed(requests).where(S.is_error("status"))
    g = errs.groupBy(*keys, T.bucket_start("ts", 3600).alias("hour_start"), "dest_path").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_if(S.is_client_error("status")).alias("client_4xx"),
        F.count_if(S.is_server_error("status")).alias("server_5xx"),
    )
    w = Window.partitionBy(*keys, "hour_start").orderBy(F.col("errors").desc(), F.col("dest_path"))
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(*keys, "hour_start", "rank", "dest_path", "errors", "client_4xx", "server_5xx")
