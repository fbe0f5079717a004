"""Live per-site views kept with ``applyInPandasWithState``.

State is bounded per site whatever the traffic:

* current metrics: the total row count and, per distinct event time within
  the last 60 seconds before the latest one, the request, byte and error
  counts (at most 61 entries for whole-second times);
* log tail: the newest 50 rows by arrival (upload batch, then request id).

A hot site would put all of its rows of a micro-batch into one task, so the
state key is salted: ``(site_id, salt)`` with ``salt`` a hash bucket of the
row. Each bucket keeps its own bounded state (its entries of the 60 seconds
before its own newest time, or its own newest rows); the current view merges
the newest snapshot of every bucket, which is exact because the site's newest
time is the largest of the buckets' newest times.

Each micro-batch appends one snapshot per bucket it touched, tagged with a
growing ``version``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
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

from logpulse import config as C
from logpulse.functions import estimates as E
from logpulse.functions import status as S
from logpulse.operators.traffic import tail_line
from logpulse.session import small_side

SALT_BUCKETS = 8

METRICS_OUT = StructType(
    [
        StructField("site_id", StringType()),
        StructField("salt", IntegerType()),
        StructField("total", LongType()),
        StructField("times_us", ArrayType(LongType())),
        StructField("counts", ArrayType(LongType())),
        StructField("bytes", ArrayType(LongType())),
        StructField("errors", ArrayType(LongType())),
        StructField("version", LongType()),
    ]
)
METRICS_STATE = StructType([f for f in METRICS_OUT.fields if f.name not in ("site_id", "salt")])


def _salt(buckets: int, *cols) -> "F.Column":
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def _metrics_step(key, batches: Iterator[pd.DataFrame], state: GroupState, window_s: int) -> Iterator[pd.DataFrame]:
    if state.exists:
        total, times, counts, nbytes, errors, version = state.get
        acc = {int(t): [int(c), int(b), int(e)] for t, c, b, e in zip(times, counts, nbytes, errors)}
    else:
        total, acc, version = 0, {}, 0
    window_us = window_s * 1_000_000
    for pdf in batches:
        total += len(pdf)
        timed = pdf[pdf["ts_us"].notna()]
        if timed.empty:
            continue
        g = timed.groupby("ts_us").agg(n=("ts_us", "size"), b=("bytes", "sum"), e=("is_error", "sum"))
        for t, row in g.iterrows():
            cur = acc.setdefault(int(t), [0, 0, 0])
            cur[0] += int(row["n"]); cur[1] += int(row["b"]); cur[2] += int(row["e"])
        anchor = max(acc)
        acc = {t: v for t, v in acc.items() if t >= anchor - window_us}
    version += 1
    keys = sorted(acc)
    snap = (total, keys, [acc[t][0] for t in keys], [acc[t][1] for t in keys], [acc[t][2] for t in keys], version)
    state.update(snap)
    yield pd.DataFrame([dict(zip(METRICS_OUT.fieldNames(), (key[0], int(key[1])) + snap))])


def current_metrics_updates(requests: DataFrame, window_s: int = C.SNAPSHOT_WINDOW_S, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Per micro-batch, the compact state of each touched (site, salt) bucket (streaming).

    Merge the newest snapshots with :func:`merge_current_metrics`.
    """
    rows = requests.select(
        "site_id",
        _salt(salt_buckets, "request_id", "batch_id", "ts", "bytes").alias("salt"),
        F.unix_micros("ts").alias("ts_us"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"),
        S.is_error("status").cast("int").alias("is_error"),
    )
    return rows.groupBy("site_id", "salt").applyInPandasWithState(
        lambda k, it, st: _metrics_step(k, it, st, window_s),
        METRICS_OUT,
        METRICS_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def merge_current_metrics(snapshots: DataFrame, window_s: int = C.SNAPSHOT_WINDOW_S) -> DataFrame:
    """The current dashboard numbers per site from the buckets' newest snapshots."""
    latest = newest_snapshot(snapshots, keys=("site_id", "salt"))
    totals = latest.groupBy("site_id").agg(F.sum("total").alias("total_requests"))
    entries = latest.select(
        "site_id", F.explode(F.arrays_zip("times_us", "counts", "bytes", "errors")).alias("e")
    ).select("site_id", "e.*")
    anchors = entries.groupBy("site_id").agg(F.max("times_us").alias("_a"))
    recent = (
        entries.join(small_side(anchors), "site_id")
        .where(F.col("times_us") >= F.col("_a") - F.lit(window_s * 1_000_000))
        .groupBy("site_id")
        .agg(
            F.first("_a").alias("_a"),
            F.sum("counts").alias("recent_requests"),
            F.sum("bytes").alias("_b"),
            F.sum("errors").alias("errors"),
        )
    )
    j = recent.join(totals, "site_id")
    rps = F.col("recent_requests") / float(window_s)
    err = 100.0 * F.col("errors") / F.col("recent_requests")
    return j.select(
        "site_id",
        F.timestamp_micros("_a").alias("anchor"),
        "recent_requests",
        rps.alias("requests_per_s"),
        (F.col("_b") / float(window_s)).alias("bytes_per_s"),
        "errors",
        err.alias("error_pct"),
        (err > C.ERROR_ALERT_PCT).alias("error_alert"),
        "total_requests",
        E.estimate_cpu(F.col("recent_requests"), window_s).alias("cpu_est"),
        E.estimate_memory(F.col("total_requests")).alias("mem_est"),
    )


TAIL_OUT = StructType(
    [
        StructField("site_id", StringType()),
        StructField("salt", IntegerType()),
        StructField("batch_id", LongType()),
        StructField("request_id", LongType()),
        StructField("line", StringType()),
        StructField("version", LongType()),
    ]
)
TAIL_STATE = StructType(
    [
        StructField("batch_ids", ArrayType(LongType())),
        StructField("request_ids", ArrayType(LongType())),
        StructField("lines", ArrayType(StringType())),
        StructField("version", LongType()),
    ]
)


def _tail_step(key, batches: Iterator[pd.DataFrame], state: GroupState, n: int) -> Iterator[pd.DataFrame]:
    cols = ["batch_id", "request_id", "line"]
    keep, version = None, 0
    if state.exists:
        b, r, lines, version = state.get
        keep = pd.DataFrame({"batch_id": list(b), "request_id": list(r), "line": list(lines)})
    for pdf in batches:
        both = pdf[cols] if keep is None or keep.empty else pd.concat([keep, pdf[cols]], ignore_index=True)
        keep = both.sort_values(["batch_id", "request_id"], kind="stable").tail(n)
    if keep is None:
        return
    keep = keep.reset_index(drop=True)
    version += 1
    state.update((keep["batch_id"].astype("int64").tolist(), keep["request_id"].astype("int64").tolist(), keep["line"].tolist(), version))
    yield pd.DataFrame(
        {
            "site_id": key[0],
            "salt": int(key[1]),
            "batch_id": keep["batch_id"].astype("int64"),
            "request_id": keep["request_id"].astype("int64"),
            "line": keep["line"],
            "version": version,
        }
    )


def log_tail_updates(requests: DataFrame, n: int = C.TAIL_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Per micro-batch, each touched (site, salt) bucket's newest ``n`` lines by arrival (streaming).

    Merge the newest snapshots with :func:`merge_log_tail`.
    """
    rows = requests.select(
        "site_id",
        _salt(salt_buckets, "request_id", "batch_id").alias("salt"),
        "batch_id",
        "request_id",
        tail_line().alias("line"),
    )
    return rows.groupBy("site_id", "salt").applyInPandasWithState(
        lambda k, it, st: _tail_step(k, it, st, n), TAIL_OUT, TAIL_STATE, "append", GroupStateTimeout.NoTimeout
    )


def merge_log_tail(snapshots: DataFrame, n: int = C.TAIL_ROWS) -> DataFrame:
    """The newest ``n`` lines per site by arrival, newest first, from the buckets' newest snapshots."""
    latest = newest_snapshot(snapshots, keys=("site_id", "salt"))
    w = Window.partitionBy("site_id").orderBy(F.col("batch_id").desc(), F.col("request_id").desc())
    ranked = latest.withColumn("tail_rank", F.row_number().over(w).cast("int")).where(F.col("tail_rank") <= n)
    return ranked.select("site_id", "tail_rank", "request_id", "line")


def newest_snapshot(snapshots: DataFrame, keys=("site_id",)) -> DataFrame:
    """The rows of each key's highest ``version`` (the current view)."""
    top = snapshots.groupBy(*keys).agg(F.max("version").alias("_v"))
    return snapshots.join(top, list(keys)).where(F.col("version") == F.col("_v")).drop("_v", "version")


def run_to_sink(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append the snapshots to a Parquet sink (exactly-once with the checkpoint)."""
    w = updates.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
