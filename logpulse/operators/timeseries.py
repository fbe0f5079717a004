"""Time-series building blocks: dense spines, gap filling and running scans.

Gap filling never builds one huge array: the spine is generated in two levels
(chunk starts, then the steps inside each chunk), so a month of seconds for one
key is spread over many rows and tasks. Running scans over long ordered
partitions are segmented the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import timecols as T

# Steps generated per spine chunk.
SPINE_CHUNK_STEPS = 4096


def dense_range(
    bounds: DataFrame,
    keys: Sequence[str],
    lo: str,
    hi: str,
    step_s: int | str,
    out: str,
    position: str | None = None,
) -> DataFrame:
    """One row per key and every step from ``lo`` to ``hi`` inclusive.

    ``lo`` and ``hi`` are epoch-second columns of ``bounds`` (one row per key,
    already on the step grid); ``step_s`` is a number of seconds or the name of
    a per-key step column. ``out`` holds epoch seconds; with ``position`` a
    1-based step number is added.
    """
    keys = list(keys)
    step = F.col(step_s).cast("long") if isinstance(step_s, str) else F.lit(int(step_s)).cast("long")
    spans = bounds.select(*keys, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), step.alias("__step"))
    chunk = F.col("__step") * SPINE_CHUNK_STEPS
    chunks = spans.where("_lo <= _hi").select(
        *keys, "_lo", "_hi", "__step", F.explode(F.sequence(F.col("_lo"), F.col("_hi"), chunk)).alias("_c")
    )
    # Chunks of one key spread over all tasks before the inner explode.
    chunks = chunks.repartition(*[F.col(k) for k in keys], F.col("_c"))
    last = F.least(F.col("_c") + chunk - F.col("__step"), F.col("_hi"))
    rows = chunks.select(*keys, "_lo", "__step", F.explode(F.sequence(F.col("_c"), last, F.col("__step"))).alias(out))
    if position:
        rows = rows.withColumn(position, ((F.col(out) - F.col("_lo")) / F.col("__step")).cast("long") + 1)
    return rows.drop("_lo", "__step")


def fill_gaps(
    sparse: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_s: int | str,
    measures: Mapping[str, Column] | Sequence[str],
    *,
    filled_flag: str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Make a sparse series dense: every step from each key's first to last time.

    ``sparse`` has one row per key and time (``time_col`` a timestamp on the
    step grid; ``step_s`` seconds, or a per-key column that must then be one
    of ``keys``). Missing steps get 0 for every measure; with ``filled_flag``
    a boolean column marks them, with ``position`` a 1-based step number is
    added.
    """
    keys = list(keys)
    names = list(measures)
    s = sparse.withColumn("_t", T.epoch_s(time_col))
    aggs = [F.min("_t").alias("_lo"), F.max("_t").alias("_hi")]
    bounds = s.groupBy(*keys).agg(*aggs)
    spine = dense_range(bounds, keys, "_lo", "_hi", step_s, "_t", position=position)
    joined = spine.join(s.drop(time_col), keys + ["_t"], "left")
    cols = [*(F.col(k) for k in keys), F.timestamp_seconds("_t").alias(time_col)]
    if position:
        cols.append(F.col(position))
    if filled_flag:
        cols.append(F.col(names[0]).isNull().alias(filled_flag))
    cols += [F.coalesce(F.col(n), F.lit(0)).cast(sparse.schema[n].dataType).alias(n) for n in names]
    return joined.select(*cols)


def running_max_before(
    df: DataFrame,
    *,
    partition: Sequence[str],
    order: str,
    value: str,
    out: str,
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Add ``out``: the largest ``value`` of the strictly earlier rows of the partition.

    Segmented scan: rows are cut into chunks of ``chunk_rows`` consecutive
    ``order`` values, scanned per chunk, and a small per-chunk table carries
    the maximum of all earlier chunks, so no task sorts a whole partition.
    """
    part = list(partition)
    d = df.withColumn("_chunk", F.floor(F.col(order) / chunk_rows))
    w_in = Window.partitionBy(*part, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(w_in))
    tops = d.groupBy(*part, "_chunk").agg(F.max(value).alias("_top"))
    w_c = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.withColumn("_carry", F.max("_top").over(w_c)).drop("_top")
    d = d.join(carry, part + ["_chunk"], "left")
    return d.withColumn(out, F.greatest("_local", "_carry")).drop("_chunk", "_local", "_carry")


def latest_metric_points(points: DataFrame) -> DataFrame:
    """One report per (series_id, ts): the latest ``reported_at``, then the largest ``point_id``.

    Reports with a null ``request_count`` are ignored first. An aggregation
    (partial on the map side), not a window, so a hot series never lands in a
    single sort.
    """
    pick = F.max_by(
        F.struct("request_count", "bytes"), F.struct("reported_at", "point_id")
    )
    return (
        points.where(F.col("request_count").isNotNull())
        .groupBy("series_id", "ts")
        .agg(pick.alias("_p"))
        .select("series_id", "ts", F.col("_p.request_count").alias("request_count"), F.coalesce(F.col("_p.bytes"), F.lit(0)).cast("long").alias("bytes"))
    )


def dense_metric_series(points: DataFrame, *, filled_flag: str | None = None) -> DataFrame:
    """Reported per-minute series made dense: latest report per minute, missing minutes 0."""
    latest = latest_metric_points(points).withColumn("ts", T.minute_of("ts"))
    return fill_gaps(latest, ["series_id"], "ts", 60, ["request_count", "bytes"], filled_flag=filled_flag)


def trailing_history(series: DataFrame, keys: Sequence[str], order: str, value: str, length: int = 60) -> DataFrame:
    """Add ``history`` (the last ``length`` values ending at each row, oldest first) and ``n``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(length - 1), 0)
    return series.withColumn("history", F.collect_list(value).over(w)).withColumn("n", F.size("history"))
