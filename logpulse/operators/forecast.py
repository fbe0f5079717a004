"""Forecasts and scaling recommendations as Spark jobs.

Two shapes:

* **Snapshot**: one result per series from its whole history (one call of the
  forecasting service), fitted in stretches over many tasks (see
  :mod:`logpulse.operators.long_fit`).
* **Rolling**: one result per minute from the trailing 60-minute history. The
  fit is independent per minute, so each series is cut into chunks of
  ``chunk_minutes`` that carry the 59 minutes before them as context, and the
  chunks are fitted in parallel. Only the cooldown is sequential; a second,
  light grouped-map pass folds the policy per series over small per-minute
  rows (time, z-score, load, instances).

The numerical kernels are in :mod:`logpulse.operators.holt`, the policy in
:mod:`logpulse.operators.scaling`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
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
from logpulse.operators import holt
from logpulse.operators import scaling as pol
from logpulse.operators.long_fit import whole_series_fit
from logpulse.session import spread_by, spread_rows

CHUNK_MINUTES = 1440


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


# --------------------------------------------------------------------------- snapshot


def series_forecasts(series: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Per key: ``n``, ``forecast`` (array, empty below 10 points), ``kind``, ``history_mean``,
    ``load``, ``instances``, ``z`` and ``is_anomaly`` over the whole ordered history."""
    fit = whole_series_fit(series, keys, order, value)
    steps = F.array(*[F.col("level") + step * F.col("trend") for step in range(1, C.HORIZON + 1)])
    kind = F.when(F.col("n") < C.MIN_HISTORY, "empty").when(F.abs(F.col("level") + F.col("trend")) < float("inf"), "fitted").otherwise("mean")
    means = F.array_repeat("history_mean", C.HORIZON)
    forecast = F.when(F.col("kind") == "fitted", steps).when(F.col("kind") == "mean", means).otherwise(F.array().cast("array<double>"))
    mean = F.aggregate("forecast", F.lit(0.0), lambda a, x: a + x) / C.HORIZON
    z = F.when((F.col("n") > 1) & (F.col("deviation") > 0), (F.col("newest") - F.col("history_mean")) / F.col("deviation"))
    return (
        fit.withColumn("kind", kind)
        .withColumn("forecast", forecast)
        .withColumn("load", F.round(mean, C.LOAD_DECIMALS))
        .withColumn("instances", F.greatest(F.lit(1), F.ceil(F.col("load") / C.CAPACITY_PER_INSTANCE)))
        .withColumn("z", z)
        .select(
            *keys, F.col("n").cast("int").alias("n"), "forecast", "kind", "history_mean", "load", "instances", "z",
            F.coalesce(F.col("z") > C.SPIKE_Z, F.lit(False)).alias("is_anomaly"),
        )
    )


def _summarise(y: np.ndarray) -> dict:
    n = int(y.size)
    mean = float(y.mean()) if n else None
    if n < C.MIN_HISTORY:
        fc, kind = [], "empty"
    else:
        raw, _ = holt.raw_forecast(y[None, :])
        ok = bool(np.isfinite(raw[0]).all())
        kind = "fitted" if ok else "mean"
        fc = [float(v) for v in raw[0]] if ok else [float(mean)] * C.HORIZON
    load = pol.round_load(float(np.mean(fc)) if fc else None)
    inst = pol.instances_for(load)
    z = holt.trailing_zscores(y, length=max(n, 1), start=n - 1)[0] if n else np.nan
    return {
        "n": n,
        "forecast": fc,
        "kind": kind,
        "history_mean": mean,
        "load": load,
        "instances": inst,
        "z": None if np.isnan(z) else float(z),
        "is_anomaly": pol.is_spike(None if np.isnan(z) else float(z)),
    }


def history_forecasts(docs: DataFrame, history: str = "history") -> DataFrame:
    """Per row with an array ``history`` of counts: the same summary columns as
    :func:`series_forecasts`. Runs per partition (no shuffle): every row is an
    independent history."""
    out_fields = [
        StructField("n", IntegerType()),
        StructField("forecast", ArrayType(DoubleType())),
        StructField("kind", StringType()),
        StructField("history_mean", DoubleType()),
        StructField("load", DoubleType()),
        StructField("instances", LongType()),
        StructField("z", DoubleType()),
        StructField("is_anomaly", BooleanType()),
    ]
    schema = StructType([f for f in docs.schema.fields] + out_fields)

    def run(batches):
        for pdf in batches:
            rows = [_summarise(np.asarray(h if h is not None else [], dtype=np.float64)) for h in pdf[history]]
            extra = pd.DataFrame(rows, columns=[f.name for f in out_fields], index=pdf.index)
            yield pd.concat([pdf, extra], axis=1)

    return spread_rows(docs).mapInPandas(run, schema)


# --------------------------------------------------------------------------- rolling


def trailing_fit(y: np.ndarray, start: int = 0, length: int = C.HISTORY_LENGTH):
    """For every index ``i >= start`` of the ordered counts ``y``, from the trailing
    ``length`` values: window size, z-score, rounded load and instances."""
    fc = holt.trailing_forecasts(y, length=length, start=start)
    z = holt.trailing_zscores(y, length=length, start=start)
    n = np.minimum(np.arange(start, y.size) + 1, length).astype("int32")
    means = np.where(np.isnan(fc[:, 0]), np.nan, fc.mean(axis=1)) if fc.size else np.zeros(0)
    loads = [pol.round_load(m) for m in means]
    return n, z, loads, [pol.instances_for(v) for v in loads]



def rolling_fits(
    series: DataFrame,
    keys: Sequence[str],
    *,
    time_col: str = "ts",
    pos_col: str = "pos",
    value: str = "request_count",
    length: int = C.HISTORY_LENGTH,
    chunk_minutes: int = CHUNK_MINUTES,
) -> DataFrame:
    """Per key and minute of a dense series: ``n``, ``z``, ``load``, ``instances``.

    ``series`` has one row per key and minute with a 1-based consecutive
    ``pos_col``. Each chunk of ``chunk_minutes`` rows also receives the
    ``length - 1`` rows before it as context, so chunks are fitted
    independently and in parallel.
    """
    keys = list(keys)
    ctx = length - 1
    idx = F.col(pos_col) - 1
    chunk = F.floor(idx / chunk_minutes)
    tail = (idx % chunk_minutes) >= (chunk_minutes - ctx)
    targets = F.when(tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    rows = series.select(*keys, time_col, pos_col, value, chunk.alias("_own"), F.explode(targets).alias("_chunk"))
    rows = rows.withColumn("_ctx", F.col("_chunk") != F.col("_own")).drop("_own")
    schema = StructType(
        _key_fields(series, keys)
        + [
            StructField(time_col, TimestampType()),
            StructField(pos_col, LongType()),
            StructField(value, LongType()),
            StructField("n", IntegerType()),
            StructField("z", DoubleType()),
            StructField("load", DoubleType()),
            StructField("instances", LongType()),
        ]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos_col).reset_index(drop=True)
        own = ~pdf["_ctx"].to_numpy()
        start = int(np.argmax(own)) if own.any() else len(pdf)
        n, z, loads, inst = trailing_fit(pdf[value].to_numpy(dtype=np.float64), start, length)
        out = pdf.iloc[start:][[*keys, time_col, pos_col, value]].copy()
        out["n"], out["z"], out["load"], out["instances"] = n, z, loads, inst
        return out

    return spread_by(rows, [*keys, "_chunk"]).groupBy(*keys, "_chunk").applyInPandas(fit, schema)


def fold_recommendations(
    fits: DataFrame,
    keys: Sequence[str],
    *,
    time_col: str = "ts",
    value: str = "request_count",
    last_scale_col: str | None = None,
) -> DataFrame:
    """Apply the cooldown policy per key in time order to :func:`rolling_fits` rows.

    With ``last_scale_col`` (a per-key constant column, timestamp) the first
    cooldown starts from it. Adds the recommendation columns and
    ``elapsed_min``.
    """
    keys = list(keys)
    cols = [*keys, time_col, value, "z", "load", "instances"]
    if last_scale_col:
        cols.append(last_scale_col)
    schema = StructType(
        _key_fields(fits, keys)
        + [
            StructField(time_col, TimestampType()),
            StructField(value, LongType()),
            StructField("action", StringType()),
            StructField("reason", StringType()),
            StructField("suggested_instances", LongType()),
            StructField("predicted_load_avg", DoubleType()),
            StructField("is_anomaly", BooleanType()),
            StructField("estimated_hourly_cost", DoubleType()),
            StructField("elapsed_min", DoubleType()),
        ]
    )

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col).reset_index(drop=True)
        t = _epoch_seconds(pdf[time_col])
        init = None
        if last_scale_col:
            v = pdf[last_scale_col].iloc[0]
            init = None if pd.isna(v) else _epoch_seconds(pd.Series([v]))[0]
        zs = pdf["z"].to_numpy(dtype=np.float64)
        acts, why, el, _ = pol.fold_policy(t, zs, pdf["load"], pdf["instances"], init)
        out = pdf[[*keys, time_col, value]].copy()
        out["action"] = acts
        out["reason"] = why
        out["suggested_instances"] = pdf["instances"].astype("int64")
        out["predicted_load_avg"] = pdf["load"].astype("float64")
        out["is_anomaly"] = [pol.is_spike(None if np.isnan(z) else z) for z in zs]
        out["estimated_hourly_cost"] = [pol.hourly_cost(int(i)) for i in pdf["instances"]]
        out["elapsed_min"] = el
        return out

    return spread_by(fits.select(*cols), keys).groupBy(*keys).applyInPandas(fold, schema)


def _epoch_seconds(s: pd.Series) -> np.ndarray:
    """Epoch seconds of a pandas datetime series (naive values are UTC instants)."""
    s = pd.to_datetime(s)
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return (s - pd.Timestamp("1970-01-01")).dt.total_seconds().to_numpy()


def rolling_recommendations(
    series: DataFrame,
    keys: Sequence[str],
    *,
    time_col: str = "ts",
    pos_col: str = "pos",
    value: str = "request_count",
    last_scale: DataFrame | None = None,
    chunk_minutes: int = CHUNK_MINUTES,
) -> DataFrame:
    """Per key and minute: the scaling recommendation from the trailing hour, with cooldown.

    ``last_scale`` (optional) has the keys and ``last_scale_at``, the last
    scale-out before the series starts.
    """
    fits = rolling_fits(series, keys, time_col=time_col, pos_col=pos_col, value=value, chunk_minutes=chunk_minutes)
    col = None
    if last_scale is not None:
        from logpulse.session import small_side

        fits = fits.join(small_side(last_scale.select(*keys, "last_scale_at")), list(keys), "left")
        col = "last_scale_at"
    return fold_recommendations(fits, keys, time_col=time_col, value=value, last_scale_col=col)
