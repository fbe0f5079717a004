"""How good the rolling forecasts are, measured against what came after them.

At every minute a forecast is made from the counts up to that minute, and each of
its steps is judged once the minute it speaks of is known. Two naive forecasts
are judged on the same cases: the count stays as it is, and the count returns to
the mean of the history. A model that does not beat both is not worth running.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from logpulse import config as C
from logpulse.operators import holt
from logpulse.session import spread_by

CHUNK_MINUTES = 1440
_SUMS = ("error", "signed", "last", "mean")


def judged_steps(counts: np.ndarray, start: int, end: int, length: int = C.HISTORY_LENGTH, horizon: int = C.HORIZON) -> np.ndarray:
    """For the forecasts made at ``start <= i < end``: per step their number and summed errors.

    The columns are the number of cases, the absolute and the signed error, and
    the absolute errors of the last count and of the history's mean.
    """
    made_at = np.arange(start, end)
    forecast = holt.trailing_forecasts(counts[:end], length=length, horizon=horizon, start=start)
    summed = np.append(0.0, np.cumsum(counts))
    first = np.maximum(made_at + 1 - length, 0)
    mean = (summed[made_at + 1] - summed[first]) / (made_at + 1 - first)
    sums = np.zeros((horizon, 5))
    for step in range(1, horizon + 1):
        known = (made_at + step < len(counts)) & np.isfinite(forecast[:, 0])
        came = counts[made_at[known] + step]
        error = forecast[known, step - 1] - came
        others = (np.abs(counts[made_at[known]] - came).sum(), np.abs(mean[known] - came).sum())
        sums[step - 1] = (known.sum(), np.abs(error).sum(), error.sum(), *others)
    return sums


def forecast_accuracy(
    series: DataFrame,
    keys: Sequence[str] = ("series_id",),
    *,
    pos_col: str = "pos",
    value: str = "request_count",
    length: int = C.HISTORY_LENGTH,
    horizon: int = C.HORIZON,
    chunk_minutes: int = CHUNK_MINUTES,
) -> DataFrame:
    """Per key and step ahead: ``forecasts``, ``mae``, ``bias``, ``last_mae`` and ``mean_mae``.

    ``series`` has one row per key and minute with a consecutive ``pos_col`` from
    1. It is cut into chunks that also hold the minutes their first forecasts
    look back on and those their last forecasts speak of, so a long series is
    judged by many tasks. Series without a judged forecast give no rows.
    """
    keys = list(keys)
    chunk = F.floor((F.col(pos_col) - 1) / chunk_minutes)
    place = (F.col(pos_col) - 1) % chunk_minutes
    used_in = F.array_compact(
        F.array(chunk, F.when(place >= chunk_minutes - (length - 1), chunk + 1), F.when((place < horizon) & (chunk > 0), chunk - 1))
    )
    rows = series.select(*keys, pos_col, value, chunk.alias("_own"), F.explode(used_in).alias("_chunk"))
    sums = [StructField("step", IntegerType()), StructField("forecasts", LongType()), *(StructField(name, DoubleType()) for name in _SUMS)]

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos_col)
        own = np.flatnonzero(pdf["_own"] == pdf["_chunk"])
        found = np.zeros((0, 5))
        if len(own):
            found = judged_steps(pdf[value].to_numpy(dtype=np.float64), int(own[0]), int(own[-1]) + 1, length, horizon)
        out = pd.DataFrame(found, columns=["forecasts", *_SUMS]).assign(step=np.arange(1, len(found) + 1), **{k: pdf[k].iloc[0] for k in keys})
        return out[out["forecasts"] > 0].astype({"forecasts": "int64", "step": "int32"})[[*keys, "step", "forecasts", *_SUMS]]

    schema = StructType([*(series.schema[k] for k in keys), *sums])
    parts = spread_by(rows, [*keys, "_chunk"]).groupBy(*keys, "_chunk").applyInPandas(judge, schema)
    total = parts.groupBy(*keys, "step").agg(F.sum("forecasts").alias("forecasts"), *[F.sum(name).alias(name) for name in _SUMS])
    mean = lambda name, out: F.round(F.col(name) / F.col("forecasts"), 6).alias(out)
    return total.select(
        *keys, "step", "forecasts", mean("error", "mae"), mean("signed", "bias"), mean("last", "last_mae"), mean("mean", "mean_mae")
    )
