"""Holt's fit of series of any length, over many tasks.

The model of :mod:`logpulse.operators.holt` runs in time order, but what a stretch
of a series makes of the state before it is an affine map, and its squared errors
are a quadratic form of that state. So stretches are turned into maps and forms side
by side. Composed in time order, they give the normal equations of the whole series'
start and then the state before each stretch. From there every stretch runs once
more by itself, for its exact errors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from logpulse import config as C
from logpulse.operators.holt import ALPHA, BETA
from logpulse.session import spread_by

STRETCH_S = 86_400
_PAIRS = ALPHA.size
_TREND_GAIN = ALPHA * BETA


def response(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a stretch makes of the state before it, for all parameter pairs.

    Three runs: ``values`` from the state (0, 0), and zeros from (1, 0) and (0, 1).
    Returns their last states (2, 3, pairs) and the products of their errors (3, 3, pairs).
    """
    level, trend = np.zeros((2, 3, _PAIRS))
    level[1] = trend[2] = 1
    products, seen = np.zeros((3, 3, _PAIRS)), np.zeros((3, 1))
    for seen[0] in values:
        error = seen - level - trend
        level, trend = level + trend + ALPHA * error, trend + _TREND_GAIN * error
        products += error[:, None] * error
    return np.stack([level, trend]), products


def entry_states(centres: np.ndarray, exits: Sequence[np.ndarray], products: Sequence[np.ndarray]) -> np.ndarray:
    """The fitted states before each stretch (stretches, 2, pairs), levels less the stretch's centre.

    ``exits`` and ``products`` are the :func:`response` of each stretch's values less its centre.
    """
    # Rows: 1, level and trend before a stretch; columns: their shares of 1 and of the start's level and trend.
    state = np.repeat(np.eye(3)[:, :, None], _PAIRS, axis=2)
    form, before = np.zeros((3, 3, _PAIRS)), []
    for move, left, squares in zip(np.diff(centres, prepend=centres[0]), exits, products):
        state[1, 0] -= move
        before.append(state[1:].copy())
        form += np.einsum("iap,ijp,jbp->abp", state, squares, state)
        state[1:] = np.einsum("sip,iap->sap", left, state)
    with np.errstate(divide="ignore", invalid="ignore"):
        det = form[1, 1] * form[2, 2] - form[1, 2] ** 2
        level = (form[0, 2] * form[1, 2] - form[0, 1] * form[2, 2]) / det
        trend = (form[0, 1] * form[1, 2] - form[0, 2] * form[1, 1]) / det
    return np.einsum("ksap,ap->ksp", np.stack(before), np.stack([np.ones(_PAIRS), level, trend]))


def run_from(values: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squared errors (pairs) and the last state (2, pairs) of a stretch that starts from ``state``."""
    level, trend = state
    squares = np.zeros(_PAIRS)
    for value in values:
        error = value - level - trend
        level, trend = level + trend + ALPHA * error, trend + _TREND_GAIN * error
        squares += error * error
    return squares, np.stack([level, trend])


def whole_series_fit(series: DataFrame, keys: Sequence[str], order: str, value: str, stretch_s: int = STRETCH_S) -> DataFrame:
    """Per key: ``n``, ``history_mean``, ``deviation``, ``newest``, and the fit's last ``level`` and ``trend``.

    ``order`` is a timestamp. ``deviation`` is the sample deviation (0 for one
    value). Where the fit fails, ``level`` and ``trend`` are not finite.
    """
    keys = list(keys)
    own = [series.schema[k] for k in keys]
    numbers, number = ArrayType(DoubleType()), DoubleType()
    at = [*own, StructField("stretch", LongType())]
    summary = [StructField("n", LongType()), *[StructField(c, number) for c in ("centre", "spread", "newest")]]
    response_type = StructType([*at, *summary, StructField("exits", numbers), StructField("products", numbers)])
    entry_type = StructType([*at, *summary, StructField("state", numbers)])
    run_type = StructType([*at, *summary, StructField("squares", numbers), StructField("state", numbers)])
    fit_type = StructType([*own, summary[0], *[StructField(c, number) for c in ("history_mean", "deviation", "newest", "level", "trend")]])

    def respond(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values(order)[value].to_numpy(dtype=np.float64)
        centre = y.mean()
        exits, products = response(y - centre)
        numbers = {"n": y.size, "centre": centre, "spread": ((y - centre) ** 2).sum(), "newest": y[-1]}
        return pdf[[*keys, "stretch"]].head(1).assign(**numbers, exits=[exits.ravel()], products=[products.ravel()])

    def enter(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("stretch")
        states = entry_states(
            pdf["centre"].to_numpy(), [x.reshape(2, 3, _PAIRS) for x in pdf["exits"]], [x.reshape(3, 3, _PAIRS) for x in pdf["products"]]
        )
        return pdf.drop(columns=["exits", "products"]).assign(state=[s.ravel() for s in states])

    def run(pdf: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values(order)[value].to_numpy(dtype=np.float64)
        squares, state = run_from(y - entry["centre"].iloc[0], entry["state"].iloc[0].reshape(2, _PAIRS))
        return entry.assign(squares=[squares], state=[state.ravel()])

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("stretch")
        n, last = int(pdf["n"].sum()), pdf.iloc[-1]
        mean = float((pdf["n"] * pdf["centre"]).sum() / n)
        spread = float((pdf["spread"] + pdf["n"] * (pdf["centre"] - mean) ** 2).sum())
        score = np.round(np.sum(np.stack(pdf["squares"]), axis=0), C.SSE_DECIMALS)
        best = int(np.argmin(np.where(np.isfinite(score), score, np.inf)))  # the first of equals: smaller parameters
        level, trend = last["state"].reshape(2, _PAIRS)[:, best]
        numbers = {"history_mean": mean, "deviation": (spread / max(n - 1, 1)) ** 0.5, "newest": last["newest"]}
        return pdf[keys].head(1).assign(n=n, **numbers, level=level + last["centre"], trend=trend)

    placed = series.select(*keys, order, value, F.floor(F.unix_seconds(order) / stretch_s).alias("stretch"))
    # Both passes over the values read the same shuffle.
    stretches = spread_by(placed, [*keys, "stretch"]).groupBy(*keys, "stretch")
    entries = stretches.applyInPandas(respond, response_type).groupBy(*keys).applyInPandas(enter, entry_type)
    runs = stretches.cogroup(spread_by(entries, [*keys, "stretch"]).groupBy(*keys, "stretch")).applyInPandas(run, run_type)
    return runs.groupBy(*keys).applyInPandas(choose, fit_type)
