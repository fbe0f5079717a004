"""The scaling cooldown over many tasks.

Whether an evaluation may scale out depends on the last scale-out before it, so the
policy runs in time order. But a stretch of time only needs to know when the last
scale-out before it was, and what it makes of that is a short table: the entry
decides which evaluation is the first to scale out, and all later ones follow from
it. So stretches are turned into such tables side by side, the tables of a caller
are gone through one after the other, and then each stretch runs with its own start.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from logpulse import config as C
from logpulse.session import spread_by

STRETCH_S = 3600
_WAIT_S = C.COOLDOWN_MIN * 60


def exits(times: np.ndarray, start: float, wait_s: int = _WAIT_S) -> tuple[np.ndarray, np.ndarray]:
    """What a stretch from ``start`` on makes of the last scale-out before it.

    ``times`` are those of the evaluations that scale out unless they fall into a
    cooldown of ``wait_s``, ascending. An entry up to ``until[k]`` (and above ``until[k - 1]``)
    leaves with ``left[k]`` as the last scale-out; a later one leaves unchanged.
    """
    following = np.searchsorted(times, times + wait_s)
    last = times.copy()
    for k in range(len(times) - 1, -1, -1):
        if following[k] < len(times):
            last[k] = last[following[k]]
    first = slice(0, int(np.searchsorted(times, start + wait_s)) + 1)  # no entry lies within the stretch
    until, left = times[first] - wait_s, last[first]
    ends = np.append(left[1:] != left[:-1], True)[: len(left)]
    return until[ends], left[ends]


def last_before(events: DataFrame, keys: Sequence[str], stretch_s: int, wait_s: int = _WAIT_S) -> DataFrame:
    """Per key and ``stretch``: ``last_s``, the last accepted event before it (null: none).

    ``events`` has ``stretch`` and ``t`` in seconds (null: no event). One is
    accepted if the last accepted one is at least ``wait_s`` older.
    """
    keys = list(keys)
    key_fields = [events.schema[k] for k in keys]
    numbers = ArrayType(DoubleType())
    table = StructType([*key_fields, StructField("stretch", LongType()), StructField("until", numbers), StructField("left", numbers)])
    entry = StructType([*key_fields, StructField("stretch", LongType()), StructField("last_s", DoubleType())])

    def tabulate(pdf: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(pdf["t"].dropna().to_numpy(dtype=np.float64))
        until, left = exits(times, float(pdf["stretch"].iloc[0]) * stretch_s, wait_s)
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, "stretch": pdf["stretch"].iloc[0], "until": until, "left": left}])

    def go_through(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("stretch")
        last, before = -np.inf, []
        for until, left in zip(pdf["until"], pdf["left"]):
            before.append(None if np.isinf(last) else last)
            k = int(np.searchsorted(until, last))
            last = left[k] if k < len(left) else last
        return pdf[[*keys, "stretch"]].assign(last_s=pd.Series(before, index=pdf.index, dtype="float64"))

    tables = spread_by(events, [*keys, "stretch"]).groupBy(*keys, "stretch").applyInPandas(tabulate, table)
    return tables.groupBy(*keys).applyInPandas(go_through, entry)


def with_last_scale_out(evaluations: DataFrame, keys: Sequence[str], time_col: str, stretch_s: int = STRETCH_S) -> DataFrame:
    """Add ``stretch`` and ``last_scale_s``, the last scale-out before that stretch (null: none).

    ``evaluations`` has ``z``, ``load`` and ``instances``. Running the policy over
    the rows of each key and stretch from ``last_scale_s`` gives the same as
    running it over all rows of the key.
    """
    keys = list(keys)
    placed = evaluations.withColumn("stretch", F.floor(F.unix_micros(time_col) / 1_000_000 / stretch_s))
    wants = (F.coalesce(F.col("z"), F.lit(0.0)) <= C.SPIKE_Z) | F.isnan("z")
    wants &= F.col("load") > (F.col("instances") - 1) * C.CAPACITY_PER_INSTANCE * C.SCALE_OUT_UTILISATION
    able = placed.select(*keys, "stretch", F.when(wants, F.unix_micros(time_col) / 1_000_000).alias("t"))
    return placed.join(last_before(able, keys, stretch_s).withColumnRenamed("last_s", "last_scale_s"), [*keys, "stretch"])
