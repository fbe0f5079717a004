"""The cooldown run in stretches equals running it over a caller's whole history."""

import datetime as dt
import random

import numpy as np
import pytest

from logpulse.operators import scaling
from logpulse.operators.cooldown import with_last_scale_out

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("stretch_s", [60, 400, 3600])
def test_stretches_equal_the_whole_history(spark, stretch_s):
    rng = random.Random(stretch_s)
    rows = []
    for caller, n, pause in (("busy", 900, 40), ("rare", 30, 900), ("one", 1, 1)):
        second = 0
        for k in range(n):
            second += rng.choice([0, 1, pause, 2 * pause])
            rows.append((caller, k, T0 + dt.timedelta(seconds=second), rng.choice([None, 0.5, 3.5, float("nan")]), rng.choice([0.0, 100.0, 2500.0]), 1))
    rows = [(*r[:5], scaling.instances_for(r[4])) for r in rows]
    df = spark.createDataFrame(rows, "series_id string, doc_id long, sent_at timestamp, z double, load double, instances long")
    found = with_last_scale_out(df, ["series_id"], "sent_at", stretch_s).toPandas()
    assert len(found) == len(rows)

    number = lambda z: np.nan if z is None else z
    want, got = {}, {}
    for caller in ("busy", "rare", "one"):
        own = [r for r in rows if r[0] == caller]
        actions, *_ = scaling.fold_policy([r[2].timestamp() for r in own], [number(r[3]) for r in own], [r[4] for r in own], [r[5] for r in own])
        want |= {(caller, r[1]): a for r, a in zip(own, actions)}
    seconds = {(r[0], r[1]): r[2].timestamp() for r in rows}
    for (caller, _), part in found.groupby(["series_id", "stretch"]):
        part = part.sort_values("doc_id")
        start = part["last_scale_s"].iloc[0]
        times = [seconds[caller, k] for k in part["doc_id"]]
        actions, *_ = scaling.fold_policy(times, part["z"], part["load"], part["instances"], None if np.isnan(start) else start)
        got |= {(caller, k): a for k, a in zip(part["doc_id"], actions)}
    assert got == want and {"SCALE_OUT", "COOLDOWN", "WARNING"} <= set(want.values())
