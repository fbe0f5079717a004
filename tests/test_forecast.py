"""Holt fit, spike score and the cooldown policy."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpulse.operators import forecast as FC
from logpulse.operators import holt, long_fit
from logpulse.operators import scaling as pol


def brute_force(y, horizon=5):
    """Least squares per grid pair on an explicit design matrix, the smallest rounded SSE."""
    y = np.asarray(y, float)
    n = y.size
    best = None
    for ai in range(11):
        for gi in range(ai + 1):
            a, g = ai / 10, gi / 10

            def run(data, l, b):
                errs = []
                for t in range(n):
                    e = data[t] - (l + b)
                    errs.append(e)
                    l, b = l + b + a * e, b + a * g * e
                return np.array(errs), l, b

            e0, *_ = run(y, 0.0, 0.0)
            e1, *_ = run(np.zeros(n), 1.0, 0.0)
            e2, *_ = run(np.zeros(n), 0.0, 1.0)
            coef, *_ = np.linalg.lstsq(np.column_stack([-e1, -e2]), e0, rcond=None)
            e, l, b = run(y, coef[0], coef[1])
            sse = round(float((e * e).sum()), 6)
            if best is None or sse < best[0]:
                best = (sse, [l + h * b for h in range(1, horizon + 1)])
    return best[1]


@pytest.mark.parametrize("seed", range(6))
def test_fit_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(10, 70))
    y = rng.poisson(rng.integers(5, 3000), n).astype(float) + np.arange(n) * rng.normal(0, 5)
    assert np.allclose(holt.forecast_one(y), brute_force(y), rtol=1e-6, atol=1e-6)


def test_hand_derived_cases():
    assert holt.forecast_one([100] * 9) == []
    assert np.allclose(holt.forecast_one([100] * 10), [100] * 5)
    assert np.allclose(holt.forecast_one(range(100, 1001, 100)), [1100, 1200, 1300, 1400, 1500])
    assert np.allclose(holt.forecast_one(range(1000, 99, -100)), [0, -100, -200, -300, -400])
    z = holt.trailing_zscores(np.array([100.0] * 10 + [10000.0]))[-1]
    assert math.isclose(z, 3.015, abs_tol=1e-3) and pol.is_spike(z)
    z = holt.trailing_zscores(np.array([100.0] * 9 + [10000.0]))[-1]
    assert math.isclose(z, 2.846, abs_tol=1e-3) and not pol.is_spike(z)
    assert math.isnan(holt.trailing_zscores(np.array([5.0]))[0])


def test_sizing_and_reasons():
    assert pol.instances_for(1000.0) == 1 and pol.instances_for(1000.5) == 2
    assert pol.instances_for(0.0) == 1 and pol.instances_for(-200.0) == 1
    assert pol.decide(None, math.inf, 0.0, 1) == ("MAINTAIN", "Load stable")
    assert pol.decide(None, math.inf, 100.0, 1) == ("SCALE_OUT", "Forecast 100 reqs exceeds capacity.")
    assert pol.decide(None, 2.0, 100.0, 1) == ("COOLDOWN", "In hysteresis period. Wait 3.0 min.")
    act, why = pol.decide(3.015113, 0.0, 100.0, 1)
    assert act == "WARNING" and "Z-Score: 3.02" in why


def test_cooldown_fold():
    t = [60.0 * i for i in range(11)]
    acts, _, _, _ = pol.fold_policy(t, [np.nan] * 11, [100.0] * 11, [1] * 11)
    assert [i for i, a in enumerate(acts) if a == "SCALE_OUT"] == [0, 5, 10]
    z = [np.nan] * 11
    z[5] = 4.0
    acts, _, _, _ = pol.fold_policy(t, z, [100.0] * 11, [1] * 11)
    assert [i for i, a in enumerate(acts) if a == "SCALE_OUT"] == [0, 6]
    assert acts[5] == "WARNING"
    acts, _, el, _ = pol.fold_policy(t[:2], [np.nan] * 2, [100.0] * 2, [1] * 2, last_scale_s=-90.0)
    assert acts == ["COOLDOWN", "COOLDOWN"] and el == [1.5, 2.5]


def _series(spark, counts, key="s1"):
    start = datetime(2024, 3, 4)
    rows = [(key, start + timedelta(minutes=i), i + 1, int(c)) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "series_id string, ts timestamp, pos long, request_count long")


def test_rolling_chunks_do_not_change_results(spark):
    rng = np.random.default_rng(3)
    counts = rng.poisson(900, 300) * (1 + (np.arange(300) % 97 == 96) * 8)
    df = _series(spark, counts).unionByName(_series(spark, counts[:40], "s2"))
    a = FC.rolling_recommendations(df, ["series_id"], chunk_minutes=1440).orderBy("series_id", "ts").collect()
    b = FC.rolling_recommendations(df, ["series_id"], chunk_minutes=64).orderBy("series_id", "ts").collect()
    assert a == b
    outs = [r.ts for r in a if r.series_id == "s1" and r.action == "SCALE_OUT"]
    assert all((y - x) >= timedelta(minutes=5) for x, y in zip(outs, outs[1:]))
    # minute 69 of s1: the history is minutes 10..69
    row = [r for r in a if r.series_id == "s1"][69]
    want = holt.forecast_one(counts[10:70].astype(float))
    assert math.isclose(row.predicted_load_avg, round(float(np.mean(want)), 6), abs_tol=1e-6)


def test_series_snapshot(spark):
    df = _series(spark, [100 * (i + 1) for i in range(10)])
    r = FC.series_forecasts(df, ["series_id"], "ts", "request_count").collect()[0]
    assert np.allclose(r.forecast, [1100, 1200, 1300, 1400, 1500])
    assert r.load == 1300.0 and r.instances == 2 and r.kind == "fitted"
    assert math.isclose(r.z, 1.486, abs_tol=1e-3) and not r.is_anomaly


@pytest.mark.parametrize("counts", ["noisy", "ramp", "constant", "jump"])
def test_stretches_of_a_long_series_equal_the_plain_fit(spark, counts):
    n = 1500
    rng = np.random.default_rng(7)
    y = {
        "noisy": rng.poisson(2000 + 1500 * np.sin(np.arange(n) / 200)),
        "ramp": 7 * np.arange(n),
        "constant": np.full(n, 40),
        "jump": np.where(np.arange(n) < 900, 10, 9000),
    }[counts]
    df = _series(spark, [int(v) for v in y]).unionByName(_series(spark, [int(v) for v in y[:241]], "s2"))
    want = {k: holt.recurrence_forecast(y[None, :m].astype(float))[0][0] for k, m in (("s1", n), ("s2", 241))}
    for stretch_s in (60, 7 * 3600) if counts == "ramp" else (7 * 3600,):
        for r in long_fit.whole_series_fit(df, ["series_id"], "ts", "request_count", stretch_s).collect():
            assert np.allclose([r.level + h * r.trend for h in range(1, 6)], want[r.series_id], rtol=1e-6, atol=1e-6)
            part = y[: r.n]
            assert np.allclose([r.history_mean, r.deviation, r.newest], [part.mean(), part.std(ddof=1), part[-1]])


def test_both_ways_to_fit_agree_where_one_takes_over(spark):
    y = np.random.default_rng(3).poisson(500, (4, holt.OPERATOR_MAX_LENGTH)).astype(float)
    assert np.allclose(holt.raw_forecast(y)[0], holt.recurrence_forecast(y)[0], rtol=1e-6)


def test_a_million_minutes_compose_to_the_plain_state():
    # One stretch repeated: composing 700 of them must stay exact for a perfect trend.
    m, k = 1440, 700
    values = np.arange(m) * 3.0
    exits, products = long_fit.response(values - values.mean())
    centres = values.mean() + np.arange(k) * m * 3.0
    states = long_fit.entry_states(centres, [exits] * k, [products] * k)
    squares, last = long_fit.run_from(values - values.mean(), states[-1])
    assert np.all(squares < 1e-6)
    assert np.allclose(last[0] + centres[-1], (m * k - 1) * 3.0) and np.allclose(last[1], 3.0)
