"""The scaling policy: instances for a predicted load, spike check, cooldown.

Rules, first match wins, for each evaluation in time order:

1. spike (z-score of the newest count above 3)  -> WARNING
2. less than 5 minutes since the last scale-out  -> COOLDOWN
3. load above 80 % of the capacity of one instance fewer than suggested -> SCALE_OUT
   (restarts the cooldown)
4. otherwise -> MAINTAIN

Because the suggestion is derived from the same load, rule 3 holds for every
positive load: MAINTAIN needs a load of 0 or less, and there is no scale-in.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

from logpulse import config as C


def round_load(forecast_mean: float | None) -> float:
    """The predicted load: the forecast mean rounded to 6 decimals, 0 without a forecast."""
    if forecast_mean is None or (isinstance(forecast_mean, float) and math.isnan(forecast_mean)):
        return 0.0
    return round(float(forecast_mean), C.LOAD_DECIMALS)


def instances_for(load: float) -> int:
    """max(1, ceil(load / capacity))."""
    return max(1, int(math.ceil(load / C.CAPACITY_PER_INSTANCE)))


def hourly_cost(instances: int) -> float:
    return instances * C.COST_PER_INSTANCE_HOUR


def is_spike(z: float | None) -> bool:
    return z is not None and not math.isnan(z) and z > C.SPIKE_Z


def spike_reason(z: float) -> str:
    return f"DDoS/Spike Detected! (Z-Score: {z:.2f}). Auto-scaling paused to prevent cost explosion."


def cooldown_reason(elapsed_min: float) -> str:
    return f"In hysteresis period. Wait {C.COOLDOWN_MIN - elapsed_min:.1f} min."


def scale_out_reason(load: float) -> str:
    return f"Forecast {load:.0f} reqs exceeds capacity."


STABLE_REASON = "Load stable"


def decide(z: float | None, elapsed_min: float, load: float, instances: int) -> tuple[str, str]:
    """Action and reason for one evaluation."""
    if is_spike(z):
        return "WARNING", spike_reason(z)
    if elapsed_min < C.COOLDOWN_MIN:
        return "COOLDOWN", cooldown_reason(elapsed_min)
    if load > (instances - 1) * C.CAPACITY_PER_INSTANCE * C.SCALE_OUT_UTILISATION:
        return "SCALE_OUT", scale_out_reason(load)
    return "MAINTAIN", STABLE_REASON


def fold_policy(
    times_s: Iterable[float],
    zs: Iterable[float],
    loads: Iterable[float],
    instances: Iterable[int],
    last_scale_s: float | None = None,
) -> tuple[list[str], list[str], list[float], float | None]:
    """Apply the policy to one series' evaluations in time order.

    ``times_s`` are epoch seconds; ``last_scale_s`` is the last scale-out
    before the first evaluation (None: never). Returns actions, reasons, the
    minutes elapsed since the last scale-out at each evaluation (infinite when
    none), and the last scale-out time after the series.
    """
    actions, reasons, elapsed = [], [], []
    last = last_scale_s
    for t, z, load, inst in zip(times_s, zs, loads, instances):
        el = math.inf if last is None else (t - last) / 60.0
        act, why = decide(None if z is None or np.isnan(z) else float(z), el, float(load), int(inst))
        if act == "SCALE_OUT":
            last = t
        actions.append(act)
        reasons.append(why)
        elapsed.append(el)
    return actions, reasons, elapsed, last
