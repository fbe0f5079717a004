"""Simulated utilisation estimates and their bands (no random noise)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse import config as C


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def estimate_cpu(requests, seconds=C.SNAPSHOT_WINDOW_S) -> Column:
    """CPU %: 10 base plus 2 points per request per second, capped at 100.

    The rate is ``requests / seconds``; a window of 0 seconds or less gives rate 0.
    """
    sec = seconds if isinstance(seconds, Column) else F.lit(float(seconds))
    rate = F.when(sec > 0, _col(requests) / sec).otherwise(F.lit(0.0))
    return F.least(F.lit(C.BASE_CPU_PCT) + F.lit(C.CPU_PCT_PER_RPS) * rate, F.lit(100.0))


def estimate_memory(rows) -> Column:
    """Memory %: 512 MB base plus 0.1 KB per held row, out of 4,096 MB, clamped to 0..100."""
    mb = F.lit(C.BASE_MEMORY_MB) + _col(rows) * F.lit(C.MEMORY_KB_PER_ROW) / F.lit(1024.0)
    return F.least(F.greatest(mb / F.lit(C.TOTAL_MEMORY_MB) * F.lit(100.0), F.lit(0.0)), F.lit(100.0))


def utilisation_band(pct) -> Column:
    """'Normal' below 50, 'Moderate' below 80, else 'High'."""
    p = _col(pct)
    return (
        F.when(p < C.BAND_MODERATE, F.lit("Normal"))
        .when(p < C.BAND_HIGH, F.lit("Moderate"))
        .otherwise(F.lit("High"))
    )


def mean_series_memory(span) -> Column:
    """Mean of :func:`estimate_memory` of ``10 * p`` over positions ``p = 1 .. span``.

    Closed form of the average over a dense per-second series, so the summary
    needs no per-second rows: the estimate grows linearly with the position
    until it reaches the 100 % clamp.
    """
    n = _col(span).cast("double")
    per_pos = C.SERIES_ROWS_PER_POSITION * C.MEMORY_KB_PER_ROW / 1024.0   # MB per position
    limit = float(int((C.TOTAL_MEMORY_MB - C.BASE_MEMORY_MB) / per_pos))   # last unclamped position
    k = F.least(n, F.lit(limit))
    total_mb = k * F.lit(C.BASE_MEMORY_MB) + F.lit(per_pos) * k * (k + 1) / 2
    pct_sum = total_mb / F.lit(C.TOTAL_MEMORY_MB) * 100.0 + (n - k) * 100.0
    return pct_sum / n
