"""Holt's linear (additive-trend, no season) smoothing fitted on a parameter grid.

The model, for a history ``y_1 .. y_n`` (oldest first)::

    e_t = y_t - (l_{t-1} + b_{t-1})
    l_t = l_{t-1} + b_{t-1} + a * e_t
    b_t = b_{t-1} + a * g * e_t
    forecast_h = l_n + h * b_n

``(a, g)`` runs over the grid 0, 0.1, ..., 1 with ``g <= a`` (66 pairs) and
the start ``(l_0, b_0)`` is the least-squares choice for each pair: the errors
are linear in the start, so three runs of the recurrence (the data from
(0, 0), and zeros from (1, 0) and from (0, 1)) give the normal equations, and
a fourth run from the solved start gives the exact errors and final state.
The pair with the smallest SSE rounded to 6 decimals wins (ties: smaller
``a``, then ``g``).

For a fixed pair and history length everything above is linear in the
history: the errors are ``M y`` and the final state ``R y`` for matrices that
depend only on the pair and the length. For short histories (the trailing
windows) those matrices are built once per length and every window is fitted
for all 66 pairs with one matrix product; long histories (whole series) run
the recurrence instead.

These are NumPy kernels vectorised over many windows and all 66 pairs at
once; Spark calls them per partition or per key group (see
:mod:`logpulse.operators.forecast`).
"""

from __future__ import annotations

import functools

import numpy as np

from logpulse import config as C

# Histories up to this length are fitted with the precomputed linear operators.
OPERATOR_MAX_LENGTH = 240


def _grid() -> tuple[np.ndarray, np.ndarray]:
    steps = int(round(1 / C.GRID_STEP))
    pairs = [(ai / steps, gi / steps) for ai in range(steps + 1) for gi in range(ai + 1)]
    a = np.array([p[0] for p in pairs])
    g = np.array([p[1] for p in pairs])
    return a, g


ALPHA, BETA = _grid()          # BETA is the trend parameter g; pairs ordered by (a, g)


def fit_forecast(windows: np.ndarray, horizon: int = C.HORIZON) -> np.ndarray:
    """Forecasts for ``k`` equal-length histories: ``windows`` (k, n) -> (k, horizon).

    Rows whose fit is not finite get the history mean ``horizon`` times.
    """
    out, centre = raw_forecast(windows, horizon)
    bad = ~np.all(np.isfinite(out), axis=1)
    if bad.any():
        out[bad] = np.asarray(windows, dtype=np.float64)[bad].mean(axis=1, keepdims=True)
    return out


def raw_forecast(windows: np.ndarray, horizon: int = C.HORIZON) -> tuple[np.ndarray, np.ndarray]:
    """The fitted forecasts (k, horizon), not finite where the fit failed, and the history means."""
    y = np.asarray(windows, dtype=np.float64)
    if y.shape[1] <= OPERATOR_MAX_LENGTH and np.isfinite(y).all():
        return _operator_forecast(y, horizon)
    return recurrence_forecast(y, horizon)


@functools.lru_cache(maxsize=None)
def _operators(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For histories of length ``n``: the error operators of all pairs stacked as
    (n, G*n) and the final-state operators as (n, G, 2), for a centred history."""
    G = ALPHA.size
    a, ag = ALPHA[None, :], (ALPHA * BETA)[None, :]
    # Unit histories (one per row) from the start (0, 0): errors K[j, t, g].
    unit = np.eye(n)
    lv = np.zeros((n, G)); bv = np.zeros((n, G))
    K = np.zeros((n, n, G))
    for t in range(n):
        e = unit[:, t:t + 1] - (lv + bv)
        K[:, t, :] = e
        lv = lv + bv + a * e
        bv = bv + ag * e
    # Zero history from the starts (1, 0) and (0, 1).
    P = np.zeros((2, n, G)); S = np.zeros((2, 2, G))
    for i, (l0, b0) in enumerate(((1.0, 0.0), (0.0, 1.0))):
        l = np.full(G, l0); b = np.full(G, b0)
        for t in range(n):
            e = -(l + b)
            P[i, t] = e
            l = l + b + ALPHA * e
            b = b + ALPHA * BETA * e
        S[0, i], S[1, i] = l, b
    m_stack = np.zeros((n, G * n))
    r_stack = np.zeros((n, G, 2))
    # Normal matrices of the two start responses, inverted for all pairs at once.
    p11 = (P[0] * P[0]).sum(axis=0); p12 = (P[0] * P[1]).sum(axis=0); p22 = (P[1] * P[1]).sum(axis=0)
    det = p11 * p22 - p12 * p12
    for g in range(G):
        A = K[:, :, g].T                                   # e0 = A y
        Pg = P[:, :, g].T                                   # (n, 2)
        if abs(det[g]) > 1e-12 * max(p11[g] * p22[g], 1.0):
            inv = np.array([[p22[g], -p12[g]], [-p12[g], p11[g]]]) / det[g]
        else:
            inv = np.linalg.pinv(Pg.T @ Pg)
        Cg = -inv @ (Pg.T @ A)                              # start = C y
        Mg = A + Pg @ Cg                                    # errors = M y
        Rg = np.vstack([lv[:, g], bv[:, g]]) + S[:, :, g] @ Cg   # final state = R y
        m_stack[:, g * n:(g + 1) * n] = Mg.T
        r_stack[:, g, :] = Rg.T
    return m_stack, r_stack


def _operator_forecast(y: np.ndarray, horizon: int, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    if y.shape[0] > block:
        parts = [_operator_forecast(y[i:i + block], horizon, block) for i in range(0, y.shape[0], block)]
        return np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    k, n = y.shape
    G = ALPHA.size
    centre = y.mean(axis=1, keepdims=True)
    yc = y - centre
    m_stack, r_stack = _operators(n)
    errors = (yc @ m_stack).reshape(k, G, n)
    sse = np.einsum("kgn,kgn->kg", errors, errors)
    score = np.round(sse, C.SSE_DECIMALS)
    score = np.where(np.isfinite(score), score, np.inf)
    best = np.argmin(score, axis=1)
    state = np.einsum("kn,kns->ks", yc, r_stack[:, best, :].transpose(1, 0, 2))
    steps = np.arange(1, horizon + 1, dtype=np.float64)
    level = state[:, 0] + centre[:, 0]
    return level[:, None] + steps[None, :] * state[:, 1][:, None], centre[:, 0]


def recurrence_forecast(windows: np.ndarray, horizon: int = C.HORIZON) -> tuple[np.ndarray, np.ndarray]:
    """:func:`raw_forecast` by running the recurrence step by step (any length)."""
    y = np.asarray(windows, dtype=np.float64)
    k, n = y.shape
    a = ALPHA[None, :]
    ag = (ALPHA * BETA)[None, :]
    G = ALPHA.size
    # Centre each history: the fit is translation-equivariant (the start level
    # shifts, errors do not), and smaller numbers keep the sums accurate.
    centre = y.mean(axis=1, keepdims=True)
    yc = y - centre
    # Run 1: data from (0, 0); runs 2 and 3: zeros from (1, 0) and (0, 1).
    l0 = np.zeros((k, G)); b0 = np.zeros((k, G))
    l1 = np.ones((k, G)); b1 = np.zeros((k, G))
    l2 = np.zeros((k, G)); b2 = np.ones((k, G))
    s11 = np.zeros((k, G)); s12 = np.zeros((k, G)); s22 = np.zeros((k, G))
    s01 = np.zeros((k, G)); s02 = np.zeros((k, G))
    for t in range(n):
        yt = yc[:, t:t + 1]
        e0 = yt - (l0 + b0)
        e1 = -(l1 + b1)
        e2 = -(l2 + b2)
        l0 = l0 + b0 + a * e0; b0 = b0 + ag * e0
        l1 = l1 + b1 + a * e1; b1 = b1 + ag * e1
        l2 = l2 + b2 + a * e2; b2 = b2 + ag * e2
        s11 += e1 * e1; s12 += e1 * e2; s22 += e2 * e2
        s01 += e0 * e1; s02 += e0 * e2
    with np.errstate(divide="ignore", invalid="ignore"):
        d = s11 * s22 - s12 * s12
        lv = -(s01 * s22 - s02 * s12) / d
        bv = -(s02 * s11 - s01 * s12) / d
    # Run 4: the data from the fitted start, for the exact SSE and final state.
    lf, bf = lv.copy(), bv.copy()
    sse = np.zeros((k, G))
    for t in range(n):
        e = yc[:, t:t + 1] - (lf + bf)
        lf = lf + bf + a * e
        bf = bf + ag * e
        sse += e * e
    score = np.round(sse, C.SSE_DECIMALS)
    score = np.where(np.isfinite(score), score, np.inf)
    best = np.argmin(score, axis=1)           # first minimum: smaller a, then g
    rows = np.arange(k)
    level = lf[rows, best] + centre[:, 0]
    trend = bf[rows, best]
    steps = np.arange(1, horizon + 1, dtype=np.float64)
    return level[:, None] + steps[None, :] * trend[:, None], centre[:, 0]


def forecast_one(history, horizon: int = C.HORIZON, min_history: int = C.MIN_HISTORY) -> list[float]:
    """Forecast of one history: empty below ``min_history`` points."""
    y = np.asarray(history, dtype=np.float64)
    if y.size < min_history:
        return []
    return fit_forecast(y[None, :], horizon)[0].tolist()


def fit_ok(windows: np.ndarray, horizon: int = C.HORIZON) -> np.ndarray:
    """Whether the fitted forecast of each history is finite (else the mean is used)."""
    out, _ = raw_forecast(windows, horizon)
    return np.isfinite(out).all(axis=1)


def trailing_forecasts(y: np.ndarray, length: int = C.HISTORY_LENGTH, horizon: int = C.HORIZON,
                       min_history: int = C.MIN_HISTORY, start: int = 0) -> np.ndarray:
    """Forecast at every index ``i >= start`` of ``y`` from ``y[max(0, i-length+1) : i+1]``.

    Returns (len(y) - start, horizon); rows with fewer than ``min_history``
    points are NaN (no forecast).
    """
    y = np.asarray(y, dtype=np.float64)
    m = y.size
    out = np.full((max(m - start, 0), horizon), np.nan)
    if m - start <= 0:
        return out
    idx = np.arange(start, m)
    n = np.minimum(idx + 1, length)
    for size in np.unique(n):
        if size < min_history:
            continue
        sel = idx[n == size]
        win = np.lib.stride_tricks.sliding_window_view(y, int(size))[sel - size + 1]
        out[sel - start] = fit_forecast(win, horizon)
    return out


def trailing_zscores(y: np.ndarray, length: int = C.HISTORY_LENGTH, start: int = 0) -> np.ndarray:
    """z-score of ``y[i]`` against ``y[max(0, i-length+1) : i+1]`` (sample deviation).

    NaN where the deviation is 0 or undefined (one point).
    """
    y = np.asarray(y, dtype=np.float64)
    m = y.size
    out = np.full(max(m - start, 0), np.nan)
    idx = np.arange(start, m)
    n = np.minimum(idx + 1, length)
    for size in np.unique(n):
        if size < 2:
            continue
        sel = idx[n == size]
        win = np.lib.stride_tricks.sliding_window_view(y, int(size))[sel - size + 1]
        mean = win.mean(axis=1)
        std = np.sqrt(((win - mean[:, None]) ** 2).sum(axis=1) / (size - 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            z = np.where(std > 0, (win[:, -1] - mean) / std, np.nan)
        out[sel - start] = z
    return out
