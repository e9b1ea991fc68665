"""Plain NumPy versions of the ARIMA(p,1,0) fits and forecasts, one series at a time, for comparison."""

from __future__ import annotations

import numpy as np


def fit_cls(z: np.ndarray, p: int):
    """Conditional least squares on differences; ``(phi, n_obs)``, phi None when singular."""
    d = np.diff(z)
    rows = [d[t - p : t][::-1] for t in range(p, len(d))]
    y = d[p:]
    n_obs = len(y)
    if n_obs < p:
        return None, n_obs
    x = np.array(rows)
    xtx = x.T @ x
    if np.linalg.matrix_rank(xtx) < p:
        return None, n_obs
    return np.linalg.solve(xtx, x.T @ y), n_obs


def forecast(z: np.ndarray, phi: np.ndarray, horizon: int) -> np.ndarray:
    """Recursive forecast of levels from the end of ``z``."""
    p = len(phi)
    hist = list(np.diff(z)[-p:])
    level = z[-1]
    out = []
    for _ in range(horizon):
        dh = float(np.dot(phi, hist[::-1][:p]))
        hist = hist[1:] + [dh]
        level += dh
        out.append(level)
    return np.array(out)
