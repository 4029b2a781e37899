"""Smoothing of a noisy series with a level and a slope that both drift (Kalman filter and backward pass)."""

from __future__ import annotations

import numpy as np

# How fast the slope may drift, against the noise of one value; the likeliest is chosen.
DRIFTS = 10.0 ** np.arange(-8, 1.5, 0.5)


def _move(steps: float) -> np.ndarray:
    return np.array([[1.0, steps], [0.0, 1.0]])


def smooth(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The estimate of each value and its standard error, from all known values on both sides.

    ``at`` holds ascending positions, ``values`` NaN where unknown. The error is that of a single value, its
    own noise included. At least three values must be known.
    """
    n, kinds = len(at), len(DRIFTS)
    known = np.flatnonzero(~np.isnan(values))
    centre, unit = values[known].mean(), values[known].std() or 1.0
    y = (values - centre) / unit
    state, spread = np.zeros((kinds, 2)), np.tile(np.eye(2) * 1e6, (kinds, 1, 1))
    ahead, ahead_spread = np.empty((n, kinds, 2)), np.empty((n, kinds, 2, 2))
    kept, kept_spread = np.empty_like(ahead), np.empty_like(ahead_spread)
    squares, logs = np.zeros(kinds), np.zeros(kinds)
    for i in range(n):
        steps = float(at[i] - at[i - 1]) if i else 0.0
        move = _move(steps)
        drift = np.array([[steps ** 3 / 3, steps ** 2 / 2], [steps ** 2 / 2, steps]])
        state, spread = state @ move.T, move @ spread @ move.T + DRIFTS[:, None, None] * drift
        ahead[i], ahead_spread[i] = state, spread
        if not np.isnan(y[i]):
            room = spread[:, 0, 0] + 1.0
            miss, gain = y[i] - state[:, 0], spread[:, :, 0] / room[:, None]
            state = state + gain * miss[:, None]
            spread = spread - gain[:, :, None] * spread[:, None, 0, :]
            if i > known[1]:  # the first two values only set the level and the slope
                squares += miss ** 2 / room
                logs += np.log(room)
        kept[i], kept_spread[i] = state, spread
    noise = np.maximum(squares / (len(known) - 2), 1e-12)
    best = int(np.argmin((len(known) - 2) * np.log(noise) + logs))
    mean, error = kept[-1, best], kept_spread[-1, best]
    means, errors = np.empty(n), np.empty(n)
    means[-1], errors[-1] = mean[0], error[0, 0]
    for i in range(n - 2, -1, -1):
        back = kept_spread[i, best] @ _move(float(at[i + 1] - at[i])).T @ np.linalg.inv(ahead_spread[i + 1, best])
        mean = kept[i, best] + back @ (mean - ahead[i + 1, best])
        error = kept_spread[i, best] + back @ (error - ahead_spread[i + 1, best]) @ back.T
        means[i], errors[i] = mean[0], error[0, 0]
    return means * unit + centre, np.sqrt(noise[best] * (np.maximum(errors, 0.0) + 1.0)) * unit
