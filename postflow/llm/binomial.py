"""Exact tail probabilities of the binomial distribution."""

from __future__ import annotations

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the probability of observing at most ``successes`` in ``trials``."""
    if successes < 0 or (rate >= 1 and successes < trials):
        return 0.0
    if successes >= trials or rate <= 0:
        return 1.0
    k = np.arange(successes)
    log_ratios = np.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return min(1.0, math.exp(np.logaddexp.reduce(log_terms)))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
