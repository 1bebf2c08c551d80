"""Turning a classifier's raw statistic into a score between 0 and 1 with a fixed decision level."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

#: A document is predicted positive from this score on.
DECISION = 0.7


@dataclass(frozen=True)
class Calibration:
    """A rising curve that gives ``DECISION`` exactly at ``cutoff``."""

    cutoff: float
    spread: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Scores of raw values; they rise with the value and stay between 0 and 1."""
        x = (np.asarray(values, float) - self.cutoff) / self.spread + math.log(DECISION / (1 - DECISION))
        return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def calibrate(values, positive, weights=None, false_cost: float = 1.0) -> Calibration:
    """Choose the cutoff with the best share of positives found, less ``false_cost`` times that of false alarms.

    ``values`` may be single rows or histogram bins with ``weights``. Where all rows are of one class, any value
    counts as that class; without rows, any counts as negative.
    """
    values, positive = np.asarray(values, float), np.asarray(positive, bool)
    weights = np.ones(len(values)) if weights is None else np.asarray(weights, float)
    if not positive.any():
        return Calibration(math.inf, 1.0)
    if positive.all():
        return Calibration(-math.inf, 1.0)
    spread = max(float(np.std(values)) / 2, 1e-6)
    levels, at = np.unique(values, return_inverse=True)
    found = np.bincount(at, weights * positive, len(levels))
    wrong = np.bincount(at, weights * ~positive, len(levels))
    found, wrong = (np.cumsum(x[::-1])[::-1] / x.sum() for x in (found, wrong))
    best = int(np.argmax(found - false_cost * wrong))
    below = levels[best - 1] if best else levels[best]
    return Calibration(float((levels[best] + below) / 2), spread)
