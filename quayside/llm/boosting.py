"""Gradient-boosted trees for yes/no labels, kept as flat numpy node arrays.

Features can be held monotonic: the predicted odds then never fall (+1) or never rise (-1) as the feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All nodes of all trees; a leaf points to itself, so every row takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of each row of features."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[each, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.odds(rows)))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60, depth: int = 3, rate: float = 0.15, bins: int = 32, smoothing: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 with second-order boosting on binned features.

    Without rows every prediction is even odds; with one kind of label, always that kind.
    """
    monotone = monotone or {}
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])] if len(rows) else []
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], 1) if len(rows) else rows
    score = np.full(len(rows), base)

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = slope[members], bend[members]
        value = float(np.clip(-g.sum() / (h.sum() + smoothing), low, high))
        at = len(nodes)
        nodes.append([0, 0.0, at, at, value * rate])
        best = (1e-6, None)
        for f in range(len(cuts)) if level < depth else ():
            size = len(cuts[f]) + 1
            gl = np.cumsum(np.bincount(binned[members, f], g, size))[:-1]
            hl = np.cumsum(np.bincount(binned[members, f], h, size))[:-1]
            gr, hr = g.sum() - gl, h.sum() - hl
            vl, vr = np.clip(-gl / (hl + smoothing), low, high), np.clip(-gr / (hr + smoothing), low, high)
            gain = -(gl * vl + (hl + smoothing) * vl**2 / 2) - (gr * vr + (hr + smoothing) * vr**2 / 2) + (g.sum() * value + (h.sum() + smoothing) * value**2 / 2)
            gain[(hl < 1e-3) | (hr < 1e-3) | (monotone.get(f, 0) * (vr - vl) < 0)] = -1
            if len(gain) and gain.max() > best[0]:
                i = int(gain.argmax())
                best = (float(gain[i]), (f, i, float(vl[i] + vr[i]) / 2))
        if best[1]:
            f, i, middle = best[1]
            goes_left = binned[members, f] <= i
            sign = monotone.get(f, 0)
            below = (low, min(high, middle)) if sign > 0 else (max(low, middle), high) if sign < 0 else (low, high)
            above = (max(low, middle), high) if sign > 0 else (low, min(high, middle)) if sign < 0 else (low, high)
            left = grow(members[goes_left], level + 1, *below)
            right = grow(members[~goes_left], level + 1, *above)
            nodes[at][:4] = [f, cuts[f][i], left, right]
        else:
            score[members] += value * rate
        return at

    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = chance - labels, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), 0, -10.0, 10.0))
    table = np.array(nodes or [[0, 0.0, 0, 0, 0.0]], float)
    return Trees(np.array(roots, int), table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4], depth, base)
