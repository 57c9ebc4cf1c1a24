"""Gradient-boosted decision trees for yes-no labels, kept as flat node arrays.

All trees share five arrays: the feature and threshold of each node, its two
children and its value. Leaves lead to themselves, so scoring walks every row
down by the same number of steps without a branch. A feature may be bound to
act in one direction only: a split that breaks the direction is never made,
and the values below a split stay on their side of its midpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Flattened ensemble; ``roots`` has the first node of each tree."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        rows = np.arange(len(x))
        score = np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            score += self.value[node]
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, direction: list[int], trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fit by second-order boosting on quantile bins.

    ``direction`` has +1, -1 or 0 for each feature: the score may only rise
    with it, only fall, or move freely. Without rows of both labels the model
    is the constant share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "right", "value")}
    roots: list[int] = []
    if len(np.unique(y)) > 1:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
        score = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            roots.append(len(nodes["value"]))
            _grow(nodes, binned, cuts, direction, p - y, p * (1 - p), np.arange(len(y)), depth, (-np.inf, np.inf), rate, smooth, bins, score)
    return Trees(base, depth, *(np.array(v, t) for v, t in ((roots, np.int64), (nodes["feature"], np.int64), (nodes["threshold"], float), (nodes["left"], np.int64), (nodes["right"], np.int64), (nodes["value"], float))))


def _grow(nodes, binned, cuts, direction, grad, hess, rows, depth, limits, rate, smooth, bins, score) -> int:
    """Add the subtree for ``rows``, move their scores, and return its first node."""
    me = len(nodes["value"])
    weight = lambda g, h: np.clip(-g / (h + smooth), *limits)
    for k, v in (("feature", 0), ("threshold", np.inf), ("left", me), ("right", me), ("value", 0.0)):
        nodes[k].append(v)
    g, h = grad[rows].sum(), hess[rows].sum()
    best = (1e-3, None)
    for f in range(binned.shape[1]) if depth else ():
        b = binned[rows, f]
        gl, hl = (np.cumsum(np.bincount(b, v[rows], bins))[:-1] for v in (grad, hess))
        wl, wr = weight(gl, hl), weight(g - gl, h - hl)
        gain = -(gl * wl + (hl + smooth) * wl**2 / 2) - ((g - gl) * wr + (h - hl + smooth) * wr**2 / 2)
        gain[(hl < 1) | (h - hl < 1) | (direction[f] * (wr - wl) < 0)] = -np.inf
        k = int(np.argmax(gain[: len(cuts[f])])) if len(cuts[f]) else 0
        whole = weight(g, h)
        better = gain[k] + g * whole + (h + smooth) * whole**2 / 2
        if len(cuts[f]) and better > best[0]:
            best = (better, (f, k, wl[k], wr[k]))
    if best[1] is None:
        nodes["value"][me] = rate * float(weight(g, h))
        score[rows] += nodes["value"][me]
        return me
    f, k, wl, wr = best[1]
    middle, (low, high) = (wl + wr) / 2, limits
    sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: (limits, limits)}[direction[f]]
    goes = binned[rows, f] <= k
    nodes["feature"][me], nodes["threshold"][me] = f, float(cuts[f][k])
    for side, part, bound in (("left", rows[goes], sides[0]), ("right", rows[~goes], sides[1])):
        nodes[side][me] = _grow(nodes, binned, cuts, direction, grad, hess, part, depth - 1, bound, rate, smooth, bins, score)
    return me
