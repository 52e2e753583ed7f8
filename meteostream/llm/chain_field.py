"""A linear-chain conditional random field over two labels, trained and scored with numpy.

Chains of many sequences are computed side by side.  A step from one item to the next is a 2 x 2
matrix, so what reaches an item from either side is a product of matrices; products over ever
longer stretches give all of them in as many passes as the logarithm of the longest sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainField:
    """Label 1 against label 0: ``weights`` of an item's features, log potentials of first labels and of steps."""

    weights: np.ndarray  # (features,)
    start: np.ndarray    # (2,)
    step: np.ndarray     # (2, 2) from, to


def _products(m: np.ndarray, longest: int) -> np.ndarray:
    """For each matrix the product of all from its sequence's first on, up to a factor.

    First matrices have equal rows, so what lies before them only adds a factor.
    """
    reach = 1
    while reach < longest:
        a, b = m[:, :, :-reach], m[:, :, reach:]
        joined = np.stack([np.stack([a[i, 0] * b[0, j] + a[i, 1] * b[1, j] for j in (0, 1)]) for i in (0, 1)])
        m = np.concatenate([m[:, :, :reach], joined / joined.sum(axis=(0, 1))], axis=2)
        reach *= 2
    return m


def _messages(field: ChainField, x: np.ndarray, lengths: np.ndarray):
    odds = np.clip(x @ field.weights, -30, 30)
    own = np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))])  # label, item
    first = np.concatenate([[0], lengths.cumsum()[:-1]]).astype(np.int64)
    into = np.exp(field.step)[:, :, None] * own[None]
    into[:, :, first] = (np.exp(field.start)[:, None] * own[:, first])[None]
    longest = int(lengths.max(initial=0))
    forward = _products(into / into.sum(axis=(0, 1)), longest)[0]
    # Seen from the end: transposed steps to the next item, with nothing after a last one.
    after = np.ones_like(into)
    after[:, :, :-1] = into[:, :, 1:]
    after[:, :, first + lengths - 1] = 1
    back = after.transpose(1, 0, 2)[:, :, ::-1]
    backward = _products(back / back.sum(axis=(0, 1)), longest)[0][:, ::-1]
    return own, first, forward, backward


def marginals(field: ChainField, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every item; ``x`` holds the sequences one after another, none empty."""
    if not len(x):
        return np.zeros(0)
    _, _, forward, backward = _messages(field, x, lengths)
    both = forward * backward
    return both[1] / both.sum(axis=0)


def fit(x: np.ndarray, y: np.ndarray, lengths: np.ndarray, passes: int = 150, rate: float = 0.1, l2: float = 1e-3) -> ChainField:
    """Maximise the likelihood of the label sequences ``y`` by Adam's gradient steps over all rows."""
    k = x.shape[1]
    weights = np.zeros(k + 6)
    if not len(x):
        return ChainField(weights[:k], weights[k:k + 2], weights[k + 2:].reshape(2, 2))
    first = np.concatenate([[0], lengths.cumsum()[:-1]]).astype(np.int64)
    inner = np.ones(len(x), dtype=bool)
    inner[first] = False
    to = np.flatnonzero(inner)
    steps = np.bincount(2 * y[to - 1] + y[to], minlength=4).reshape(2, 2)
    starts = np.bincount(y[first], minlength=2)
    mean, square = np.zeros(k + 6), np.zeros(k + 6)
    for t in range(1, passes + 1):
        field = ChainField(weights[:k], weights[k:k + 2], weights[k + 2:].reshape(2, 2))
        own, _, forward, backward = _messages(field, x, lengths)
        both = forward * backward
        p = both / both.sum(axis=0)
        pair = forward[:, None, to - 1] * np.exp(field.step)[:, :, None] * (own * backward)[None, :, to]
        pair = (pair / pair.sum(axis=(0, 1))).sum(axis=2)
        slope = np.concatenate([x.T @ (y - p[1]), starts - p[:, first].sum(axis=1), (steps - pair).ravel()]) / len(x) - l2 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return ChainField(weights[:k], weights[k:k + 2], weights[k + 2:].reshape(2, 2))
