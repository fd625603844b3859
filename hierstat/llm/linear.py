"""A linear scorer over hashed features, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Buckets that features are hashed into; bucket 0 is the constant of every text.
BUCKETS = 1 << 18


def bucket_sets(column: pa.ChunkedArray) -> list[np.ndarray | None]:
    """The lists of a column as arrays that share its memory."""
    lists = column.combine_chunks()
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    found = np.split(lists.flatten().to_numpy(), ends[:-1]) if len(lists) else []
    return [x if known else None for x, known in zip(found, lists.is_valid().to_pylist())]


@dataclass
class Rows:
    """Sets of buckets, one for each text, laid end to end."""

    buckets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> Rows:
        """Adds the constant, so that no row is empty."""
        full = [np.append(x, 0) for x in sets]
        sizes = np.array([len(x) for x in full], np.int64)
        return cls(np.concatenate([np.zeros(0, np.int64), *full]).astype(np.int64), np.cumsum(sizes) - sizes)

    def score(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.buckets], self.starts) if len(self.starts) else np.zeros(0)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Sum over the rows of each bucket of the row's value."""
        sizes = np.diff(np.append(self.starts, len(self.buckets)))
        return np.bincount(self.buckets, np.repeat(values, sizes), BUCKETS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(
    rows: Rows,
    labels: np.ndarray,
    pairs: tuple[Rows, Rows] | None = None,
    penalty: float = 0.0,
    sparsity: float = 3e-4,
    rounds: int = 300,
    rate: float = 1.0,
) -> np.ndarray:
    """Weights of a logistic model for labels from 0 to 1.

    ``sparsity`` is the weight of the absolute values, which keeps buckets at zero that say little. ``pairs`` are texts
    whose scores should be equal; ``penalty`` is the weight of their squared difference. Without rows all weights are 0.
    """
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    n = max(1, len(labels))
    if len(labels):
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weights[0] = np.log(share / (1 - share))
    for _ in range(rounds if len(labels) else 0):
        slope = rows.spread(sigmoid(rows.score(weights)) - labels) / n
        if pairs and len(pairs[0].starts):
            apart = (pairs[0].score(weights) - pairs[1].score(weights)) * penalty / len(pairs[0].starts)
            slope += pairs[0].spread(apart) - pairs[1].spread(apart)
        seen += slope**2
        step = rate / np.sqrt(seen)
        weights -= step * slope
        weights[1:] = np.sign(weights[1:]) * np.maximum(0, np.abs(weights[1:]) - step[1:] * sparsity)
    return weights
