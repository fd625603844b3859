"""Sums over neighbouring rows of ordered samples, for all specs in one pass.

Each task walks through its stretch of every sample and keeps the sums of products of first differences (``steps``), of
their own differences (``turns``) and of the rows of the central half (``middle``), with the two rows at either end.
Stretches are then joined end to end: what is missing between two of them depends on those four rows only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

MATRICES = ("steps", "turns", "middle")


@dataclass
class Stretch:
    """Consecutive rows of one sample, reduced to their ends and sums."""

    first: int
    n: int
    head: np.ndarray
    tail: np.ndarray
    steps: np.ndarray
    turns: np.ndarray
    middle: np.ndarray

    @classmethod
    def of(cls, first: int, rows: np.ndarray, middle: np.ndarray) -> Stretch:
        ones = np.column_stack([np.ones(len(middle)), middle])
        return cls(first, len(rows), rows[:2], rows[-2:], *_products(rows), ones.T @ ones)

    def join(self, later: Stretch) -> Stretch:
        """This stretch and the one right after it."""
        seam = np.concatenate([self.tail, later.head])
        step = later.head[:1] - self.tail[-1:]
        turns = _products(seam)[1]
        return Stretch(
            self.first, self.n + later.n, np.concatenate([self.head, later.head])[:2], np.concatenate([self.tail, later.tail])[-2:],
            self.steps + later.steps + step.T @ step, self.turns + later.turns + turns, self.middle + later.middle,
        )


def _products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    step = np.diff(rows, axis=0)
    turn = np.diff(step, axis=0)
    return step.T @ step, turn.T @ turn


def central_half(n: int) -> tuple[int, int]:
    """First position and number of rows of the central half of ``n`` rows."""
    return math.ceil(1 + (n - 1) / 4), n // 2


Batches = Iterator[pa.RecordBatch]


def serial_sums(rows: DataFrame, sizes: dict[int, int], prepare: Callable[[Batches], Batches] | None = None) -> dict[int, Stretch]:
    """The whole sample of each spec as one stretch, from ``rows(spec_id, position, values)``.

    ``sizes`` has the rows of each sample. Only one row for each task and spec leaves the tasks. With ``prepare``, tasks
    first make these columns of the batches of ``rows``.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_runs: dict[int, Stretch] = {}
        done: list[tuple[int, Stretch]] = []
        for batch in prepare(batches) if prepare else batches:
            specs, places = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lists = batch.column(2)
            ends = np.cumsum([0, *lists.value_lengths().to_numpy()])
            values = lists.flatten().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(specs) != 0) | (np.diff(places) != 1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(specs)]):
                if a == b:
                    continue
                spec, block = int(specs[a]), values[ends[a] : ends[b]].reshape(b - a, -1)
                start, length = central_half(sizes[spec])
                run = Stretch.of(int(places[a]), block, block[(places[a:b] >= start) & (places[a:b] < start + length)])
                before = open_runs.pop(spec, None)
                if before and before.first + before.n == run.first:
                    run = before.join(run)
                elif before:
                    done.append((spec, before))
                open_runs[spec] = run
        done += open_runs.items()
        if done:
            yield pa.RecordBatch.from_pydict({
                "spec_id": [k for k, _ in done], "first": [r.first for _, r in done], "n": [r.n for _, r in done],
                **{name: [getattr(r, name).ravel() for _, r in done] for name in ("head", "tail", *MATRICES)},
            })

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        runs = [_stretch(row) for row in found.sort_values("first").itertuples()]
        whole = runs[0]
        for run in runs[1:]:
            whole = whole.join(run)
        values = {name: [getattr(whole, name).ravel()] for name in ("head", "tail", *MATRICES)}
        return pd.DataFrame({"spec_id": found["spec_id"].iloc[:1].to_numpy(), "first": [whole.first], "n": [whole.n], **values})

    schema = "spec_id long, first long, n long, " + ", ".join(f"{name} array<double>" for name in ("head", "tail", *MATRICES))
    parts = (rows if prepare else rows.select("spec_id", "position", "values")).mapInArrow(reduce, schema)
    return {row.spec_id: _stretch(row) for row in parts.groupBy("spec_id").applyInPandas(merge, schema).collect()}


def _stretch(row) -> Stretch:
    width = math.isqrt(len(row.steps))
    shaped = {name: np.asarray(getattr(row, name), float).reshape(-1, width) for name in ("head", "tail", "steps", "turns")}
    return Stretch(first=int(row.first), n=int(row.n), middle=np.asarray(row.middle, float).reshape(width + 1, width + 1), **shaped)
