"""Row diagnostics of many fitted models of one table, from one scan.

Each task evaluates all models over its batches in NumPy. The size of a plan then depends on the number of columns, not
on the number of terms times terms of every model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DIAGNOSTICS = (
    "spec_id bigint, row_id bigint, order_ts timestamp_ntz, y double, fitted double, residual double, hat double, "
    "sigma_loo double, std_resid double, cooks_d double, values array<double>"
)


Samples = dict[int, tuple[Column, list[str]]]


def _blocks(columns: dict[str, Column], samples: Samples):
    """Function that gives the rows of each sample in a batch: its key, their places and their values."""
    cols = list(columns)
    picked = {k: [cols.index(name) for name in names] for k, (_, names) in samples.items()}

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype("float64") for c in cols])
        for k, places in picked.items():
            rows = np.flatnonzero(batch.column(f"in_{k}").to_numpy(zero_copy_only=False))
            if len(rows):
                yield k, rows, x[np.ix_(rows, places)]

    return blocks


def _shared(columns: dict[str, Column], samples: Samples) -> list[Column]:
    return [*[c.alias(name) for name, c in columns.items()], *[member.alias(f"in_{k}") for k, (member, _) in samples.items()]]


def measures(model, terms: np.ndarray, y: np.ndarray, least: float | np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Diagnostics of complete rows of one model; measures that a row does not have are NaN.

    ``least`` is the leverage of a row at the mean of all terms, by default one over the rows.
    """
    kept = model.kept
    centered = terms[:, kept] - model.means[kept]
    fitted = model.coef[0] + terms[:, kept] @ np.array([model.coef[j + 1] for j in kept], dtype=float)
    residual = y - fitted
    hat = (1.0 / model.n if least is None else least) + np.einsum("ij,ij->i", centered @ model.inv[np.ix_(kept, kept)], centered)
    rest = np.where(1.0 - hat > 1e-12, 1.0 - hat, math.nan)
    free = model.n - model.p - 1
    with np.errstate(all="ignore"):
        loo = np.sqrt((model.sse - residual**2 / rest) / (free if free > 0 else math.nan))
        std = residual / np.sqrt((model.s2 if model.s2 > 0 else math.nan) * rest)
        cooks = std**2 * hat / (model.p * rest)
    return dict(centered=centered, fitted=fitted, residual=residual, hat=hat, rest=rest, loo=loo, std=std, cooks=cooks)


def diagnostic_columns(y: np.ndarray, m: dict[str, np.ndarray], values: np.ndarray) -> list[pa.Array]:
    """``y`` and the columns after it in ``DIAGNOSTICS``, from the measures of the rows."""
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    known = [pa.array(v) for v in (y, m["fitted"], m["residual"], m["hat"])]
    partly = [pa.array(m[name], mask=~np.isfinite(m[name])) for name in ("loo", "std", "cooks")]
    return [*known, *partly, pa.ListArray.from_arrays(ends, values.ravel())]


def diagnose(
    columns: dict[str, Column], samples: Samples, models: dict, wanted: Sequence[str], starts: dict[int, dict[int, int]] | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that turns batches of ``shared_columns`` into the columns ``wanted`` of ``DIAGNOSTICS``, a batch for each sample.

    With ``starts`` the rows come in order and have a column ``stretch``: a task adds each row's ``position`` in its sample,
    counted from the rows that the sample has before the task's stretch.
    """
    blocks = _blocks(columns, samples)
    arrow = to_arrow_schema(diagnostics_schema(wanted))
    names = StructType.fromDDL(DIAGNOSTICS).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[int, int] = {}
        for batch in batches:
            if starts and batch.num_rows and not before:
                before = dict(starts[batch.column("stretch")[0].as_py()])
            for k, rows, part in blocks(batch):
                keys = batch.select(["row_id", "order_ts"]).take(pa.array(rows)).columns
                m = measures(models[k], part[:, :-1], part[:, -1])
                values = np.column_stack([m["centered"], m["residual"]])
                found = dict(zip(names, [pa.array(np.full(len(rows), k)), *keys, *diagnostic_columns(part[:, -1], m, values)]))
                if starts:
                    found["position"] = pa.array(np.arange(before[k] + 1, before[k] + len(rows) + 1))
                    before[k] += len(rows)
                yield pa.RecordBatch.from_arrays([found[f.name].cast(f.type) for f in arrow], schema=arrow)

    return run


def diagnostics_schema(wanted: Sequence[str]) -> StructType:
    fields = StructType.fromDDL(f"{DIAGNOSTICS}, position bigint")
    return StructType([fields[name] for name in wanted])


def shared_columns(row_key: str, order_key: str, columns: dict[str, Column], samples: Samples) -> list[Column]:
    """What the models need of a table's rows: their key and time, the terms and outcomes, and the samples they belong to."""
    return [F.col(row_key).cast("long").alias("row_id"), F.col(order_key).cast("timestamp_ntz").alias("order_ts"), *_shared(columns, samples)]


def row_diagnostics(
    df: DataFrame, row_key: str, order_key: str, columns: dict[str, Column], samples: Samples, models: dict, wanted: Sequence[str]
) -> DataFrame:
    """The columns ``wanted`` of ``DIAGNOSTICS`` for the rows of every sample under its model.

    ``columns`` and ``samples`` are those of ``moments.sample_moments``; a sample's last column is its outcome. ``values``
    holds the non-aliased terms less their means, then the residual.
    """
    return df.select(*shared_columns(row_key, order_key, columns, samples)).mapInArrow(diagnose(columns, samples, models, wanted), diagnostics_schema(wanted))


def _totals(df: DataFrame, sums: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """Vectors that ``sums`` finds in the batches, added up for each key; one vector for each task and key is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in sums(batch):
                found[k] = found.get(k, 0.0) + part
        for k, part in found.items():
            yield pa.RecordBatch.from_pydict({"spec_id": np.full(len(part), k), "place": np.arange(len(part)), "part": part})

    parts = df.mapInArrow(run, "spec_id long, place long, part double")
    out: dict[int, list[float]] = {}
    # The number of rows depends on the models' terms only.
    for r in parts.groupBy("spec_id", "place").agg(F.sum("part").alias("total")).orderBy("spec_id", "place").collect():
        out.setdefault(r.spec_id, []).append(r.total)
    return {k: np.array(v) for k, v in out.items()}


def squared_residual_sums(diagnostics: DataFrame) -> dict[int, np.ndarray]:
    """Per model: the sums of squared residuals times each centered term, then the sum of their squares."""

    def sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        specs, lists = batch.column(0).to_numpy(), batch.column(1)
        ends = np.cumsum([0, *lists.value_lengths().to_numpy()])
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(specs)) + 1), len(specs)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                block = flat[ends[a] : ends[b]].reshape(b - a, -1)
                squares = block[:, -1] ** 2
                yield int(specs[a]), np.append(squares @ block[:, :-1], squares @ squares)

    return _totals(diagnostics.select("spec_id", "values"), sums)


def refit_sums(df: DataFrame, columns: dict[str, Column], samples: Samples, models: dict) -> dict[int, np.ndarray]:
    """Per model, what a refit without influential rows and robust standard errors need.

    Products of (1, terms, outcome), less their means, over the rows with Cook's distance up to 4 / (n - k - 1); then
    products of (1, non-aliased terms), less their means, weighted by (residual / (1 - leverage)) squared, over all rows.
    """
    blocks = _blocks(columns, samples)

    def sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for k, rows, part in blocks(batch):
            model = models[k]
            m = measures(model, part[:, :-1], part[:, -1])
            ones = np.ones((len(rows), 1))
            stays = ~(m["cooks"] * (model.n - model.p) > 4.0)
            kept = np.hstack([ones, part - model.means])[stays]
            scaled = np.hstack([ones, m["centered"]]) * np.nan_to_num(m["residual"] / m["rest"])[:, None]
            yield k, np.concatenate([(kept.T @ kept).ravel(), (scaled.T @ scaled).ravel()])

    return _totals(df.select(*_shared(columns, samples)), sums)


def prediction_sums(df: DataFrame, columns: dict[str, Column], samples: Samples, steps: dict[int, tuple]) -> dict[int, np.ndarray]:
    """Per model: rows, sum and sum of squares of the outcome less ``center``, then each step's squared errors.

    ``steps`` has for each model (center, intercepts, slopes), with one column of slopes for each step.
    """
    blocks = _blocks(columns, samples)

    def sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for k, rows, part in blocks(batch):
            center, intercepts, slopes = steps[k]
            y = part[:, -1]
            errors = y[:, None] - intercepts - part[:, :-1] @ slopes
            yield k, np.array([len(rows), (y - center).sum(), ((y - center) ** 2).sum(), *(errors**2).sum(axis=0)])

    return _totals(df.select(*_shared(columns, samples)), sums)
