"""The one aggregation behind every model, and the solve that follows it.

``sample_moments`` and ``grouped_moments`` reduce samples to their size, column
means and sample covariances. Tasks add up their own rows first, so nothing
row-level is shuffled. ``moment_columns`` states the same as plain aggregates
for streams, which keep them as state.

``solve`` turns each moments row into one row per step of the block-wise
model with ``mapInPandas``, so grouped fits (per unit, wave or site) are
solved on the executors as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hierstat.functions.ols import BlockFit, anova_rows, change_rows, fit_steps, unpack_moments


def moment_columns(cols: Sequence[str]) -> list[Column]:
    """Aggregate expressions: n, means and upper-triangle covariances of ``cols``."""
    pairs = [F.covar_samp(cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))]
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in cols]).alias("means"),
        F.array(*pairs).alias("covs"),
    ]


def _terms_of(sums: int) -> int:
    """Number of columns whose sums and products make ``sums`` values."""
    return int((np.sqrt(9 + 8 * sums) - 3) / 2 + 0.5)


def _partial_sums(blocks: Callable, schema: pa.Schema):
    """Task that adds up values and products of every group; ``blocks`` finds (key, values) in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for key, part in blocks(batch):
                n, total, products = found.get(key, (0, 0.0, 0.0))
                found[key] = n + len(part), total + part.sum(axis=0), products + part.T @ part
        for key, (n, total, products) in found.items():
            if n:
                values = np.concatenate([total, products[np.triu_indices(len(total))]])
                counts = np.zeros(len(values), dtype=np.int64)
                counts[0] = n
                arrays = [pa.array([key] * len(values), schema.field(0).type), pa.array(np.arange(len(values), dtype=np.int32)),
                          pa.array(values), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def _centered(key: str, shift_of: Callable):
    """Task that turns sums of shifted values into means and sample covariances."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            means, covs = [], []
            for value, n, sums in zip(pdf[key], pdf["n"], pdf["sums"]):
                m = _terms_of(len(sums))
                i, j = np.triu_indices(m)
                mean = np.asarray(sums[:m]) / n
                means.append(mean + shift_of(value))
                covs.append((np.asarray(sums[m:]) - n * mean[i] * mean[j]) / max(n - 1, 1))
            yield pd.DataFrame({key: pdf[key], "n": pdf["n"], "means": means, "covs": covs})

    return run


def _moments(df: DataFrame, key: T.StructField, cols: list[str], split: Callable, shift_of: Callable, shift: np.ndarray) -> DataFrame:
    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
        x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype("float64") for c in cols]) - shift
        for value, rows, picked in split(batch):
            yield value, x[rows][:, picked]

    return _summed_blocks(df, key, blocks, shift_of)


def _summed_blocks(df: DataFrame, key: T.StructField, blocks: Callable, shift_of: Callable) -> DataFrame:
    sums = T.StructType([key, T.StructField("_idx", T.IntegerType()), T.StructField("_val", T.DoubleType()),
                         T.StructField("_n", T.LongType())])
    partial = df.mapInArrow(_partial_sums(blocks, to_arrow_schema(sums)), sums)
    summed = partial.groupBy(key.name, "_idx").agg(F.sum("_val").alias("_val"), F.sum("_n").alias("_n"))
    # One row per group holds its m + m (m + 1) / 2 sums.
    packed = summed.groupBy(key.name).agg(
        F.sum("_n").alias("n"), F.array_sort(F.collect_list(F.struct("_idx", "_val"))).getField("_val").alias("sums")
    )
    out = T.StructType([key, T.StructField("n", T.LongType()), T.StructField("means", T.ArrayType(T.DoubleType())),
                        T.StructField("covs", T.ArrayType(T.DoubleType()))])
    return packed.mapInPandas(_centered(key.name, shift_of), out)


def _column_means(df: DataFrame, cols: list[str]) -> np.ndarray:
    row = df.agg(*[F.avg(c) for c in cols]).first()
    return np.array([0.0 if v is None or v != v else v for v in row])


def _groups(column: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Each value of a column with the places where it stands."""
    coded = column.dictionary_encode(null_encoding="encode")
    codes, values = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    order = np.argsort(codes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
        if len(rows):
            yield values[codes[rows[0]]], rows


def listed_moments(df: DataFrame, key: str) -> DataFrame:
    """Moments of groups whose models have columns of their own: one row per value of ``key``, as ``grouped_moments`` gives.

    ``df`` has ``key`` and ``values``, a list that is equally long, and in the same order, in all rows of a group. Values
    should be relative to something near their means.
    """

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
        lists = batch.column("values")
        ends, flat = np.cumsum([0, *lists.value_lengths().to_numpy()]), lists.flatten().to_numpy(zero_copy_only=False)
        for value, rows in _groups(batch.column(key)):
            width = ends[rows[0] + 1] - ends[rows[0]]
            yield value, flat[ends[rows][:, None] + np.arange(width)]

    return _summed_blocks(df.select(key, "values"), T.StructField(key, df.schema[key].dataType), blocks, lambda value: 0.0)


def grouped_moments(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per value of ``key``: ``n``, ``means`` and ``covs`` (upper triangle) of its rows of ``cols``.

    Each task multiplies its batches in NumPy and emits its sums, so a group holding a third of all rows costs no more
    than any other. Values are taken relative to the exact column means, so large offsets do not cancel.
    """
    cols = list(cols)
    shift = _column_means(df, cols)
    everything = np.arange(len(cols))

    def split(batch: pa.RecordBatch):
        for value, rows in _groups(batch.column(key)):
            yield value, rows, everything

    field = T.StructField(key, df.schema[key].dataType)
    return _moments(df.select(key, *cols), field, cols, split, lambda value: shift, shift)


def sample_moments(df: DataFrame, columns: dict[str, Column], samples: dict[int, tuple[Column, list[str]]]) -> DataFrame:
    """Moments of many samples of one table, from one scan: ``spec_id``, ``n``, ``means``, ``covs``.

    ``columns`` names the numbers that the samples share; a sample is the condition for its rows and the names of its
    columns. Samples without rows give no row.
    """
    cols = list(columns)
    wanted = df.select(*[c.alias(name) for name, c in columns.items()],
                       *[member.alias(f"in_{k}") for k, (member, _) in samples.items()])
    shift = _column_means(wanted, cols)
    picked = {k: np.array([cols.index(name) for name in names]) for k, (_, names) in samples.items()}

    def split(batch: pa.RecordBatch):
        for k, positions in picked.items():
            yield k, np.flatnonzero(batch.column(f"in_{k}").to_numpy(zero_copy_only=False)), positions

    return _moments(wanted, T.StructField("spec_id", T.LongType()), cols, split, lambda k: shift[picked[k]], shift)


STEP_FIELDS = [
    ("step", T.IntegerType()),
    ("block_name", T.StringType()),
    ("n", T.LongType()),
    ("p", T.IntegerType()),
    ("sse", T.DoubleType()),
    ("sst", T.DoubleType()),
    ("r_squared", T.DoubleType()),
    ("adj_r_squared", T.DoubleType()),
    ("f_statistic", T.DoubleType()),
    ("f_p_value", T.DoubleType()),
    ("sigma", T.DoubleType()),
    ("log_lik", T.DoubleType()),
    ("aic", T.DoubleType()),
    ("bic", T.DoubleType()),
    ("delta_r2", T.DoubleType()),
    ("df_change", T.IntegerType()),
    ("f_change", T.DoubleType()),
    ("p_change", T.DoubleType()),
    ("stars", T.StringType()),
    ("significant", T.BooleanType()),
    ("cohens_f2", T.DoubleType()),
    ("anova_df", T.IntegerType()),
    ("anova_sum_sq", T.DoubleType()),
    ("anova_f", T.DoubleType()),
    ("anova_p", T.DoubleType()),
    ("is_final", T.BooleanType()),
    ("terms", T.ArrayType(T.StringType())),
    ("estimate", T.ArrayType(T.DoubleType())),
    ("std_error", T.ArrayType(T.DoubleType())),
    ("t_value", T.ArrayType(T.DoubleType())),
    ("p_value", T.ArrayType(T.DoubleType())),
    ("ci_low", T.ArrayType(T.DoubleType())),
    ("ci_high", T.ArrayType(T.DoubleType())),
    ("means", T.ArrayType(T.DoubleType())),
    ("inv", T.ArrayType(T.DoubleType())),
    ("cross", T.ArrayType(T.DoubleType())),
    # Only for models with an absorbed factor, which have no ``means``, ``inv`` and ``cross``.
    ("scales", T.ArrayType(T.DoubleType())),
    ("gvif", T.ArrayType(T.StructType().add("predictor", "string").add("df", "integer").add("gvif", "double"))),
]


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and not np.isfinite(v):
        return None
    return v


def step_rows(fit: BlockFit, terms: list[str], names: list[str]) -> list[dict]:
    """The columns ``STEP_FIELDS`` of every step; those that hold matrices are null."""
    rows = []
    for st, ch, av in zip(fit.steps, change_rows(fit), anova_rows(fit)):
        row = dict.fromkeys(name for name, _ in STEP_FIELDS)
        row.update(
            step=st.step, block_name=names[st.step - 1], n=fit.n, p=st.p, sse=st.sse, sst=fit.sst,
            r_squared=_none(st.r2), adj_r_squared=_none(st.adj_r2), f_statistic=_none(st.f),
            f_p_value=_none(st.f_p), sigma=_none(st.sigma), log_lik=_none(st.log_lik),
            aic=_none(st.aic), bic=_none(st.bic), delta_r2=_none(ch["delta_r2"]),
            df_change=ch["df_change"], f_change=_none(ch["f_change"]),
            p_change=_none(ch["p_change"]), stars=ch["stars"], significant=ch["significant"],
            cohens_f2=_none(ch["cohens_f2"]), anova_df=av["df"], anova_sum_sq=_none(av["sum_sq"]),
            anova_f=_none(av["f"]), anova_p=_none(av["p_value"]), is_final=st.step == len(fit.steps),
            terms=["(Intercept)", *terms[: st.n_terms]],
            estimate=[_none(v) for v in st.coef], std_error=[_none(v) for v in st.se],
            t_value=[_none(v) for v in st.t], p_value=[_none(v) for v in st.p_value],
            ci_low=[_none(v) for v in st.ci_low], ci_high=[_none(v) for v in st.ci_high],
        )
        rows.append(row)
    return rows


def _solver(key_names: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                n, terms = int(rec["n"]), list(rec["terms"])
                mean, cross = unpack_moments(n, list(rec["means"]), list(rec["covs"]))
                fit = fit_steps(n, mean, cross, [int(x) for x in rec["step_sizes"]])
                rows = step_rows(fit, terms, list(rec["block_names"]))
                rows[-1].update(means=mean.tolist(), inv=fit.final.inv.ravel().tolist(), cross=cross.ravel().tolist())
                out.extend({key: rec[key] for key in key_names} | row for row in rows)
            yield pd.DataFrame(out, columns=[*key_names, *[f for f, _ in STEP_FIELDS]])
    return run


def solve(moment_rows: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """One row per group and step of the block-wise model.

    ``moment_rows`` holds the keys, ``n``, ``means``, ``covs`` and the model
    layout: ``terms`` (array of term names, outcome excluded), ``step_sizes``
    (cumulative term counts) and ``block_names``.
    """
    key_fields = [moment_rows.schema[k] for k in key_names]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField(name, dtype, True) for name, dtype in STEP_FIELDS]
    )
    return moment_rows.mapInPandas(_solver(list(key_names)), schema)
