"""Save a fitted model as a table and apply it to the rows of any other table, without its training data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hierstat.functions import distributions as dist
from hierstat.plans.models import ModelSet
from hierstat.session import work_dir

STORED = (
    "outcome string, n long, p int, sse double, intercept double, terms array<struct<predictor: string, level: string, number: double, "
    "slope: double, mean: double>>, baselines array<struct<predictor: string, level: string, number: double>>, inverse array<double>"
)
SCORES = ("predicted", "ci_low", "ci_high", "pi_low", "pi_high")


def save_model(ms: ModelSet, spec_id: int, path: str) -> None:
    """Write the final model of a spec to ``path``: one row with its terms, their means and the inverse of their products."""
    spec, fm = ms.spec(spec_id), ms.final_models[spec_id]

    def level(value: object) -> dict:
        return dict(level=value if isinstance(value, str) else None, number=None if value is None or isinstance(value, str) else float(value))

    sources = spec.term_sources()
    terms = [Row(predictor=sources[j][1], **level(sources[j][2]), slope=fm.coef[j + 1], mean=float(fm.means[j])) for j in fm.kept]
    # Levels without a term of their own: the baseline, and those that other terms make redundant.
    others = [Row(predictor=f, **level(spec.levels[f][0][1])) for f in sorted(spec.factors) if spec.levels.get(f)]
    others += [Row(predictor=p, **level(v)) for j, (_, p, v) in enumerate(sources) if v is not None and j not in fm.kept]
    inverse = fm.inv[np.ix_(fm.kept, fm.kept)].ravel().tolist()
    row = Row(outcome=spec.outcome, n=fm.n, p=fm.p, sse=fm.sse, intercept=fm.coef[0], terms=terms, baselines=others, inverse=inverse)
    ms.spark.createDataFrame([row], STORED).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> Row:
    """A saved model: the one row of its table."""
    return spark.read.schema(STORED).parquet(path).first()


def score(df: DataFrame, model: Row, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` with the model's prediction and its 95% confidence and prediction bounds, one row per row.

    Predictors are the columns of the same names. A row that misses one, or has a level the model does not know, has no
    prediction. Without degrees of freedom there are no bounds.
    """
    work_dir(df.sparkSession)
    terms, free = model.terms, model.n - model.p
    predictors = list(dict.fromkeys(t.predictor for t in [*terms, *model.baselines]))
    texts = {t.predictor for t in [*terms, *model.baselines] if t.level is not None}
    means, slopes = np.array([t.mean for t in terms]), np.array([t.slope for t in terms])
    inverse = np.array(model.inverse).reshape(len(terms), len(terms))
    reach = dist.t_quantile(0.975, free) * math.sqrt(model.sse / free) if free > 0 else math.nan

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = dict(zip(predictors, batch.columns[len(keep):]))
            known = np.ones(batch.num_rows, bool)
            seen: dict[str, np.ndarray] = {}
            x = np.zeros((batch.num_rows, len(terms)))

            def matches(t: Row) -> np.ndarray:
                is_level = pc.equal(cells[t.predictor], t.level if t.level is not None else t.number)
                found = is_level.fill_null(False).to_numpy(zero_copy_only=False)
                seen[t.predictor] = seen.get(t.predictor, False) | found
                return found

            for j, t in enumerate(terms):
                if t.level is None and t.number is None:
                    x[:, j] = cells[t.predictor].to_numpy(zero_copy_only=False)
                    known &= np.isfinite(x[:, j])
                else:
                    x[:, j] = matches(t)
            for t in model.baselines:
                matches(t)
            for found in seen.values():
                known &= found
            centered = x - means
            predicted = model.intercept + x @ slopes
            leverage = 1.0 / model.n + np.einsum("ij,ij->i", centered @ inverse, centered)
            ci, pi = reach * np.sqrt(np.maximum(leverage, 0)), reach * np.sqrt(1.0 + leverage)
            results = predicted, predicted - ci, predicted + ci, predicted - pi, predicted + pi
            arrays = [pa.array(v, mask=~known | ~np.isfinite(v)) for v in results]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], [*keep, *SCORES])

    columns = [F.col(p).cast("string" if p in texts else "double").alias(f"_x{i}") for i, p in enumerate(predictors)]
    schema = T.StructType([*df.select(*keep).schema, *[T.StructField(c, T.DoubleType()) for c in SCORES]])
    return df.select(*keep, *columns).mapInArrow(run, schema)
