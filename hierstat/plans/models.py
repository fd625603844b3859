"""Validated specifications with their samples and fitted block-wise models.

``model_set(spark, data_dir)`` is the entry point of every model query. It
validates the specifications, finds factor levels, aggregates one moments
row per spec from one scan of each source table, solves every step on the executors and checkpoints that small fit table, so
all model queries of an application share one fit.

Row-level diagnostics of all models come from one more scan (``plans.rows``) and are never stored.
Series that need single terms use column expressions with the final model as
literals. Neither shuffles rows.
"""

from __future__ import annotations

import math
import threading
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hierstat.functions.frames import union_all
from hierstat.plans.absorb import absorbed_diagnostics, absorbed_fits
from hierstat.plans.moments import STEP_FIELDS, sample_moments, solve
from hierstat.plans.order import positions, stretches
from hierstat.plans.rows import diagnose, diagnostics_schema, row_diagnostics, shared_columns
from hierstat.plans.serial import Stretch, serial_sums
from hierstat.plans.specs import LEVELS, Spec, attach_levels, complete_condition, level_table, validate
from hierstat.session import files_key, table_path, work_dir
from hierstat.sources.survey import ANALYSIS_SOURCES, ORDER_KEY, ROW_KEY, analysis_table

_lock = threading.Lock()
_cache: dict[tuple[str, ...], "ModelSet"] = {}


@dataclass
class FinalModel:
    spec_id: int
    n: int
    p: int
    sse: float
    terms: list[str]
    coef: list[float | None]
    means: np.ndarray
    inv: np.ndarray
    cross: np.ndarray

    @property
    def kept(self) -> list[int]:
        return [j for j, b in enumerate(self.coef[1:]) if b is not None]

    @property
    def s2(self) -> float:
        return self.sse / (self.n - self.p) if self.n > self.p else math.nan


def term_expression(predictor: str, level) -> Column:
    col = F.col(predictor)
    if level is None:
        return col.cast("double")
    if isinstance(level, str):
        return F.when(col == F.lit(level), 1.0).otherwise(0.0)
    return F.when(col.cast("double") == F.lit(float(level)), 1.0).otherwise(0.0)


MOMENT_ROWS = (
    "spec_id bigint, n bigint, means array<double>, covs array<double>, terms array<string>, step_sizes array<int>, "
    "block_names array<string>"
)


def sample_columns(specs: list[Spec]) -> tuple[dict[str, Column], dict[int, tuple[Column, list[str]]]]:
    """Named term and outcome columns that the specs share, and the rows and column names of each spec."""
    names: dict[tuple, str] = {}
    samples = {}
    for s in specs:
        wanted = [(predictor, level) for _, predictor, level in s.term_sources()] + [(s.outcome, None)]
        samples[s.spec_id] = complete_condition(s.model_columns), [names.setdefault(w, f"c{len(names)}") for w in wanted]
    return {name: term_expression(*key) for key, name in names.items()}, samples


def spec_moments(df: DataFrame, specs: list[Spec]) -> DataFrame:
    """Moments and layout of every spec's model over ``df``, from one scan."""
    columns, samples = sample_columns(specs)
    layout = df.sparkSession.createDataFrame(
        [(s.spec_id, s.terms, s.step_sizes, [st.name for st in s.steps]) for s in specs],
        "spec_id bigint, terms array<string>, step_sizes array<int>, block_names array<string>",
    )
    # One row per spec on either side.
    return sample_moments(df, columns, samples).join(F.broadcast(layout), "spec_id")


def spec_fits(df: DataFrame, specs: list[Spec]) -> DataFrame:
    """One row per spec and step of the models over ``df`` (see ``plans.moments.STEP_FIELDS``)."""
    dense, wide = ([s for s in specs if (s.absorbed is None) == plain] for plain in (True, False))
    parts = [solve(spec_moments(df, dense), ["spec_id"])] if dense else []
    if wide:
        parts.append(absorbed_fits(df, wide, absorbed_columns))
    return union_all(df.sparkSession, parts, "spec_id bigint")


def absorbed_columns(spec: Spec) -> dict[str, Column]:
    """The terms of a spec without those of its absorbed factor, and its outcome."""
    terms = {f"t{i}": term_expression(predictor, level) for i, (_, predictor, level) in enumerate(spec.term_sources())}
    return terms | {"y": F.col(spec.outcome).cast("double")}


class ModelSet:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.spec_df = spark.read.parquet(table_path(data_dir, "model_specs"))
        named = {c for row in self.spec_df.select("outcome", "predictor").distinct().collect() for c in row}
        self.sources = {name: analysis_table(spark, data_dir, name, named) for name in ANALYSIS_SOURCES}
        self.specs = validate(self.spec_df, self.sources)
        work_dir(spark)
        with_factors = [(df, [s for s in self.valid if s.source == name and s.factors]) for name, df in self.sources.items()]
        self.levels = union_all(spark, [level_table(df, specs) for df, specs in with_factors if specs], LEVELS).checkpoint()
        attach_levels(self.valid, self.levels)
        self._fits: DataFrame | None = None
        self._final: dict[int, FinalModel] | None = None
        self._sizes: dict[int, tuple[int, int, float]] | None = None
        self._absorbed: list[DataFrame] | None = None
        self._ordered: dict[str, tuple[DataFrame, dict[int, dict[int, int]]]] = {}
        self._serial: dict[int, Stretch] | None = None

    @property
    def valid(self) -> list[Spec]:
        return [s for s in self.specs if s.reason is None]

    @property
    def fitted(self) -> list[Spec]:
        """Valid specs whose terms are all held here; the others have an absorbed factor and are in ``fits`` and ``diag``."""
        return [s for s in self.valid if s.absorbed is None]

    def spec(self, spec_id: int) -> Spec:
        return next(s for s in self.specs if s.spec_id == spec_id)

    # -- samples -----------------------------------------------------------
    def source_rows(self, spec: Spec) -> DataFrame:
        return self.sources[spec.source]

    def sample(self, spec: Spec, keep: tuple[str, ...] = ()) -> DataFrame:
        """The spec's complete rows: spec_id, row_id, order_ts, y and term columns t0, t1, ..."""
        src = self.sources[spec.source]
        if not {*keep} <= {*src.columns}:
            src = analysis_table(self.spark, self.data_dir, spec.source)
        cols = [
            F.lit(spec.spec_id).cast("long").alias("spec_id"),
            F.col(spec.row_key).cast("long").alias("row_id"),
            F.col(ORDER_KEY[spec.source]).alias("order_ts"),
            F.col(spec.outcome).cast("double").alias("y"),
        ]
        for i, (_, predictor, level) in enumerate(spec.term_sources()):
            cols.append(term_expression(predictor, level).alias(f"t{i}"))
        cols.extend(F.col(c) for c in keep)
        return src.where(complete_condition(spec.model_columns)).select(*cols)

    # -- fits --------------------------------------------------------------
    @property
    def fits(self) -> DataFrame:
        """One row per valid spec and step (see ``plans.moments.STEP_FIELDS``)."""
        if self._fits is None:
            work_dir(self.spark)
            by_source = [(df, [s for s in self.valid if s.source == name]) for name, df in self.sources.items()]
            parts = [spec_fits(df, specs) for df, specs in by_source if specs]
            self._fits = union_all(self.spark, parts, StructType([StructField("spec_id", LongType()), *[StructField(*f) for f in STEP_FIELDS]])).checkpoint(eager=True)
        return self._fits

    @property
    def sizes(self) -> dict[int, tuple[int, int, float]]:
        """Rows, rank and sum of squared residuals of every valid spec's final model."""
        if self._sizes is None:
            self._sizes = {r.spec_id: (r.n, r.p, r.sse) for r in self.fits.where("is_final").select("spec_id", "n", "p", "sse").collect()}
        return self._sizes

    @property
    def final_models(self) -> dict[int, FinalModel]:
        if self._final is None:
            rows = self.fits.where("is_final and means is not null").collect()
            out = {}
            for r in rows:
                k = len(r.terms) - 1
                out[r.spec_id] = FinalModel(
                    spec_id=r.spec_id, n=r.n, p=r.p, sse=r.sse, terms=list(r.terms[1:]),
                    coef=list(r.estimate), means=np.asarray(r.means),
                    inv=np.asarray(r.inv).reshape(k, k) if k else np.zeros((0, 0)),
                    cross=np.asarray(r.cross).reshape(k + 1, k + 1),
                )
            self._final = out
        return self._final

    # -- row diagnostics ---------------------------------------------------
    def residuals(self, spec: Spec, keep: tuple[str, ...] = ()) -> DataFrame:
        """Sample rows with ``y``, ``fitted``, ``residual`` and the source columns ``keep``."""
        fm = self.final_models[spec.spec_id]
        terms = [F.lit(fm.coef[j + 1]) * F.col(f"t{j}") for j in fm.kept]
        rows = self.sample(spec, keep).withColumn("fitted", reduce(add, terms, F.lit(fm.coef[0])))
        return rows.select("spec_id", "row_id", "y", "fitted", (F.col("y") - F.col("fitted")).alias("residual"), *keep)

    def _models(self, source: str) -> tuple[dict[str, Column], dict, dict[int, FinalModel]]:
        """The shared columns, samples and final models of a source's specs."""
        specs = [s for s in self.fitted if s.source == source]
        return *sample_columns(specs), {s.spec_id: self.final_models[s.spec_id] for s in specs}

    @property
    def absorbed_rows(self) -> list[DataFrame]:
        """Row diagnostics of every model with an absorbed factor."""
        if self._absorbed is None:
            work_dir(self.spark)
            self._absorbed = [
                absorbed_diagnostics(self.sources[s.source], s, absorbed_columns(s), (s.row_key, ORDER_KEY[s.source]), *self.sizes[s.spec_id])
                for s in self.valid if s.absorbed
            ]
        return self._absorbed

    def diagnostics(self, *columns: str) -> DataFrame:
        """``columns`` of the row diagnostics of all final models (see ``plans.rows.DIAGNOSTICS``).

        Every use computes them from the tables again, in one scan of each: stored, the rows of all samples would take many
        times the room of the tables.
        """
        work_dir(self.spark)
        parts = [rows.select(*columns) for rows in self.absorbed_rows]
        for name in {s.source: None for s in self.fitted}:
            parts.append(row_diagnostics(self.sources[name], ROW_KEY[name], ORDER_KEY[name], *self._models(name), columns))
        return union_all(self.spark, parts, diagnostics_schema(columns))

    def _in_order(self, source: str) -> tuple[DataFrame, dict[int, dict[int, int]]]:
        """A source's rows in time order, and how many rows of each sample come before each of their stretches."""
        if source not in self._ordered:
            columns, samples, _ = self._models(source)
            specs = [s for s in self.fitted if s.source == source]
            keys = [F.col(ORDER_KEY[source]).cast("timestamp_ntz"), F.col(ROW_KEY[source]).cast("long")]
            needed = dict.fromkeys([ROW_KEY[source], ORDER_KEY[source], *[c for s in specs for c in s.model_columns]])
            rows = stretches(self.sources[source].select(*needed), keys, "stretch")
            members = [F.count_if(member).alias(str(k)) for k, (member, _) in samples.items()]
            starts, before = {}, dict.fromkeys(samples, 0)
            for found in rows.groupBy("stretch").agg(*members).orderBy("stretch").collect():  # a row for each partition
                starts[found.stretch] = before
                before = {k: n + found[str(k)] for k, n in before.items()}
            self._ordered[source] = rows.select(*shared_columns(ROW_KEY[source], ORDER_KEY[source], columns, samples), "stretch"), starts
        return self._ordered[source]

    @property
    def serial(self) -> dict[int, Stretch]:
        """Sums over neighbouring rows of every sample in time order."""
        if self._serial is None:
            self._serial = {}
            for name in {s.source: None for s in self.fitted}:
                models = self._models(name)
                rows, starts = self._in_order(name)
                prepare = diagnose(*models, ("spec_id", "position", "values"), starts)
                self._serial |= serial_sums(rows, {k: fm.n for k, fm in models[-1].items()}, prepare)
        return self._serial

    def positioned(self, *columns: str) -> DataFrame:
        """``diagnostics`` with each row's 1-based ``position`` in time order within its sample.

        The tables are put in order, not the samples, which repeat their rows for every model.
        """
        wanted = (*columns, "position")
        keys = dict.fromkeys(["spec_id", "order_ts", "row_id", *columns])
        parts = [positions(rows.select(*keys), ["spec_id"], ["order_ts", "row_id"]).select(*wanted) for rows in self.absorbed_rows]
        for name in {s.source: None for s in self.fitted}:
            rows, starts = self._in_order(name)
            parts.append(rows.mapInArrow(diagnose(*self._models(name), wanted, starts), diagnostics_schema(wanted)))
        return union_all(self.spark, parts, diagnostics_schema(wanted))

    def final_stats(self) -> DataFrame:
        """n, p, sse and s of every final model, one small row per spec."""
        return self.fits.where("is_final").select(
            "spec_id", "n", "p", "sse", F.col("sigma").alias("s"), "r_squared"
        )


def model_set(spark: SparkSession, data_dir: str) -> ModelSet:
    tables = [table_path(data_dir, name) for name in (*ANALYSIS_SOURCES, "model_specs")]
    key = (spark.sparkContext.applicationId, *(files_key(spark, path) for path in tables))
    with _lock:
        ms = _cache.get(key)
        if ms is None:
            ms = ModelSet(spark, data_dir)
            _cache[key] = ms
    return ms
