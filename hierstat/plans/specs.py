"""Model specifications: validation, kept blocks, steps and terms.

Analysts submit a specification as rows of ``model_specs``: an outcome and
predictor slots ordered by block and position. The specification table is
small metadata, so it is read to the driver; the checks that need data
(complete rows, factor levels) run as Spark aggregations over the source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierstat.sources.survey import ROW_KEY, is_numeric

MIN_ROWS = 10
#: Beyond so many levels in all, the largest factor of a model is taken out of its equations (``plans.absorb``).
DENSE_LEVELS = 2000

REASONS = (
    "unknown_source",
    "unknown_column",
    "text_outcome",
    "outcome_in_blocks",
    "no_predictors",
    "too_few_rows",
)


@dataclass
class Step:
    step: int
    name: str
    predictors: list[str]


@dataclass
class Spec:
    spec_id: int
    name: str
    source: str
    outcome: str
    steps: list[Step]
    factors: set[str] = field(default_factory=set)
    reason: str | None = None
    n_complete: int | None = None
    #: The factor that is taken out of the equations, whose levels stay in Spark; null if all levels have terms here.
    absorbed: str | None = None
    # Filled for valid specs once the sample's factor levels are known.
    levels: dict[str, list[tuple[str, object, int]]] = field(default_factory=dict)

    @property
    def status(self) -> str:
        return "valid" if self.reason is None else "invalid"

    @property
    def predictors(self) -> list[str]:
        return [p for st in self.steps for p in st.predictors]

    @property
    def model_columns(self) -> list[str]:
        return [self.outcome, *self.predictors]

    @property
    def row_key(self) -> str:
        return ROW_KEY[self.source]

    def terms_of(self, predictor: str) -> list[str]:
        if predictor in self.factors:
            return [f"{predictor}{text}" for text, _, _ in self.levels.get(predictor, [])[1:]]
        return [predictor]

    @property
    def step_terms(self) -> list[list[str]]:
        """Terms added by each step, in step and position order."""
        return [[t for p in st.predictors for t in self.terms_of(p)] for st in self.steps]

    @property
    def terms(self) -> list[str]:
        return [t for ts in self.step_terms for t in ts]

    @property
    def step_sizes(self) -> list[int]:
        sizes, total = [], 0
        for ts in self.step_terms:
            total += len(ts)
            sizes.append(total)
        return sizes

    def term_sources(self) -> list[tuple[str, str, object]]:
        """(term, predictor, level value or None) for every term in order."""
        out = []
        for st in self.steps:
            for p in st.predictors:
                if p in self.factors:
                    for text, value, _ in self.levels.get(p, [])[1:]:
                        out.append((f"{p}{text}", p, value))
                else:
                    out.append((p, p, None))
        return out


def read_specs(spec_df: DataFrame) -> dict[int, dict]:
    """Group the specification rows by spec; copies of a slot count once."""
    rows = spec_df.dropDuplicates(["spec_id", "block_no", "position"]).collect()
    specs: dict[int, dict] = {}
    for r in sorted(rows, key=lambda r: (r.spec_id, r.block_no, r.position)):
        s = specs.setdefault(
            r.spec_id,
            dict(name=r.spec_name, source=r.source_table, outcome=r.outcome, slots=[]),
        )
        s["slots"].append(r)
    return specs


def _steps_of(slots) -> tuple[list[Step], set[str], list[str]]:
    seen: set[str] = set()
    blocks: dict[int, dict] = {}
    factors: set[str] = set()
    named: list[str] = []
    for r in slots:
        b = blocks.setdefault(r.block_no, dict(name=r.block_name, preds=[]))
        if b["name"] is None and r.block_name is not None:
            b["name"] = r.block_name
        if r.predictor is None:
            continue
        named.append(r.predictor)
        if r.predictor in seen:
            continue
        seen.add(r.predictor)
        b["preds"].append(r.predictor)
        if r.as_factor:
            factors.add(r.predictor)
    steps = []
    for block_no in sorted(blocks):
        b = blocks[block_no]
        if not b["preds"]:
            continue
        i = len(steps) + 1
        steps.append(Step(step=i, name=b["name"] if b["name"] is not None else f"Block {i}", predictors=b["preds"]))
    return steps, factors, named


def checked_spec(spec_id: int, name: str | None, source: str, outcome: str, slots, sources: dict[str, DataFrame]) -> Spec:
    """A spec with its steps and factors, and the first reason that its columns give against it."""
    steps, factors, named = _steps_of(slots)
    spec = Spec(spec_id=spec_id, name=name, source=source, outcome=outcome, steps=steps)
    if source not in sources:
        spec.reason = "unknown_source"
        return spec
    schema = {f.name: f.dataType for f in sources[source].schema.fields}
    if outcome not in schema or any(p not in schema for p in named):
        spec.reason = "unknown_column"
    elif not is_numeric(schema[outcome]):
        spec.reason = "text_outcome"
    elif outcome in spec.predictors:
        spec.reason = "outcome_in_blocks"
    elif not spec.predictors:
        spec.reason = "no_predictors"
    else:
        spec.factors = {p for p in spec.predictors if p in factors or not is_numeric(schema[p])}
    return spec


def validate(spec_df: DataFrame, sources: dict[str, DataFrame]) -> list[Spec]:
    """Validate every spec against its source; count complete rows with one pass per source."""
    out = [checked_spec(k, s["name"], s["source"], s["outcome"], s["slots"], sources) for k, s in read_specs(spec_df).items()]
    for source, df in sources.items():
        specs = [s for s in out if s.source == source and s.reason is None]
        if not specs:
            continue
        counts = df.agg(*[F.count_if(complete_condition(s.model_columns)) for s in specs]).first()
        for s, n in zip(specs, counts):
            s.n_complete = int(n)
            if s.n_complete < MIN_ROWS:
                s.reason = "too_few_rows"
    return out


def complete_condition(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


LEVELS = "spec_id bigint, variable string, level string, num double, n bigint"


def level_label(df: DataFrame, factor: str) -> tuple[Column, Column]:
    """A factor's levels as text, whole numbers without decimals, and as numbers, null for text."""
    num = F.col(factor).cast("double") if is_numeric(df.schema[factor].dataType) else F.lit(None).cast("double")
    return _label(F.col(factor).cast("string"), num), num


def _label(text: Column, num: Column) -> Column:
    whole = (num == F.floor(num)) & (F.abs(num) < 1e15)
    return F.when(whole, num.cast("bigint").cast("string")).otherwise(text)


def level_table(df: DataFrame, specs: list[Spec]) -> DataFrame:
    """Levels of every factor with their rows in the spec's sample, from one scan of the source.

    Levels print as stored; whole numbers without decimals. ``num`` is the value of a numeric level.
    """
    cells = []
    for s in specs:
        for f in sorted(s.factors):
            num = F.col(f).cast("double") if is_numeric(df.schema[f].dataType) else F.lit(None).cast("double")
            cell = F.struct(F.lit(s.spec_id).cast("bigint").alias("spec_id"), F.lit(f).alias("variable"),
                            F.col(f).cast("string").alias("level"), num.alias("num"))
            cells.append(F.when(complete_condition(s.model_columns), cell))
    long = df.select(F.explode(F.array(*cells)).alias("c")).where("c is not null").select("c.*")
    level = _label(F.col("level"), F.col("num"))
    return long.groupBy("spec_id", "variable", level.alias("level"), "num").agg(F.count(F.lit(1)).alias("n"))


def attach_levels(specs: list[Spec], levels: DataFrame) -> None:
    """Give specs the levels of their factors, except those of a factor that is absorbed."""
    sizes: dict[int, list[tuple[int, str]]] = {}
    for r in levels.groupBy("spec_id", "variable").count().collect():
        sizes.setdefault(r.spec_id, []).append((r["count"], r.variable))
    for s in specs:
        found = sizes.get(s.spec_id, [])
        s.absorbed = max(found)[1] if sum(n for n, _ in found) > DENSE_LEVELS else None
    wanted = [(s.spec_id, f) for s in specs for f in s.factors if f != s.absorbed]
    if not wanted:
        return
    held: dict[tuple[int, str], list] = {}
    key = F.broadcast(levels.sparkSession.createDataFrame(wanted, "spec_id bigint, variable string"))
    for r in levels.join(key, ["spec_id", "variable"]).collect():
        held.setdefault((r.spec_id, r.variable), []).append(r)
    for s in specs:
        for f in s.factors - {s.absorbed}:
            rows = sorted(held.get((s.spec_id, f), []), key=lambda r: (r.num is not None, r.num or 0.0, r.level))
            s.levels[f] = [(r.level, r.level if r.num is None else r.num, r.n) for r in rows]
