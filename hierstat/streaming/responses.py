"""Structured Streaming over survey responses as they are delivered.

Responses arrive as parquet files in export order, with late deliveries and
re-delivered copies. Both jobs read the folder as a file stream,
de-duplicate on ``response_id`` with streaming state (a copy that arrives
after its original changes nothing, however late), and keep a running
aggregation in complete mode. Each micro-batch writes a full snapshot of
the result to its own folder ``batch=<number>``, so replaying a batch after a
failure rewrites the same rows and readers always find a whole snapshot. State and progress live in the checkpoint folder;
stopping and restarting resumes where the job stopped.

No watermark is used: every late row has to be kept, so the
de-duplication state holds every response id seen (use the RocksDB state
store provider for large streams).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hierstat.functions.columns import nan_to_null
from hierstat.plans.models import term_expression
from hierstat.plans.moments import moment_columns, solve
from hierstat.plans.specs import MIN_ROWS, Spec, complete_condition

SCALES = ["job_satisfaction", "workload", "autonomy", "supervisor_support"]


def response_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """The delivered responses, de-duplicated by response_id across the whole stream, NaN as null."""
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols).dropDuplicates(["response_id"])

def _run(agg: DataFrame, snapshot: Callable[[DataFrame], DataFrame], checkpoint: str, out: str) -> DataFrame:
    """Process everything available and return the latest snapshot."""
    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: snapshot(batch).write.mode("overwrite").parquet(f"{out}/batch={number}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snapshots = agg.sparkSession.read.parquet(out)
    last = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == F.lit(last)).drop("batch")


def response_fit(
    spark: SparkSession, source: str, schema: T.StructType, spec: Spec, checkpoint: str, out: str,
    files_per_trigger: int = 1, group: str | None = None,
) -> DataFrame:
    """Keep the block-wise change statistics of ``spec`` current over the stream.

    With ``group`` every value of that column has a model of its own, once it has ``MIN_ROWS`` complete rows. Processes
    everything available, then returns the latest snapshot (one row per step) written to ``out``.
    """
    stream = response_stream(spark, source, schema, files_per_trigger)
    key = group or "spec_id"
    terms = [term_expression(predictor, level).alias(f"t{i}") for i, (_, predictor, level) in enumerate(spec.term_sources())]
    sample = stream.where(complete_condition(spec.model_columns)).select(
        F.col(group) if group else F.lit(spec.spec_id).cast("long").alias(key), *terms, F.col(spec.outcome).cast("double").alias("y")
    )
    agg = sample.groupBy(key).agg(*moment_columns([*(f"t{i}" for i in range(len(terms))), "y"]))
    layout = (
        F.array(*[F.lit(t) for t in spec.terms]).cast("array<string>").alias("terms"),
        F.array(*[F.lit(x) for x in spec.step_sizes]).cast("array<int>").alias("step_sizes"),
        F.array(*[F.lit(st.name) for st in spec.steps]).cast("array<string>").alias("block_names"),
    )
    shown = [group, "step"] if group else ["step", "block_name"]

    def snapshot(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("n") >= (MIN_ROWS if group else 2)).select(key, "n", "means", "covs", *layout)
        return solve(rows, [key]).select(*shown, "n", "r_squared", "delta_r2", "f_change", "p_change")

    return _run(agg, snapshot, checkpoint, out)


def wave_descriptives(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, out: str, files_per_trigger: int = 1
) -> DataFrame:
    """Running per-wave descriptives of the four survey scales over the stream."""
    stream = response_stream(spark, source, schema, files_per_trigger)
    structs = [F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in SCALES]
    long = stream.select("wave", F.inline(F.array(*structs)))
    agg = long.groupBy("wave", "variable").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"),
    )

    def snapshot(batch: DataFrame) -> DataFrame:
        return batch.select(
            "wave", "variable", F.col("n_rows").cast("long"), F.col("n").cast("long"),
            F.when(F.col("n") > 0, F.col("mean")).alias("mean"), F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
            "min", "max",
        )

    return _run(agg, snapshot, checkpoint, out)
