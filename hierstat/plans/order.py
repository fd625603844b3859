"""Global order within groups without a single-partition window.

Ranks, positions and order statistics need a total order over all rows of a
group, which may be most of a large table. A window partitioned only by the
group would sort all of it in one task. Instead the rows are range
partitioned on (group, order keys), each partition adds up its own rows, the
per-partition totals (one small row per partition and group) give offsets,
and a broadcast join adds them back. The locally numbered rows are
checkpointed first, so a retried task cannot see a different partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hierstat.session import work_dir

_PID = "_part_id"
_LOCAL = "_local_before"
_WEIGHT = "_weight"


def _local_totals(group_cols: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf[_WEIGHT].to_numpy(dtype="int64")
            if group_cols:
                grouped = pdf.groupby(list(group_cols), sort=False, dropna=False)
                before = grouped[_WEIGHT].cumsum().to_numpy(dtype="int64") - w
                for key, rows in grouped.indices.items():
                    acc = carry.get(key, 0)
                    before[rows] += acc
                    carry[key] = acc + int(w[rows].sum())
            else:
                acc = carry.get((), 0)
                before = w.cumsum() - w + acc
                carry[()] = acc + int(w.sum())
            pdf[_LOCAL] = before
            pdf[_PID] = pid
            yield pdf
    return run


def running_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str | None = None,
    out: str = "before",
) -> DataFrame:
    """Add ``out``: total weight of the rows before each row in its group.

    ``order_cols`` must be unique within a group (add a row key to break
    ties). Without ``weight_col`` every row weighs 1, so ``out + 1`` is the
    1-based position.
    """
    work_dir(df.sparkSession)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    prepared = df.withColumn(_WEIGHT, weight.cast("long"))
    ranged = _sorted(prepared, [*group_cols, *order_cols])
    schema = T.StructType(
        prepared.schema.fields
        + [T.StructField(_LOCAL, T.LongType()), T.StructField(_PID, T.IntegerType())]
    )
    local = ranged.mapInPandas(_local_totals(list(group_cols)), schema).checkpoint(eager=True)
    totals = local.groupBy(_PID, *group_cols).agg(F.sum(_WEIGHT).alias("_total"))
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group it touches: bounded by partitions + groups.
    offsets = totals.select(
        _PID, *group_cols, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = null_safe_join(local, offsets, [_PID, *group_cols])
    return joined.withColumn(out, F.col("_offset") + F.col(_LOCAL)).drop(
        "_offset", _LOCAL, _PID, _WEIGHT
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", small_right: bool = True
) -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key; keeps one copy of the keys.

    ``small_right`` broadcasts the right side; callers pass it only for
    tables bounded by groups or partitions.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    if small_right:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _sorted(df: DataFrame, keys: Sequence) -> DataFrame:
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)


def stretches(df: DataFrame, keys: Sequence, out: str) -> DataFrame:
    """The rows in the order of ``keys``, kept in partitions that follow one another; ``out`` numbers the partitions."""
    work_dir(df.sparkSession)
    return _sorted(df, keys).withColumn(out, F.spark_partition_id()).checkpoint(eager=True)


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out: str = "position") -> DataFrame:
    """1-based position of each row in its group, in the order of ``order_cols``; rows that are equal in them stand in any order."""
    work_dir(df.sparkSession)
    # The number of a row's partition stands above its number within the partition.
    local = _sorted(df, [*group_cols, *order_cols]).withColumn(_LOCAL, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(_LOCAL, 33)
    runs = local.groupBy(part.alias(_PID), *group_cols).agg(F.min(_LOCAL).alias("_first"), F.count(F.lit(1)).alias("_total"))
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group it touches: bounded by partitions + groups.
    offsets = runs.select(_PID, *group_cols, (F.coalesce(F.sum("_total").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    joined = null_safe_join(local.withColumn(_PID, part), offsets, [_PID, *group_cols])
    return joined.withColumn(out, F.col(_LOCAL) + F.col("_offset")).drop("_offset", _LOCAL, _PID)


def interpolated_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
) -> DataFrame:
    """Order statistics interpolated at 1-based position 1 + (n - 1) p.

    Rows with a null value are ignored. Tied values are first collapsed to
    one row with a count, so heavy ties shrink the sort. Returns one row per
    group and probability: group columns, ``prob``, ``quantile``.
    """
    counted = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = running_before(counted, group_cols, [value_col], "_cnt", "_cum")
    sizes = counted.groupBy(*group_cols).agg(F.sum("_cnt").alias("_n"))
    # One row per group and probability, both small.
    wanted = (
        sizes.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_h", 1.0 + (F.col("_n") - 1) * F.col("prob"))
        .withColumn("_lo", F.floor("_h").cast("long"))
        .withColumn("_hi", F.ceil("_h").cast("long"))
        .withColumn("_frac", F.col("_h") - F.col("_lo"))
    )
    hits = null_safe_join(ranked, wanted, list(group_cols)).where(
        ((F.col("_lo") > F.col("_cum")) & (F.col("_lo") <= F.col("_cum") + F.col("_cnt")))
        | ((F.col("_hi") > F.col("_cum")) & (F.col("_hi") <= F.col("_cum") + F.col("_cnt")))
    )
    at_lo = (F.col("_lo") > F.col("_cum")) & (F.col("_lo") <= F.col("_cum") + F.col("_cnt"))
    at_hi = (F.col("_hi") > F.col("_cum")) & (F.col("_hi") <= F.col("_cum") + F.col("_cnt"))
    picked = hits.groupBy(*group_cols, "prob", "_frac").agg(
        F.max(F.when(at_lo, F.col(value_col))).alias("_x_lo"),
        F.max(F.when(at_hi, F.col(value_col))).alias("_x_hi"),
    )
    return picked.select(
        *group_cols,
        "prob",
        (F.col("_x_lo") + F.col("_frac") * (F.col("_x_hi") - F.col("_x_lo"))).alias("quantile"),
    )
