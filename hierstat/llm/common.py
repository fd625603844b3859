"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hierstat.session import run_dir, table_path, work_dir

#: Upper-case ASCII letters become lower-case, digits and all other scripts stay, other ASCII becomes a blank.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a text column, without decoding."""
    return column.cast(pa.binary()).to_pylist()


def written(df: DataFrame, name: str) -> DataFrame:
    """The DataFrame as a table in the shared work folder: its rows are fixed and outlive any executor."""
    spark = df.sparkSession
    path = run_dir(spark, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    work_dir(df.sparkSession)
    return df.mapInArrow(work, schema)


def filter_rows(df: DataFrame, column: str, keep: Callable[[list[bytes | None]], list[bool]]) -> DataFrame:
    """Rows whose text passes ``keep``; every column of the row stays as it is, whatever its name."""
    work_dir(df.sparkSession)
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(as_bytes(batch.column(at))), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by the checksum of their id, that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def numbered(df: DataFrame, key: str, out: str) -> DataFrame:
    """Rows with ``out``: how many rows with the same ``key``, an integer, come before, in the order of the partitions.

    Tasks count their own rows and the counts of earlier partitions are added, so no key has to fit into one task. The
    table of counts has a row for each partition and key in it; use keys with few values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            keys = batch.column(at).to_numpy(zero_copy_only=False)
            place = np.empty(len(keys), np.int64)
            for value in np.unique(keys).tolist():
                rows = np.flatnonzero(keys == value)
                place[rows] = np.arange(seen[value], seen[value] + len(rows))
                seen[value] += len(rows)
            parts = pa.array(np.full(len(keys), part, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts, pa.array(place)], [*batch.schema.names, "_part", "_place"])

    at = df.columns.index(key)
    schema = T.StructType([*df.schema, T.StructField("_part", T.IntegerType()), T.StructField("_place", T.LongType())])
    placed = written(map_batches(df, run, schema), "numbered")
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(key, "_part").count().select(key, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    joined = placed.join(F.broadcast(counts), [key, "_part"])
    return joined.select(*df.columns, (F.col("_before") + F.col("_place")).alias(out))
