"""Small helpers over whole DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(spark: SparkSession, parts: list[DataFrame], schema: str | StructType) -> DataFrame:
    """All rows of ``parts``; an empty table of ``schema`` if there are none."""
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
