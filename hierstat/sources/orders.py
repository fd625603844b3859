"""Orders with their basket and customer, one row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hierstat.functions.columns import nan_to_null


def _clean(df: DataFrame) -> DataFrame:
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def _whole_sum(value: Column) -> Column:
    """Sum that is null if any of its values is."""
    return F.when(F.count_if(value.isNull()) == 0, F.sum(value))


def order_table(orders: DataFrame, lineitem: DataFrame, customer: DataFrame) -> DataFrame:
    """Every order with lines: ``revenue`` after discount, ``quantity``, ``n_lines`` and its customer's columns.

    NaN counts as null. A sum over lines with a null is null, and so are the columns of an unknown customer.
    """
    lines = _clean(lineitem.select("l_orderkey", "l_extendedprice", "l_discount", "l_quantity"))
    baskets = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        _whole_sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double").alias("revenue"),
        _whole_sum(F.col("l_quantity")).cast("double").alias("quantity"), F.count(F.lit(1)).alias("n_lines"),
    )
    buyers = _clean(customer.select(F.col("c_custkey").alias("o_custkey"), "c_acctbal", "c_mktsegment"))
    return orders.select("o_orderkey", "o_custkey", "o_orderpriority").join(baskets, "o_orderkey").join(buyers, "o_custkey", "left")
