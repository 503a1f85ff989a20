"""Ranks and running totals over a whole table, without one task that holds it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Adds ``rank`` (from 1), ``before`` (sum of ``value`` over all earlier rows) and ``total``.

    Rows are dealt into sorted ranges.  Each range is ranked by itself; what stands
    before it follows from one row count and sum for each range.  ``order`` should
    tell all rows apart.  Values are decimals or whole numbers, so sums are exact.
    """
    ranges = df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(df.schema[value].dataType)
    offsets = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("sum")).select(
        "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("sum").over(earlier), zero).alias("sum_before"), F.sum("sum").over(Window.partitionBy()).alias("total"),
    )
    own = Window.partitionBy("range").orderBy(*order)
    inside = F.coalesce(F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, -1)), zero)
    return (
        ranges.withColumn("rank", F.row_number().over(own)).withColumn("before", inside).join(offsets, "range")
        .withColumn("rank", F.col("rank") + F.col("rows_before")).withColumn("before", F.col("before") + F.col("sum_before"))
        .drop("range", "rows_before", "sum_before")
    )
