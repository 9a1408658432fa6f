"""Number the rows of a large table in a given order, without one task that
sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpointed


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds each row's place in the order, gapless from 0.

    Rows are dealt to sorted ranges and counted within each; the numbers of
    the ranges before come from a table with one row per range. The ranges are
    materialized first, so that a lost executor cannot change them. Rows that
    tie in every order column may take each other's places.
    """
    ranges = checkpointed(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
              .select("_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    # One row per partition: small enough to broadcast at any table size.
    return (ranges.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_place") + F.col("_shift")).drop("_range", "_place", "_shift"))
