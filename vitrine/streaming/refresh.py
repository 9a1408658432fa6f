"""The nightly refresh: new export files, deletion requests, changed months.

Orders, their lines and monthly figures lie in a folder per calendar month.
Each month's figures carry a checksum of its orders, so a night rewrites only
months whose orders changed. Figures are written last: a refresh that stopped
before leaves its months to the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import money_sum
from vitrine.session import checkpointed
from vitrine.streaming.ingest import stored_rows, stream_exports
from vitrine.streaming.order_versions import current_orders

MONTHS = "orders long, revenue decimal(38,2), shipping decimal(38,2), lines long, checksum decimal(38,0), year_month string"


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at the path; empty while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _replace_months(rows: DataFrame, path: str) -> None:
    """Write the months that rows hold; other months stay as they are."""
    (rows.repartition("year_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month").parquet(path))


def monthly_figures(spark: SparkSession, store: str) -> DataFrame:
    """Orders, revenue, shipping and lines per month, as last refreshed."""
    months = _written(spark, f"{store}/months", MONTHS)
    return months.where("orders > 0").select("year_month", "orders", "revenue", "shipping", "lines")


def refresh_warehouse(spark: SparkSession, landing: str, removals: DataFrame, store: str, recursive: bool = False) -> DataFrame:
    """Merge the files that landed since the last refresh, remove the orders
    that `removals` (order_id) lists, and renew the months that changed.

    An order once listed stays removed, also when a later request table or file
    says otherwise. Returns the monthly figures.
    """
    stream_exports(spark, landing, store, recursive=recursive)
    known = _written(spark, f"{store}/removed", "order_id long")
    new = removals.where("order_id is not null").select("order_id").distinct().join(known, "order_id", "left_anti")
    checkpointed(new).write.mode("append").parquet(f"{store}/removed")
    removed = _written(spark, f"{store}/removed", "order_id long")

    orders = checkpointed(current_orders(spark, store).join(removed, "order_id", "left_anti")
                          .withColumn("year_month", F.date_format("ordered_at", "yyyy-MM")))
    now = orders.groupBy("year_month").agg(
        F.count("*").alias("orders"), money_sum(F.col("order_total")).alias("revenue"),
        F.coalesce(money_sum(F.col("shipping")), F.lit(0)).cast("decimal(38,2)").alias("shipping"), F.sum("lines").alias("lines"),
        F.sum(F.xxhash64(*orders.columns).cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum"))
    before = _written(spark, f"{store}/months", MONTHS).select("year_month", F.col("checksum").alias("_before"))
    # A month that lost all its orders keeps a row of zeros, which readers leave out.
    changed = checkpointed(now.join(before, "year_month", "full").where(~F.col("checksum").eqNullSafe(F.col("_before"))).drop("_before")
                           .fillna(0, ["orders", "revenue", "shipping", "lines"]))
    renewed = orders.join(changed.select("year_month"), "year_month", "left_semi")
    lines = stored_rows(spark, store).select("order_id", "batch_id", "line_no", "product_id", "quantity", "unit_price").join(
        renewed.select("order_id", "batch_id", "year_month"), ["order_id", "batch_id"]).dropDuplicates(["order_id", "batch_id", "line_no"])
    for name, rows in (("orders", renewed), ("lines", lines), ("months", changed)):
        _replace_months(rows, f"{store}/{name}")
    return monthly_figures(spark, store)
