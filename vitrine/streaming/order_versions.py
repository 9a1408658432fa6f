"""Orders as merged from export files that repeat and correct them.

Every export file (one batch_id) holds one version of each order in it: the
header from the order's row with the smallest line_no, and the order's lines
there. Copies of a row, by file and line, count once, so replays and files in
parts change nothing. The newest valid version is the order's current state,
the first one what it was when first seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.feed import corrections
from vitrine.session import checkpointed
from vitrine.sources.warehouse import write_parquet_tables
from vitrine.streaming.ingest import stored_rows

HEADER = ("ordered_at", "customer_id", "order_total", "shipping")


def file_versions(rows: DataFrame) -> DataFrame:
    """One row per order and file from stored rows: its header, the number of
    its lines, and whether the header makes a valid order.

    Lines are reduced to counts in steps, so that an order with very many lines
    never gathers in one task.
    """
    lines = rows.groupBy("order_id", "batch_id", "line_no").agg(F.min(F.struct("exported_at", *HEADER)).alias("h"))
    first = lines.groupBy("order_id", "batch_id").agg(F.min(F.struct("line_no", "h"))["h"].alias("h"), F.count("*").alias("lines"))
    return first.select("order_id", "batch_id", "h.*", "lines").withColumn(
        "valid", F.col("ordered_at").isNotNull() & F.col("order_total").isNotNull())


def latest_orders(versions: DataFrame) -> DataFrame:
    """The newest valid version per order (file order: exported_at, batch_id)."""
    columns = (*HEADER, "batch_id", "lines")
    latest = versions.where("valid").groupBy("order_id").agg(
        F.max_by(F.struct(*columns), F.struct("exported_at", "batch_id")).alias("v"))
    return latest.select("order_id", "v.*")


def earliest_orders(rows: DataFrame) -> DataFrame:
    """Each order as its first stored row in file order has it, kept only when
    that is a valid order. Lines play no part, so rows are shuffled once."""
    first = rows.groupBy("order_id").agg(F.min(F.struct("exported_at", "batch_id", "line_no", *HEADER)).alias("v"))
    return first.where("v.ordered_at is not null and v.order_total is not null").select("order_id", *[f"v.{x}" for x in HEADER])


def file_headers(rows: DataFrame) -> DataFrame:
    """Total and shipping of each order in each file, from its first line there."""
    first = rows.groupBy("order_id", "batch_id").agg(F.min(F.struct("line_no", "exported_at", "order_total", "shipping")).alias("h"))
    return first.select("order_id", "batch_id", "h.exported_at", F.col("h.order_total").alias("total"), "h.shipping")


def current_orders(spark: SparkSession, store: str) -> DataFrame:
    """The merged orders: newest valid file per order, with its line count."""
    return latest_orders(file_versions(stored_rows(spark, store)))


def corrected_orders(spark: SparkSession, store: str) -> DataFrame:
    """Orders that the files applied so far give with different totals or shipping."""
    return corrections(file_headers(stored_rows(spark, store)))


def write_merged_tables(spark: SparkSession, store: str, folder: str) -> dict[str, DataFrame]:
    """Write what the files applied so far merge to, as tables that reports
    read without the files' history: orders, items (the lines of each order's
    winning file) and rejects (headers without a valid time or total)."""
    rows = stored_rows(spark, store)
    versions = checkpointed(file_versions(rows))
    orders = write_parquet_tables({"orders": latest_orders(versions), "rejects": versions.where("not valid")}, folder)
    lines = rows.select("order_id", "batch_id", "line_no", "product_id", "quantity", "unit_price").join(
        orders["orders"].select("order_id", "batch_id"), ["order_id", "batch_id"], "left_semi")
    return orders | write_parquet_tables({"items": lines.dropDuplicates(["order_id", "batch_id", "line_no"])}, folder)
