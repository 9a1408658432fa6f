"""Monitoring of the export feed: per-file lateness and re-exported orders.

Each report aggregates in stages (per file line, per order in a file, per
file or order) so every stage has map-side partial aggregation and no
distinct aggregate needs to expand rows; a file holding a large share of
all rows is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import parse_order_time
from vitrine.functions.money import money_sum, parse_money


def export_lateness(sales: DataFrame, late_days: int = 2) -> DataFrame:
    """Per export file: rows, orders, late orders, worst delay and load count."""
    lines = sales.groupBy("batch_id", "line_no").agg(
        F.count("*").alias("_copies"),
        F.first("id").alias("id"),
        F.first("exported_at").alias("exported_at"),
        F.first("created_at").alias("created_at"),
    )
    delay = F.datediff(F.to_date("exported_at"), F.to_date(parse_order_time(F.col("created_at"))))
    per_order = lines.withColumn("_delay", delay).groupBy("batch_id", "id").agg(
        F.count("*").alias("_rows"),
        F.max("_copies").alias("_copies"),
        F.max("_delay").alias("_delay"),
        F.first("exported_at").alias("exported_at"),
    )
    return per_order.groupBy("batch_id").agg(
        F.first("exported_at").alias("exported_at"),
        F.sum("_rows").alias("rows"),
        F.count("*").alias("orders"),
        F.count_if(F.col("_delay") >= late_days).alias("late_orders"),
        F.max("_delay").alias("max_delay_days"),
        F.max("_copies").cast("long").alias("copies"),
    )


def file_headers(sales: DataFrame) -> DataFrame:
    """Per (order, file): the header row (smallest line_no) with parsed money."""
    first = sales.groupBy("id", "batch_id").agg(
        F.min(F.struct("line_no", "exported_at", "total", "shipping_price")).alias("h"))
    return first.select(
        F.col("id").alias("order_id"), "batch_id",
        F.col("h.exported_at").alias("exported_at"),
        parse_money(F.col("h.total")).alias("total"),
        parse_money(F.col("h.shipping_price")).alias("shipping"),
    )


def order_corrections(sales: DataFrame) -> DataFrame:
    """Orders whose headers differ between files, with first and last values."""
    return corrections(file_headers(sales))


def corrections(headers: DataFrame) -> DataFrame:
    """The same from one header per order and file: order_id, batch_id,
    exported_at, total and shipping."""
    value = F.struct("total", "shipping")
    per_order = headers.groupBy("order_id").agg(
        F.count("*").alias("files"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.min(F.struct("exported_at", "batch_id", "total", "shipping")).alias("_first"),
        F.max(F.struct("exported_at", "batch_id", "total", "shipping")).alias("_last"),
    )
    changed = per_order.where(~F.col("_lo").eqNullSafe(F.col("_hi")))
    return changed.select(
        "order_id", "files",
        F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_first.total").alias("first_total"),
        F.col("_first.shipping").alias("first_shipping"),
        F.col("_last.batch_id").alias("last_batch_id"),
        F.col("_last.total").alias("last_total"),
        F.col("_last.shipping").alias("last_shipping"),
        (F.col("_last.total") - F.col("_first.total")).cast("decimal(11,2)").alias("total_change"),
    )


def month_close_changes(sales: DataFrame) -> DataFrame:
    """Per month, orders and revenue as known when its books closed, with the
    files of the next month's first day, and as known now.

    In either state an order is as in its newest valid file so far. A version
    counts for its month's close if it came in time and the next one did not.
    """
    first = sales.groupBy("id", "batch_id").agg(
        F.min(F.struct("line_no", "exported_at", "created_at", "total")).alias("h"))
    versions = first.select(
        "id", "batch_id", F.col("h.exported_at").alias("exported_at"),
        parse_order_time(F.col("h.created_at")).alias("ordered_at"), parse_money(F.col("h.total")).alias("total"),
    ).where(F.col("ordered_at").isNotNull() & F.col("total").isNotNull())
    following = F.lead("exported_at").over(Window.partitionBy("id").orderBy("exported_at", "batch_id"))
    close = F.add_months(F.trunc(F.to_date("ordered_at"), "month"), 1)
    states = versions.withColumn("_next", following).select(
        F.date_format("ordered_at", "yyyy-MM").alias("year_month"), "total", F.col("_next").isNull().alias("current"),
        ((F.to_date("exported_at") <= close) & (F.col("_next").isNull() | (F.to_date("_next") > close))).alias("closed"))

    def revenue(state: str):
        return F.coalesce(money_sum(F.when(F.col(state), F.col("total"))), F.lit(0)).cast("decimal(38,2)")

    monthly = states.where("current or closed").groupBy("year_month").agg(
        F.count_if("closed").alias("closed_orders"), revenue("closed").alias("closed_revenue"),
        F.count_if("current").alias("current_orders"), revenue("current").alias("current_revenue"))
    change = F.col("current_revenue") - F.col("closed_revenue")
    return monthly.withColumn("revenue_change", change.cast("decimal(38,2)")).orderBy("year_month")
