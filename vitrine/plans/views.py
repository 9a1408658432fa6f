"""The flat BI fact table and line summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import exact_mean
from vitrine.operators.cleaning import match_products

SALES_FACT_COLUMNS = (
    "order_id", "ordered_at", "year_month", "weekday", "customer_id", "order_total", "shipping",
    "quantity", "unit_price", "line_total", "product_name", "category", "brand",
)


def sales_fact(lines: DataFrame, products: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """One row per line of a catalogued product with its order's and its
    product's attributes. lines carry their order's columns; `sold` as in
    match_products.

    The order total and shipping repeat on every line of an order, so they
    must not be summed over this table.
    """
    wanted = products.select("product_id", "product_name", "category", "brand")
    return match_products(lines, wanted, "order_id", "inner", sold).select(*SALES_FACT_COLUMNS)


def item_summary(items: DataFrame) -> DataFrame:
    return items.agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        exact_mean(F.col("quantity")).alias("average_units"),
        exact_mean(F.col("unit_price")).alias("average_unit_price"),
    )


def orders_with_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with the number and the sum of its lines, 0 without any."""
    lines = items.groupBy("order_id").agg(F.count("*").alias("_lines"), F.sum("line_total").alias("_revenue"))
    return orders.join(lines, "order_id", "left").select(
        "order_id", "ordered_at", "customer_id", "order_total", "shipping",
        F.coalesce("_lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(38,2)").alias("line_revenue"))


def preview_items(items: DataFrame, n: int = 5) -> DataFrame:
    """The first n order lines, for a quick look at the loaded data."""
    return items.orderBy("order_id", "product_id", "quantity", "unit_price").limit(n)
