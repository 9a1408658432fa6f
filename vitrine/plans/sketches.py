"""Approximate reports for very large data.

Distinct buyers per month use HyperLogLog++ (approx_count_distinct) and
ticket quantiles use Greenwald-Khanna summaries (percentile_approx); both
are mergeable partial aggregates, so each task keeps a small fixed-size
sketch per group and nothing scales with the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import is_known_customer


def approx_monthly_customers(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct known buyers per month (typical relative error `relative_sd`)."""
    known = orders.where(is_known_customer(F.col("customer_id")))
    return known.groupBy("year_month").agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("double").alias("customers"),
    ).orderBy("year_month")


def approx_ticket_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month; rank error about 1/accuracy."""
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    per_month = orders.groupBy("year_month").agg(q.alias("q"))
    return per_month.select(
        "year_month",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    ).orderBy("year_month")


def frequent_products(items: DataFrame, products: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Catalogued products with at least `min_share` of all their units sold,
    with their units.

    Units per product are summed with map-side partial aggregation, so each
    task sends one row per distinct product it saw: as compact as a
    frequency sketch for a catalog-sized key space, and exact. The total is
    a scalar subquery over the same per-product table.
    """
    per_product = items.groupBy("product_id").agg(F.sum("quantity").alias("units")).join(
        products.select("product_id"), "product_id", "left_semi")
    total = per_product.agg(F.sum("units")).scalar()
    return per_product.where(F.col("units") >= total * F.lit(min_share)).select(
        "product_id", F.col("units").cast("double").alias("units"))
