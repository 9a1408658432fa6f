"""Deletion requests applied to the clean tables.

Parquet tables are immutable, so a deletion writes reduced copies of the
affected tables; the cascade from orders to their lines and the refusal of
product deletions that would orphan sold lines are anti- and semi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpointed


def delete_orders(orders: DataFrame, items: DataFrame, removals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove every listed order and, by cascade, all of its lines."""
    listed = removals.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (
        orders.join(listed, "order_id", "left_anti"),
        items.join(listed, "order_id", "left_anti"),
    )


def lines_per_remaining_order(orders: DataFrame, items: DataFrame) -> DataFrame:
    counts = items.groupBy("order_id").agg(F.count("*").alias("lines"))
    return orders.select("order_id").join(counts, "order_id", "left").select(
        "order_id", F.coalesce(F.col("lines"), F.lit(0)).alias("lines"))


def decide_product_removals(items: DataFrame, removals: DataFrame) -> DataFrame:
    """Per request: ids listed, ids with sales, and 'removed' or 'refused'.

    A request is refused as a whole when any product it names has a line;
    requests are decided independently of each other.
    """
    listed = removals.select("request_id", "product_id").distinct()
    sold = items.select("product_id").distinct().withColumn("_sold", F.lit(True))
    decided = listed.join(sold, "product_id", "left").groupBy("request_id").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("_sold").isNotNull()).alias("blockers"),
    )
    return decided.select(
        "request_id", "products",
        F.when(F.col("blockers") > 0, F.lit("refused")).otherwise(F.lit("removed")).alias("status"),
        "blockers",
    )


def delete_products(products: DataFrame, items: DataFrame, removals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog without the products of accepted requests, and the decisions,
    which are made once for both. Lines of uncatalogued products count for
    nothing."""
    sold = items.select("product_id").distinct().join(products.select("product_id"), "product_id", "left_semi")
    decisions = checkpointed(decide_product_removals(sold, removals))
    accepted = decisions.where(F.col("status") == "removed").select("request_id")
    removed_ids = removals.join(accepted, "request_id", "left_semi").select("product_id").distinct()
    return products.join(removed_ids, "product_id", "left_anti"), decisions
