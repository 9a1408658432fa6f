"""Daily figures of the orders that export files brought so far.

An order counts with its header in the first file that had it, so a file that
comes late moves an order or a customer to the earlier date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import money_sum
from vitrine.functions.text import is_known_customer
from vitrine.streaming.ingest import stored_rows
from vitrine.streaming.order_versions import earliest_orders


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and shipping per calendar date of ordered_at."""
    return orders.groupBy(F.to_date("ordered_at").alias("order_date")).agg(
        F.count("*").alias("orders"),
        money_sum(F.col("order_total")).alias("revenue"),
        money_sum(F.col("shipping")).alias("shipping"),
    )


def new_customers_per_day(orders: DataFrame) -> DataFrame:
    """How many known customers have their earliest order on each date."""
    first = orders.where(is_known_customer(F.col("customer_id"))).groupBy("customer_id").agg(
        F.to_date(F.min("ordered_at")).alias("first_date"))
    return first.groupBy("first_date").agg(F.count("*").alias("new_customers"))


def first_seen_orders(spark: SparkSession, store: str) -> DataFrame:
    return earliest_orders(stored_rows(spark, store))


def streamed_daily_revenue(spark: SparkSession, store: str) -> DataFrame:
    return daily_revenue(first_seen_orders(spark, store))


def streamed_new_customers(spark: SparkSession, store: str) -> DataFrame:
    return new_customers_per_day(first_seen_orders(spark, store))
