"""The cleaning job: raw exports in, clean tables and run totals out.

The clean tables are written as typed Parquet, which the warehouse is built
from, and exported from there as CSV for the shop's database import.

Only the columns the clean tables need are read; the export is shuffled
once by order id into one row per order, and that per-order table is
written to the shared folder so that orders, lines, rejects and the
orphan count are all read from it without repeating the shuffle, and a
lost executor costs a re-read rather than a re-run of the whole job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import exact_mean
from vitrine.operators import cleaning
from vitrine.sources import csv_exports, exports, warehouse
from vitrine.session import written

#: Folder of the Parquet tables under a run's output.
TYPED = "typed"


def clean_exports(sales: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Clean orders, items (with item ids), products, rejects and orphan ids."""
    groups = written(cleaning.order_groups(sales), "order-groups")
    rows = cleaning.first_file_rows(groups)
    products = cleaning.clean_products(catalog)
    orders = cleaning.orders_from_groups(groups)
    orphans = cleaning.missing_products(cleaning.candidate_lines(rows), products)
    items = cleaning.items_from_rows(rows, products, orphans, cleaning.item_offsets(sales))
    return {
        "orders": orders,
        "items": items,
        "products": products,
        "rejects": cleaning.rejects_from_rows(rows),
        "orphan_ids": orphans,
    }


def run_totals(orders: DataFrame, items: DataFrame, products: DataFrame, orphan_ids: int) -> DataFrame:
    """One row of totals over the written tables."""
    order_totals = orders.agg(
        F.sum("order_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("shipping").cast("decimal(38,2)").alias("shipping"),
        exact_mean(F.col("order_total")).alias("average_ticket"),
        F.count("*").alias("orders"),
    )
    return order_totals.select(
        "revenue", "shipping", "average_ticket", "orders",
        items.agg(F.count("*")).scalar().alias("lines"),
        products.agg(F.count("*")).scalar().alias("products"),
        F.lit(orphan_ids).cast("long").alias("orphan_ids"),
    )


def write_clean_tables(sales: DataFrame, catalog: DataFrame, output_dir: str, compression: str = "none") -> DataFrame:
    """Clean the exports and write orders, items, products and the quarantined
    rejects under output_dir, as Parquet in `typed` and as CSV, compressed if
    wanted, beside it; return the run's totals."""
    tables = clean_exports(sales, catalog)
    orphan_ids = tables.pop("orphan_ids").count()
    typed = warehouse.write_parquet_tables(tables, os.path.join(output_dir, TYPED))
    warehouse.write_clean_csv(typed, output_dir, compression)
    return run_totals(typed["orders"], typed["items"], typed["products"], orphan_ids)


def run_etl(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The cleaning job over the Parquet exports in input_dir."""
    return write_clean_tables(exports.read_sales_export(spark, input_dir),
                              exports.read_catalog_export(spark, input_dir), output_dir)


def run_csv_etl(spark: SparkSession, sales_dir: str, catalog_file: str, output_dir: str, compression: str = "none") -> DataFrame:
    """The cleaning job over exports delivered as CSV."""
    return write_clean_tables(csv_exports.read_sales_csv(spark, sales_dir, ("id", *cleaning.ROW_FIELDS)),
                              csv_exports.read_catalog_csv(spark, catalog_file), output_dir, compression)


def clean_paths(output_dir: str) -> dict[str, str]:
    """Where the clean CSV tables lie."""
    return {name: os.path.join(output_dir, name) for name in ("orders", "items", "products", "rejects")}


def read_clean_tables(spark: SparkSession, output_dir: str) -> cleaning.ShopTables:
    """The typed tables that a run of the cleaning job wrote."""
    return cleaning.ShopTables(**{name: spark.read.parquet(os.path.join(output_dir, TYPED, name))
                                  for name in ("orders", "items", "products")})
