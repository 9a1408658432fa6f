"""The shop's raw exports, read with fixed schemas.

Tables live as Parquet under one folder, one file or folder per table:
sales_export, catalog_export, order_removals, product_removals, order_status
and product_costs. A table that lacks a required column is refused.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

SALES_EXPORT_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("exported_at", TimestampNTZType()),
    StructField("id", LongType()),
    StructField("created_at", StringType()),
    StructField("total", StringType()),
    StructField("shipping_price", StringType()),
    StructField("customer_name", StringType()),
    StructField("customer_email", StringType()),
    StructField("customer_cgc", StringType()),
    StructField("customer_phone", StringType()),
    StructField("receiver", StringType()),
    StructField("street", StringType()),
    StructField("street_number", StringType()),
    StructField("zipcode", StringType()),
    StructField("product_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("item_price", StringType()),
])

CATALOG_EXPORT_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("product_id", LongType()),
    StructField("name", StringType()),
    StructField("category_1", StringType()),
    StructField("category_2", StringType()),
    StructField("category_3", StringType()),
    StructField("brand", StringType()),
    StructField("stock", IntegerType()),
    StructField("active", IntegerType()),
])

ORDER_REMOVALS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("order_id", LongType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("reason", StringType()),
])

PRODUCT_REMOVALS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("product_id", LongType()),
    StructField("requested_at", TimestampNTZType()),
])

ORDER_STATUS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("status", StringType()),
])

PRODUCT_COSTS_SCHEMA = StructType([
    StructField("product_id", LongType()),
    StructField("valid_from", TimestampNTZType()),
    StructField("unit_cost", StringType()),
])

# The eight personal columns of the sales export.
PERSONAL_COLUMNS = (
    "customer_name", "customer_email", "customer_cgc", "customer_phone",
    "receiver", "street", "street_number", "zipcode",
)

# What an optional column holds where an export lacks it; NULLs in a column
# that is there stay.
OPTIONAL_SALES = {**dict.fromkeys(PERSONAL_COLUMNS), "shipping_price": "0"}
OPTIONAL_CATALOG = {**dict.fromkeys(("category_1", "category_2", "category_3", "brand")), "stock": 0, "active": 1}


def table_path(data_dir: str, name: str) -> str:
    """Where a raw table lives under the data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(present: list[str], required: list[str], what: str) -> None:
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def complete(df: DataFrame, schema: StructType, optional: dict, what: str) -> DataFrame:
    """The schema's columns; an optional one that df lacks holds its default."""
    require_columns(df.columns, [c for c in schema.names if c not in optional], what)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(optional[f.name])).cast(f.dataType).alias(f.name)
                       for f in schema])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
               optional: dict | None = None) -> DataFrame:
    path = table_path(data_dir, name)
    present = spark.read.parquet(path).columns
    own = StructType([f for f in schema if f.name in present])
    return complete(spark.read.schema(own).parquet(path), schema, optional or {}, path)


def read_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_export", SALES_EXPORT_SCHEMA, OPTIONAL_SALES)


def read_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_export", CATALOG_EXPORT_SCHEMA, OPTIONAL_CATALOG)


def read_order_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_removals", ORDER_REMOVALS_SCHEMA)


def read_product_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_removals", PRODUCT_REMOVALS_SCHEMA)


def read_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_status", ORDER_STATUS_SCHEMA)


def read_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_costs", PRODUCT_COSTS_SCHEMA)
