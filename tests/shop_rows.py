"""Small export tables built by the tests. All names, contacts and values are
made up for the tests."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.exports import (
    CATALOG_EXPORT_SCHEMA, ORDER_REMOVALS_SCHEMA, ORDER_STATUS_SCHEMA, PRODUCT_COSTS_SCHEMA, PRODUCT_REMOVALS_SCHEMA,
    SALES_EXPORT_SCHEMA,
)

EXPORTED = datetime.datetime(2025, 5, 1, 3, 15)


def sale(batch_id, line_no, order_id, created_at, total, shipping, name, product_id, quantity, price,
         exported_at=EXPORTED, email=None, cgc=None, phone=None):
    return (batch_id, line_no, exported_at, order_id, created_at, total, shipping, name, email, cgc, phone,
            None, None, None, None, product_id, quantity, price)


# The hand fixture: seven orders in one export file. Order 1 has a later
# line with another total, order 4 has no buyer, order 5 has one line
# written twice under two line numbers, order 6 sells an uncatalogued
# product and has no shipping value.
FIXTURE_SALES = [
    sale(1, 2, 1, "2025-01-05 10:00:00", "50.00", "0.00", "Ana", 10, 1, "20.00"),
    sale(1, 3, 1, "2025-01-05 10:00:00", "999.00", "0.00", "Ana", 11, 1, "30.00"),
    sale(1, 4, 2, "2025-01-31 23:59:59", "49.99", "10.00", "João", 10, 1, "49.99"),
    sale(1, 5, 3, "2025-02-01 00:00:00", "100.00", "15.00", "Ana", 12, 5, "20.00"),
    sale(1, 6, 4, "2025-02-13 12:00:00", "150.00", "30.00", "", 13, 6, "25.00"),
    sale(1, 7, 5, "2025-04-04 09:00:00", "200.00", "30.01", "Ana", 11, 1, "100.00"),
    sale(1, 8, 5, "2025-04-04 09:00:00", "200.00", "30.01", "Ana", 11, 1, "100.00"),
    sale(1, 9, 6, "2025-04-07 09:00:00", "20.00", "", "João", 99, 1, "20.00"),
    sale(1, 10, 7, "2025-04-08 09:00:00", "230.00", "0.00", "Bia", 14, 2, "115.00"),
]

FIXTURE_CATALOG = [
    (2, 10, "Argola Prata 925", "Brincos", None, None, None, 4, 1),
    (3, 10, "Nome Repetido", "Colares", None, None, None, 9, 1),
    (4, 11, "", "Brincos", None, None, None, 1, 1),
    (5, 11, "Gota Banhado a Ouro", "Brincos", None, None, None, 2, 1),
    (6, 12, "Argola Prata 925", "Brincos", None, None, None, 0, 1),
    (7, 13, "Caixa", None, None, None, None, None, 1),
    (8, 14, "Ponto de Luz Prata 925", "Brincos", None, None, None, 7, 1),
    (9, 15, "Anel Liso", "Anéis", None, None, None, 3, 1),
    (10, None, "Sem Id", "Brincos", None, None, None, 1, 1),
]


def write_tables(spark: SparkSession, folder: str, sales=None, catalog=None,
                 order_removals=(), product_removals=(), order_status=(), product_costs=()) -> str:
    """Write the given rows as the six raw tables under folder."""
    tables = {
        "sales_export": (sales if sales is not None else FIXTURE_SALES, SALES_EXPORT_SCHEMA),
        "catalog_export": (catalog if catalog is not None else FIXTURE_CATALOG, CATALOG_EXPORT_SCHEMA),
        "order_removals": (list(order_removals), ORDER_REMOVALS_SCHEMA),
        "product_removals": (list(product_removals), PRODUCT_REMOVALS_SCHEMA),
        "order_status": (list(order_status), ORDER_STATUS_SCHEMA),
        "product_costs": (list(product_costs), PRODUCT_COSTS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def frame(spark: SparkSession, rows, schema=SALES_EXPORT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)
