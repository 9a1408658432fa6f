"""Data-quality checks and audits over the clean tables.

Each check returns counts, never rows to fix by hand, so it can run on
every load and be compared with the previous run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.text import is_missing
from vitrine.operators.cleaning import (
    ShopTables, candidate_lines, clean_products, first_file_rows, order_groups, orders_from_groups,
    parsed_lines,
)

# Labels of the three tables and of the two orphan checks, as the shop reads them.
TABLE_LABELS = ("Produtos", "Pedidos", "Itens Vendidos")
ORPHAN_LABELS = ("Itens órfãos (sem pedido)", "Itens órfãos (sem produto)")

# Declared text lengths of the warehouse columns.
MAX_LENGTHS = (
    ("products", "product_name", 255),
    ("products", "category", 100),
    ("products", "category_2", 100),
    ("products", "category_3", 100),
    ("products", "brand", 100),
    ("orders", "customer_id", 50),
    ("orders", "year_month", 7),
    ("orders", "weekday", 20),
)
NOT_NULL = (
    ("products", "product_name"),
    ("orders", "ordered_at"),
    ("orders", "order_total"),
    ("items", "order_id"),
    ("items", "product_id"),
    ("items", "quantity"),
    ("items", "unit_price"),
)
PRIMARY_KEYS = (("products", "product_id"), ("orders", "order_id"), ("items", "item_id"))
FOREIGN_KEYS = (("items", "order_id", "orders"), ("items", "product_id", "products"))


def _labelled(pairs: list[tuple[str, DataFrame]], label: str, value: str) -> DataFrame:
    frames = [df.select(F.lit(name).alias(label), F.col(value)) for name, df in pairs]
    return reduce(DataFrame.unionByName, frames)


def table_counts(tables: ShopTables) -> DataFrame:
    counts = [
        (TABLE_LABELS[0], tables.products.agg(F.count("*").alias("row_count"))),
        (TABLE_LABELS[1], tables.orders.agg(F.count("*").alias("row_count"))),
        (TABLE_LABELS[2], tables.items.agg(F.count("*").alias("row_count"))),
    ]
    return _labelled(counts, "table_label", "row_count")


def orphan_lines(items: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """One row, `orphan_lines`: how many lines hold a key that the parent table
    lacks, NULL included. Lines are counted per key before they meet it."""
    per_key = items.groupBy(column).agg(F.count("*").alias("_n"))
    missing = per_key.join(parent.select(column), column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_lines"))


def orphan_counts(tables: ShopTables) -> DataFrame:
    """Lines pointing to no order and to no product; both must be 0."""
    return _labelled([
        (ORPHAN_LABELS[0], orphan_lines(tables.items, "order_id", tables.orders)),
        (ORPHAN_LABELS[1], orphan_lines(tables.items, "product_id", tables.products)),
    ], "check_label", "orphan_lines")


def line_total_check(items: DataFrame) -> DataFrame:
    expected = F.col("quantity") * F.col("unit_price")
    return items.agg(
        F.count("*").alias("lines"),
        F.count("line_total").alias("with_total"),
        F.count_if(F.col("line_total").isNotNull() & (F.col("line_total") != expected)).alias("wrong_total"),
    )


def _rule_rows(table: str, df: DataFrame) -> DataFrame:
    """not_null and max_length counts of one table, one scan, unpivoted."""
    checks = []
    for t, column in NOT_NULL:
        if t == table:
            checks.append((column, "not_null", F.count_if(F.col(column).isNull())))
    for t, column, limit in MAX_LENGTHS:
        if t == table:
            checks.append((column, "max_length", F.count_if(F.char_length(column) > limit)))
    if not checks:
        return None
    wide = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
        for i, (column, rule, _) in enumerate(checks)
    ]))
    return wide.select(F.lit(table).alias("table_name"), stacked)


def _primary_key_rows(table: str, column: str, df: DataFrame) -> DataFrame:
    per_key = df.groupBy(column).agg(F.count("*").alias("n"))
    bad = per_key.agg(F.coalesce(F.sum(F.when(F.col(column).isNull() | (F.col("n") > 1), F.col("n"))),
                                 F.lit(0)).alias("violations"))
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.lit("primary_key").alias("rule"), "violations")


def _foreign_key_rows(table: str, column: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    return orphan_lines(child.where(F.col(column).isNotNull()), column, parent).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("foreign_key").alias("rule"), F.col("orphan_lines").alias("violations"))


def constraint_violations(tables: ShopTables) -> DataFrame:
    """Violations of the declared keys, required columns, lengths and references."""
    frames = {"products": tables.products, "orders": tables.orders, "items": tables.items}
    parts = [_primary_key_rows(t, c, frames[t]) for t, c in PRIMARY_KEYS]
    parts += [r for r in (_rule_rows(t, frames[t]) for t in ("products", "orders", "items")) if r is not None]
    parts += [_foreign_key_rows(t, c, frames[t], frames[p]) for t, c, p in FOREIGN_KEYS]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", "rule", F.col("violations").cast("long"))


def etl_audit(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row counts at each stage of the cleaning job."""
    groups = order_groups(sales)
    orders = orders_from_groups(groups)
    products = clean_products(catalog)
    lines = parsed_lines(candidate_lines(first_file_rows(groups)))
    # One count per product tells the lines before and after the catalog filter and the ids it lacks.
    known = F.col("_known").isNotNull()
    sold = lines.groupBy("product_id").agg(F.count("*").alias("_n")).join(
        products.select("product_id", F.lit(True).alias("_known")), "product_id", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("lines"), F.count_if(~known).alias("orphan_ids"),
        F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).alias("orphan_lines"))

    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("row_count"))

    raw = count(sales.select("batch_id", "line_no").distinct())
    catalog_rows = count(catalog)
    products_kept = count(products)
    stages = [
        ("raw_rows", raw),
        ("orders", count(orders)),
        ("lines_before_orphans", sold.select(F.col("lines").alias("row_count"))),
        ("catalog_rows", catalog_rows),
        ("products_kept", products_kept),
        ("products_removed", catalog_rows.select((F.col("row_count") - products_kept.scalar()).alias("row_count"))),
        ("orphan_ids", sold.select(F.col("orphan_ids").alias("row_count"))),
        ("orphan_lines_removed", sold.select(F.col("orphan_lines").alias("row_count"))),
    ]
    return _labelled(stages, "stage", "row_count")


def profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """One row per column of a raw table: missing, distinct and most frequent
    values and the longest text, to spot a broken export before it is cleaned.

    Values are counted per column and value with partial sums, so a value that
    fills a column makes no large group. No value is returned.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
                 (is_missing(F.col(f.name)) if f.dataType == StringType() else F.col(f.name).isNull()).alias("absent"),
                 F.lit(f.dataType == StringType()).alias("is_text")) for f in rows.schema]))
    values = rows.select(cells.alias("c")).select(
        "c.column_name", "c.is_text", "c.absent", F.when(~F.col("c.absent"), F.col("c.value")).alias("value")).groupBy(
        "column_name", "is_text", "absent", "value").agg(F.count("*").alias("n"))
    there = ~F.col("absent")
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~there, F.col("n"))), F.lit(0)).alias("missing"),
        F.count_if(there).alias("distinct_values"), F.coalesce(F.max(F.when(there, F.col("n"))), F.lit(0)).alias("top_count"),
        F.max(F.when(there & F.col("is_text"), F.length("value"))).alias("max_length"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def export_profile(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """The profile of both raw exports; sales rows that were loaded twice count once."""
    return profile_columns("sales_export", sales.dropDuplicates(["batch_id", "line_no"])).unionByName(
        profile_columns("catalog_export", catalog))
