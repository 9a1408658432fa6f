"""Warehouse build, published views and the batch of analyses.

The warehouse is Parquet, laid out for filters on time, order and product. Tables are registered in the
session catalog as external tables over the written files and the nine
dashboard views as temporary views over those tables, under the names the
shop's BI model uses.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import with_calendar
from vitrine.operators.cleaning import ORDER_COLUMNS, PRODUCT_COLUMNS, ShopTables, line_total
from vitrine.plans import baskets, customers, products as product_plans, quality, sales, views
from vitrine.sources import warehouse
from vitrine.session import checkpointed

# Names of the published tables and views in the BI model.
TABLE_NAMES = {"products": "catalogo_produtos", "orders": "pedidos", "items": "itens_vendidos"}
VIEW_BUILDERS = {
    "vw_kpis_principais": lambda t: sales.kpi_overview(t.orders),
    "vw_vendas_mensais": lambda t: sales.monthly_sales(t.orders),
    "vw_performance_categorias": lambda t: product_plans.category_performance(t.items, t.products),
    "vw_top_produtos": lambda t: product_plans.top_products(t.items, t.products),
    "vw_segmentacao_clientes": lambda t: customers.customer_segments(t.orders),
    "vw_performance_dia_semana": lambda t: sales.weekday_performance(t.orders),
    "vw_analise_frete": lambda t: baskets.shipping_bands(t.orders),
    "vw_analise_cesta": lambda t: baskets.basket_size_bands(t.items),
    "vw_fato_completa_powerbi": lambda t: views.sales_fact(t.items.join(t.orders, "order_id"), t.products, sold=t.items),
}

# The nineteen exploratory analyses, in their numbered order.
ANALYSES = {
    "executive_summary": lambda t: sales.executive_summary(t.orders),
    "item_summary": lambda t: views.item_summary(t.items),
    "monthly_orders": lambda t: sales.monthly_orders(t.orders),
    "weekday_profile": lambda t: sales.weekday_profile(t.orders),
    "quarterly_sales": lambda t: sales.quarterly_sales(t.orders),
    "monthly_growth": lambda t: sales.monthly_growth(t.orders),
    "top_products_by_units": lambda t: product_plans.top_products_by_units(t.items, t.products),
    "top_products_by_revenue": lambda t: product_plans.top_products_by_revenue(t.items, t.products),
    "category_ranking": lambda t: product_plans.category_ranking(t.items, t.products),
    "top_products_by_unit_revenue": lambda t: product_plans.top_products_by_unit_revenue(t.items, t.products),
    "purchase_frequency": lambda t: customers.purchase_frequency(t.orders),
    "top_customers": lambda t: customers.top_customers(t.orders),
    "new_vs_returning": lambda t: customers.new_vs_returning(t.orders),
    "shipping_impact": lambda t: baskets.shipping_impact(t.orders),
    "lines_per_order": lambda t: baskets.lines_per_order(t.orders, t.items),
    "ticket_distribution": lambda t: baskets.ticket_distribution(t.orders),
    "top_products_per_category": lambda t: product_plans.top_products_per_category(t.items, t.products),
    "cohort_retention": lambda t: customers.cohort_retention(t.orders),
    "revenue_moving_average": lambda t: sales.revenue_moving_average(t.orders),
}


def with_surrogate_key(df: DataFrame, column: str) -> DataFrame:
    """Number rows 1..n without a global sort or a single-task window.

    Rows are tagged with their partition and a position inside it, and
    checkpointed so the tags are stable; a per-partition count (one row per
    partition, a bounded table) gives each partition its offset.
    """
    tagged = checkpointed(df.withColumns({
        "_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id(),
    }))
    per_part = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_start"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(offsets, "_part")
    return keyed.withColumn(column, F.col("_offset") + F.col("_pos") - F.col("_start") + 1) \
        .drop("_part", "_pos", "_start", "_offset")


def prepare_tables(orders: DataFrame, items: DataFrame, products: DataFrame) -> ShopTables:
    """Typed warehouse tables: defaults for absent columns, derived calendar
    columns, line totals and item ids."""
    products = warehouse.apply_defaults(products, {"stock": 0, "active": 1})
    orders = warehouse.apply_defaults(orders, {"shipping": 0})
    orders = with_calendar(orders.drop("year_month", "weekday", "month", "year", "quarter"))
    items = warehouse.apply_defaults(items, {"quantity": 1})
    items = items.withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))
    if "item_id" not in items.columns:
        items = with_surrogate_key(items, "item_id")
    return ShopTables(
        orders=orders.select(*ORDER_COLUMNS),
        items=items.select("item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"),
        products=products.select(*PRODUCT_COLUMNS),
    )


def build_warehouse(tables: ShopTables, out_dir: str) -> tuple[ShopTables, DataFrame]:
    """Check constraints, write the warehouse tables and return them (read
    back from the files) with one summary row per table.

    The prepared tables are checkpointed first, so the several constraint
    scans and the writes read one materialized copy instead of re-parsing
    and re-deriving the input each time.
    """
    tables = ShopTables(
        orders=checkpointed(tables.orders),
        items=checkpointed(tables.items),
        products=checkpointed(tables.products),
    )
    violations = checkpointed(quality.constraint_violations(tables).groupBy("table_name").agg(
        F.sum("violations").cast("long").alias("violations")))
    written = warehouse.write_parquet_tables(
        {"products": tables.products, "orders": tables.orders, "items": tables.items},
        out_dir, layouts=warehouse.WAREHOUSE_LAYOUT)
    stored = ShopTables(orders=written["orders"], items=written["items"], products=written["products"])
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in written.items()
    ])
    summary = counts.join(violations, "table_name", "left").select(
        "table_name", "row_count", F.coalesce(F.col("violations"), F.lit(0)).alias("violations"))
    return stored, summary


def read_warehouse(spark: SparkSession, out_dir: str) -> ShopTables:
    read = {name: spark.read.parquet(os.path.join(out_dir, name)) for name in ("orders", "items", "products")}
    return ShopTables(
        orders=read["orders"].select(*ORDER_COLUMNS),
        items=read["items"].select("item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"),
        products=read["products"].select(*PRODUCT_COLUMNS),
    )


def publish_views(spark: SparkSession, warehouse_dir: str, database: str = "loja_bi") -> DataFrame:
    """Register the three tables (in `database`) and the nine views; list them sorted by name.

    Tables are external tables over the written files. An existing table of
    the same name is replaced only when it is external too, so re-publishing
    never deletes data; a managed table in the way is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for key, name in TABLE_NAMES.items():
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            if (spark.catalog.getTable(qualified).tableType or "").upper() != "EXTERNAL":
                raise RuntimeError(f"{qualified} exists and is not an external table")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=os.path.join(warehouse_dir, key), source="parquet")
        if warehouse.WAREHOUSE_LAYOUT[key].folders:  # must be registered once the table exists
            spark.catalog.recoverPartitions(qualified)
    tables = ShopTables(
        orders=spark.table(f"{database}.{TABLE_NAMES['orders']}").select(*ORDER_COLUMNS),
        items=spark.table(f"{database}.{TABLE_NAMES['items']}"),
        products=spark.table(f"{database}.{TABLE_NAMES['products']}").select(*PRODUCT_COLUMNS),
    )
    for name, build in VIEW_BUILDERS.items():
        build(tables).createOrReplaceTempView(name)
    published = set(TABLE_NAMES.values()) | set(VIEW_BUILDERS)
    listing = [
        (t.name, "view" if t.isTemporary or (t.tableType or "").upper() == "VIEW" else "table")
        for t in spark.catalog.listTables(database) if t.name in published
    ]
    return spark.createDataFrame(sorted(listing), "name string, kind string")


def run_analyses(tables: ShopTables, out_dir: str) -> DataFrame:
    """Run the nineteen analyses, write each result set, list them with row counts."""
    spark = tables.orders.sparkSession
    rows = []
    for position, (name, build) in enumerate(ANALYSES.items(), start=1):
        path = os.path.join(out_dir, name)
        build(tables).coalesce(1).write.mode("overwrite").parquet(path)
        rows.append(spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(position).alias("position"), F.lit(name).alias("analysis"), "rows",
            F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, rows).orderBy("position")
