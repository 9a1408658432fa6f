"""Runnable jobs: each takes a SparkSession and the folder of the shop's raw
tables, reads the exports, cleans them and returns one result DataFrame.

These are the entry points a scheduler or notebook calls; the functions
they compose live in `vitrine.operators` and `vitrine.plans` and work on
any DataFrames with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import cleaning, feed, identity, maintenance
from vitrine.operators.etl import clean_paths, read_clean_tables, run_etl
from vitrine.plans import (
    baskets, customers, forecasts, products, publish, quality, sales, sketches, views,
)
from vitrine.session import checkpointed, run_dir
from vitrine.sources import exports, warehouse
from vitrine.streaming import ingest, order_versions, refresh


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_sales_export(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_catalog_export(spark, data_dir)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(_sales(spark, data_dir))


def _tables(spark: SparkSession, data_dir: str, item_ids: bool = False) -> cleaning.ShopTables:
    return cleaning.clean_tables(_sales(spark, data_dir), _catalog(spark, data_dir), item_ids=item_ids)


def _sold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders, their lines before these meet the catalog, and the catalog."""
    return cleaning.sold_tables(_sales(spark, data_dir), _catalog(spark, data_dir))


# Cleaning

def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_items(_sales(spark, data_dir), _catalog(spark, data_dir), item_ids=True)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(_catalog(spark, data_dir))


def pseudonymize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.pseudonymize(_sales(spark, data_dir))


def sales_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows with their reason where the cleaning job puts
    them, beside the clean tables, and return them as written."""
    out = f"{run_dir(spark, 'sales_export_rejects')}/clean"
    warehouse.write_clean_csv({"rejects": cleaning.sales_export_rejects(_sales(spark, data_dir))}, out)
    return warehouse.read_clean_csv(spark, clean_paths(out)["rejects"], warehouse.REJECTS_SCHEMA)


def orphan_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.orphan_product_ids(_sales(spark, data_dir), _catalog(spark, data_dir))


# Quality

def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_counts(_tables(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_counts(_tables(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_reconciliation(_orders(spark, data_dir))


def calendar_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.calendar_completeness(_orders(spark, data_dir))


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_total_check(_tables(spark, data_dir).items)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.preview_rows(_orders(spark, data_dir))


def preview_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.preview_items(clean_items(spark, data_dir))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_profile(_sales(spark, data_dir), _catalog(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the clean tables' keys, required columns, lengths and references.

    The tables are materialized once, since every rule scans them again.
    """
    t = _tables(spark, data_dir, item_ids=True)
    return quality.constraint_violations(cleaning.ShopTables(
        orders=checkpointed(t.orders), items=checkpointed(t.items), products=checkpointed(t.products)))


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.etl_audit(_sales(spark, data_dir), _catalog(spark, data_dir))


# Dashboard views

def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.kpi_overview(_orders(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(_orders(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_performance(*_sold(spark, data_dir)[1:])


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products(*_sold(spark, data_dir)[1:])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(_orders(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_performance(_orders(spark, data_dir))


def shipping_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.shipping_bands(_orders(spark, data_dir))


def basket_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size_bands(_tables(spark, data_dir).items)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat sales table for the BI tool and return it as written."""
    fact = views.sales_fact(*_sold(spark, data_dir)[1:], sold=_sales(spark, data_dir))
    written = warehouse.write_parquet_tables({"sales_fact": fact}, run_dir(spark, "sales_fact"),
                                             partition_by={"sales_fact": ["year_month"]})
    return written["sales_fact"]


# Analyses

def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.executive_summary(_orders(spark, data_dir))


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.item_summary(_tables(spark, data_dir).items)


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_orders(_orders(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_profile(_orders(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.quarterly_sales(_orders(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_growth(_orders(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_units(*_sold(spark, data_dir)[1:])


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_revenue(*_sold(spark, data_dir)[1:])


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_ranking(*_sold(spark, data_dir)[1:])


def top_products_by_unit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_unit_revenue(*_sold(spark, data_dir)[1:])


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_frequency(_orders(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers(_orders(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning(_orders(spark, data_dir))


def shipping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.shipping_impact(_orders(spark, data_dir))


def lines_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return baskets.lines_per_order(t.orders, t.order_lines)


def ticket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.ticket_distribution(_orders(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_per_category(*_sold(spark, data_dir)[1:])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_orders(spark, data_dir))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_moving_average(_orders(spark, data_dir))


# Dashboard measures

def classify_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.classify_material(cleaning.clean_products(_catalog(spark, data_dir)))


def material_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.material_mix(*_sold(spark, data_dir)[1:])


def retention_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.retention_churn(_orders(spark, data_dir))


def churn_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_impact(_orders(spark, data_dir))


def weekday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_lift(_orders(spark, data_dir))


# Further shop reports

def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return customers.customer_profile(t.orders, t.order_lines)


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_monthly_sales(*_sold(spark, data_dir), sold=_sales(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention_matrix(_orders(spark, data_dir))


def restock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.restock_report(*_sold(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pairs(_tables(spark, data_dir).items)


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_intervals(_orders(spark, data_dir))


def reactivation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.reactivation_targets(_orders(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(_orders(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.dashboard_cube(*_sold(spark, data_dir)[1:], sold=_sales(spark, data_dir))


def idle_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.idle_stock(*_sold(spark, data_dir), exports.read_product_costs(spark, data_dir))


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.monthly_profit(
        *_sold(spark, data_dir), exports.read_order_status(spark, data_dir), exports.read_product_costs(spark, data_dir))


def net_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.net_monthly_revenue(_orders(spark, data_dir), exports.read_order_status(spark, data_dir))


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_margins(*_sold(spark, data_dir)[1:], exports.read_product_costs(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_abc_classes(*_sold(spark, data_dir)[1:])


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return baskets.product_recommendations(t.order_lines, t.products)


# Maintenance and feed monitoring

def delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order deletions, write the reduced orders and lines, and report
    the remaining lines of each remaining order from what was written."""
    t = _tables(spark, data_dir, item_ids=True)
    orders, items = maintenance.delete_orders(t.orders, t.items, exports.read_order_removals(spark, data_dir))
    out = run_dir(spark, "delete_orders")
    written = warehouse.write_parquet_tables({"orders": orders, "items": items}, out)
    return maintenance.lines_per_remaining_order(written["orders"], written["items"])


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide product deletion requests, write the reduced catalog, return the decisions."""
    _, lines, products_kept = _sold(spark, data_dir)
    catalog, decisions = maintenance.delete_products(
        products_kept, lines, exports.read_product_removals(spark, data_dir))
    out = run_dir(spark, "delete_products")
    warehouse.write_parquet_tables({"products": catalog}, out)
    return decisions


def export_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.export_lateness(_sales(spark, data_dir))


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.order_corrections(_sales(spark, data_dir))


def month_close_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.month_close_changes(_sales(spark, data_dir))


# Pipeline jobs that write tables

def _etl_into(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    out = run_dir(spark, job)
    totals = run_etl(spark, data_dir, f"{out}/clean")
    return out, totals


def _warehouse_into(spark: SparkSession, data_dir: str, job: str):
    out, _ = _etl_into(spark, data_dir, job)
    clean = read_clean_tables(spark, f"{out}/clean")
    loaded = publish.prepare_tables(clean.orders, clean.items, clean.products)
    stored, summary = publish.build_warehouse(loaded, f"{out}/warehouse")
    return out, stored, summary


def shop_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a new folder and return its totals."""
    return _etl_into(spark, data_dir, "shop_etl")[1]


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load, check, write and publish the warehouse; one row per table."""
    out, _, summary = _warehouse_into(spark, data_dir, "warehouse_build")
    publish.publish_views(spark, f"{out}/warehouse")
    return summary


def warehouse_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse and report how much of it filters have to read."""
    out, _, _ = _warehouse_into(spark, data_dir, "warehouse_layout")
    return warehouse.filter_cost(spark, f"{out}/warehouse")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _, _ = _warehouse_into(spark, data_dir, "publish_views")
    return publish.publish_views(spark, f"{out}/warehouse")


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run the nineteen analyses over it, keeping each result set."""
    out, stored, _ = _warehouse_into(spark, data_dir, "analysis_report")
    return publish.run_analyses(stored, f"{out}/analyses")


# Incremental load

def incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all export files to a new store, write the merged orders, items
    and rejects tables, and return the orders."""
    store = run_dir(spark, "incremental_sales_load")
    # A stream takes a single file only where the path is a pattern.
    ingest.stream_exports(spark, exports.table_path(data_dir, "sales_expor[t]"), store)
    return order_versions.write_merged_tables(spark, store, f"{store}/merged")["orders"]


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all export files, carry out the deletion requests, and return the
    monthly figures."""
    return refresh.refresh_warehouse(spark, exports.table_path(data_dir, "sales_expor[t]"), exports.read_order_removals(spark, data_dir),
                                     run_dir(spark, "warehouse_refresh"))


# Sketches and identity resolution

def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_monthly_customers(_orders(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_ticket_quantiles(_orders(spark, data_dir))


def frequent_products_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.frequent_products(*_sold(spark, data_dir)[1:])


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.connected_customers(cleaning.pseudonymize(_sales(spark, data_dir), keep_copies=True))


def resolved_retention_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_rows = _sales(spark, data_dir)
    persons = identity.connected_customers(cleaning.pseudonymize(sales_rows, keep_copies=True))
    return identity.resolved_retention(cleaning.clean_orders(sales_rows), persons)


# Forecasts and models

def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.revenue_forecast(_orders(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.product_demand_forecast(*_sold(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return forecasts.repeat_purchase_scores(t.orders, t.items)


def order_line_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return baskets.order_line_gap(t.orders, t.order_lines)
