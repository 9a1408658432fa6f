"""Output columns and types of every job, as agreed for downstream readers.
Computing a schema only plans the query, except for jobs that write first."""

import os

import pytest

from vitrine import jobs

SCHEMAS = {
    "analysis_report": "position int, analysis string, rows bigint, path string",
    "approx_monthly_customers": "year_month string, customers double",
    "approx_ticket_quantiles": "year_month string, p50 decimal(10,2), p90 decimal(10,2), p99 decimal(10,2)",
    "basket_size_bands": "basket_band string, orders bigint, orders_percent decimal(38,2)",
    "calendar_completeness": "total_rows bigint, year_month_filled bigint, weekday_filled bigint, month_filled bigint, year_filled bigint, quarter_filled bigint",
    "category_monthly_sales": "year_month string, category string, units bigint, orders bigint, revenue decimal(38,2), revenue_percent decimal(38,2)",
    "category_performance": "category string, products_sold bigint, units bigint, revenue decimal(38,2), average_unit_price decimal(38,2), revenue_percent decimal(38,2)",
    "category_ranking": "category string, products_sold bigint, units bigint, revenue decimal(38,2), average_unit_price decimal(38,2), revenue_percent decimal(38,2)",
    "churn_impact": "one_time_customers bigint, one_time_average_ticket decimal(38,2), recovery_rate decimal(5,4), estimated_loss decimal(38,2)",
    "classify_material": "product_id bigint, product_name string, material string",
    "clean_items": "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), line_total decimal(10,2)",
    "clean_orders": "order_id bigint, ordered_at timestamp_ntz, customer_id string, order_total decimal(10,2), shipping decimal(10,2), year_month string, weekday string, month int, year int, quarter int",
    "clean_products": "product_id bigint, product_name string, category string, category_2 string, category_3 string, brand string, stock int, active int",
    "cohort_retention": "cohort string, month_0 bigint, month_1 bigint, month_2 bigint, retention_month_1_percent decimal(38,2)",
    "cohort_retention_matrix": "cohort string, offset_months int, cohort_size bigint, buyers bigint, retention_percent decimal(38,2)",
    "constraint_violations": "table_name string, column_name string, rule string, violations bigint",
    "customer_identity_resolution": "customer_id string, person_id string, person_size bigint",
    "customer_profile": "customer_id string, orders bigint, lifetime_value decimal(38,2), average_ticket decimal(38,2), first_purchase timestamp_ntz, last_purchase timestamp_ntz, days int, segment string, cohort string, distinct_products bigint",
    "customer_rfm_scores": "customer_id string, days_since int, orders bigint, lifetime_value decimal(38,2), recency_score int, frequency_score int, value_score int",
    "customer_segments": "segment string, customers bigint, average_value decimal(38,2), percent decimal(38,2)",
    "dashboard_cube": "breakdown string, year_month string, category string, material string, orders bigint, units bigint, revenue decimal(38,2)",
    "delete_orders": "order_id bigint, lines bigint",
    "delete_products": "request_id bigint, products bigint, status string, blockers bigint",
    "etl_audit": "stage string, row_count bigint",
    "executive_summary": "orders bigint, customers bigint, revenue decimal(38,2), shipping decimal(38,2), revenue_with_shipping decimal(38,2), average_ticket decimal(38,2), average_shipping decimal(38,2), first_sale timestamp_ntz, last_sale timestamp_ntz, days int",
    "export_lateness": "batch_id bigint, exported_at timestamp_ntz, rows bigint, orders bigint, late_orders bigint, max_delay_days int, copies bigint",
    "export_profile": "table_name string, column_name string, rows bigint, missing bigint, distinct_values bigint, top_count bigint, max_length int",
    "frequent_products_sketch": "product_id bigint, units double",
    "idle_stock": "product_id bigint, product_name string, stock int, last_sold date, unit_cost decimal(10,2), stock_value decimal(38,2)",
    "incremental_sales_load": "order_id bigint, ordered_at timestamp_ntz, customer_id string, order_total decimal(10,2), shipping decimal(10,2), batch_id bigint, lines bigint",
    "item_summary": "lines bigint, units bigint, average_units decimal(38,2), average_unit_price decimal(38,2)",
    "kpi_overview": "orders bigint, customers bigint, revenue decimal(38,2), average_ticket decimal(38,2), shipping decimal(38,2), first_sale timestamp_ntz, last_sale timestamp_ntz",
    "line_total_check": "lines bigint, with_total bigint, wrong_total bigint",
    "lines_per_order": "line_count bigint, orders bigint, average_ticket decimal(38,2), orders_percent decimal(38,2)",
    "material_mix": "material string, products bigint, units bigint, revenue decimal(38,2), units_percent decimal(38,2), revenue_percent decimal(38,2), stock bigint",
    "month_close_changes": "year_month string, closed_orders bigint, closed_revenue decimal(38,2), current_orders bigint, current_revenue decimal(38,2), revenue_change decimal(38,2)",
    "monthly_growth": "year_month string, orders bigint, revenue decimal(38,2), previous_revenue decimal(38,2), growth_percent decimal(38,2)",
    "monthly_orders": "year_month string, orders bigint, revenue decimal(38,2), average_ticket decimal(38,2), shipping decimal(38,2)",
    "monthly_profit": "year_month string, net_revenue decimal(38,2), goods_cost decimal(38,2), uncosted_lines bigint, profit decimal(38,2), profit_percent decimal(38,2)",
    "monthly_sales": "year_month string, year int, month int, orders bigint, revenue decimal(38,2), average_ticket decimal(38,2)",
    "net_monthly_revenue": "year_month string, orders bigint, revenue decimal(38,2), cancelled_orders bigint, cancelled_revenue decimal(38,2), returned_orders bigint, returned_revenue decimal(38,2), net_revenue decimal(38,2)",
    "new_vs_returning": "year_month string, new_customers bigint, returning_customers bigint, total_customers bigint",
    "order_corrections": "order_id bigint, files bigint, first_batch_id bigint, first_total decimal(10,2), first_shipping decimal(10,2), last_batch_id bigint, last_total decimal(10,2), last_shipping decimal(10,2), total_change decimal(11,2)",
    "order_line_gap": "year_month string, orders bigint, orders_with_gap bigint, order_revenue decimal(38,2), line_revenue decimal(38,2), gap decimal(38,2)",
    "orphan_counts": "check_label string, orphan_lines bigint",
    "orphan_product_ids": "product_id bigint, lines bigint, orders bigint",
    "preview_items": "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), line_total decimal(10,2)",
    "preview_rows": "order_id bigint, ordered_at timestamp_ntz, customer_id string, order_total decimal(10,2), shipping decimal(10,2), year_month string, weekday string, month int, year int, quarter int",
    "product_abc_classes": "product_id bigint, rank bigint, revenue decimal(38,2), cumulative_percent decimal(38,2), abc_class string, stock int",
    "product_demand_forecast": "product_id bigint, product_name string, stock int, units_last_months bigint, forecast_units decimal(38,2), reorder_units bigint, forecast_month string",
    "product_margins": "product_id bigint, product_name string, units bigint, revenue decimal(38,2), uncosted_lines bigint, costed_revenue decimal(38,2), cost decimal(38,2), margin decimal(38,2), margin_percent decimal(38,2)",
    "product_pairs": "product_a bigint, product_b bigint, orders bigint, support_percent decimal(38,4), confidence_a_percent decimal(38,4), confidence_b_percent decimal(38,4)",
    "product_recommendations": "customer_id string, rank int, product_id bigint, score bigint",
    "pseudonymize_customers": "batch_id bigint, line_no int, customer_id string, email_hash string, cgc_hash string, phone_hash string, receiver_hash string, street_hash string, number_hash string, zipcode_hash string",
    "publish_views": "name string, kind string",
    "purchase_frequency": "order_count bigint, customers bigint, average_spend decimal(38,2), customers_percent decimal(38,2)",
    "quarterly_sales": "year int, quarter int, orders bigint, revenue decimal(38,2), average_ticket decimal(38,2)",
    "reactivation_targets": "customer_id string, orders bigint, last_purchase date, days_since int, usual_interval decimal(38,2), lifetime_value decimal(38,2)",
    "repeat_purchase_intervals": "gap_days int, pairs bigint, customers bigint",
    "repeat_purchase_model": "customer_id string, first_purchase timestamp_ntz, repeat_probability double, observed_repeat int, window_open boolean",
    "resolved_retention_churn": "persons bigint, repeat_persons bigint, retention_percent decimal(38,2), churn_percent decimal(38,2)",
    "restock_report": "product_id bigint, product_name string, material string, stock int, units_90d bigint, days_of_cover decimal(38,2)",
    "retention_churn": "customers bigint, repeat_customers bigint, retention_percent decimal(38,2), churn_percent decimal(38,2)",
    "revenue_forecast": "year_month string, revenue_forecast decimal(38,2), lower decimal(38,2), upper decimal(38,2), months_used int, method string",
    "revenue_moving_average": "year_month string, revenue decimal(38,2), moving_average decimal(38,2)",
    "revenue_reconciliation": "revenue decimal(38,2), shipping decimal(38,2), revenue_with_shipping decimal(38,2), average_ticket decimal(38,2), orders bigint, first_sale timestamp_ntz, last_sale timestamp_ntz",
    "sales_export_rejects": "batch_id bigint, line_no int, order_id bigint, reason string",
    "sales_fact": "order_id bigint, ordered_at timestamp_ntz, year_month string, weekday string, customer_id string, order_total decimal(10,2), shipping decimal(10,2), quantity int, unit_price decimal(10,2), line_total decimal(10,2), product_name string, category string, brand string",
    "shipping_bands": "shipping_band string, orders bigint, revenue decimal(38,2), average_ticket decimal(38,2), average_shipping decimal(38,2)",
    "shipping_impact": "shipping_band string, orders bigint, average_ticket decimal(38,2), average_shipping decimal(38,2), orders_percent decimal(38,2)",
    "shop_etl": "revenue decimal(38,2), shipping decimal(38,2), average_ticket decimal(38,2), orders bigint, lines bigint, products bigint, orphan_ids bigint",
    "table_counts": "table_label string, row_count bigint",
    "ticket_distribution": "ticket_band string, orders bigint, revenue decimal(38,2), orders_percent decimal(38,2)",
    "top_customers": "customer_id string, orders bigint, lifetime_value decimal(38,2), average_ticket decimal(38,2), first_purchase timestamp_ntz, last_purchase timestamp_ntz, days int",
    "top_products": "product_name string, category string, units bigint, orders bigint, revenue decimal(38,2), average_unit_price decimal(38,2)",
    "top_products_by_revenue": "product_name string, category string, units bigint, revenue decimal(38,2), average_unit_price decimal(38,2)",
    "top_products_by_unit_revenue": "product_name string, category string, units bigint, revenue decimal(38,2), revenue_per_unit decimal(38,2)",
    "top_products_by_units": "product_name string, category string, units bigint, orders bigint, revenue decimal(38,2), average_unit_price decimal(38,2)",
    "top_products_per_category": "category string, product_name string, revenue decimal(38,2), rank int",
    "warehouse_build": "table_name string, row_count bigint, violations bigint",
    "warehouse_layout": "table_name string, column_name string, total_rows bigint, matching_rows bigint, read_rows bigint",
    "warehouse_refresh": "year_month string, orders bigint, revenue decimal(38,2), shipping decimal(38,2), lines bigint",
    "weekday_lift": "chosen_orders bigint, chosen_average_ticket decimal(38,2), other_orders bigint, other_average_ticket decimal(38,2), lift_percent decimal(38,2)",
    "weekday_performance": "weekday string, orders bigint, revenue decimal(38,2), average_ticket decimal(38,2), orders_percent decimal(38,2)",
    "weekday_profile": "weekday string, orders bigint, revenue decimal(38,2), average_ticket decimal(38,2), orders_percent decimal(38,2)",
}

WRITING = {"analysis_report", "warehouse_build", "publish_views", "shop_etl", "delete_orders",
           "delete_products", "sales_fact", "sales_export_rejects", "incremental_sales_load"}


@pytest.mark.parametrize("name", sorted(set(SCHEMAS) - WRITING))
def test_output_schema(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]


def test_every_job_has_a_schema():
    import inspect
    names = {n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_")}
    assert names == set(SCHEMAS)
