"""Physical plans: no Python in the hot path, one shuffle of the export,
column pruning at the scan, and no single-partition window over a fact table."""

import inspect
import os
import re
import statistics

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators import cleaning
from vitrine.plans import views

PLAIN_REPORTS = [
    "kpi_overview", "monthly_growth", "revenue_moving_average", "top_products", "category_performance",
    "customer_segments", "new_vs_returning", "cohort_retention_matrix", "basket_size_bands",
    "lines_per_order", "sales_fact", "product_pairs", "customer_profile", "category_monthly_sales",
    "export_lateness", "order_corrections", "sales_export_rejects", "restock_report",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_no_python_evaluation(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("name", ["lines_per_order", "customer_profile", "kpi_overview", "table_counts"])
def test_export_is_shuffled_once_for_lines_and_orders(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString()
    final = executed.split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines()
                if "Exchange hashpartitioning(id#" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_text(jobs.kpi_overview(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_export" in line][0]
    for unused in ("customer_email", "customer_cgc", "customer_phone", "receiver", "street", "zipcode",
                   "product_id", "quantity", "item_price"):
        assert unused not in scan


def test_catalog_filters_are_pushed_down(spark, folder):
    plan = plan_text(jobs.clean_products(spark, folder))
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(name)" in plan


def test_windows_over_customers_are_partitioned(spark, folder):
    for name in ("new_vs_returning", "repeat_purchase_intervals", "customer_profile"):
        plan = plan_text(getattr(jobs, name)(spark, folder))
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(customer_id" in line or "windowspecdefinition(id" in line, line


@pytest.fixture
def shuffled_joins(spark):
    """No broadcast but those asked for, and no merging of small partitions."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


@pytest.mark.parametrize("share", [0.1, 0.5, 0.95])
def test_a_bestseller_meets_the_catalog_in_parts(spark, shuffled_joins, share):
    # Made-up lines, a share of which sells one product.
    lines = spark.range(40_000).selectExpr("id AS order_id", f"if(id % 100 < {100 * share}, 1, id % 5000) AS product_id")
    products = spark.range(4000).withColumnRenamed("id", "product_id")
    sizes = rows_per_task(cleaning.match_products(lines, products, "order_id", "left_semi"))
    assert sum(sizes) == lines.where("product_id < 4000").count() and max(sizes) < 3 * statistics.median(sizes)
    assert cleaning.heavy_products(lines).count() <= 4 * 8


def test_the_sales_fact_is_spread(spark, data_root, shuffled_joins):
    sales, catalog = jobs._sales(spark, f"{data_root}/sf0.01"), jobs._catalog(spark, f"{data_root}/sf0.01")
    _, lines, products = cleaning.sold_tables(sales, catalog)
    for sold in (sales, None):
        sizes = rows_per_task(views.sales_fact(lines, products, sold))
        assert max(sizes) < 3 * statistics.median(sizes)


@pytest.mark.parametrize("name", ["category_performance", "top_products", "top_products_by_units", "top_products_by_revenue", "category_ranking",
                                  "top_products_by_unit_revenue", "top_products_per_category", "material_mix", "product_abc_classes",
                                  "orphan_product_ids", "etl_audit", "constraint_violations", "orphan_counts"])
def test_lines_are_added_up_before_they_move_by_product(spark, folder, shuffled_joins, name):
    """Below every exchange by product id lies a partial aggregation or the catalog."""
    lines = plan_text(getattr(jobs, name)(spark, folder)).splitlines()
    for at, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(product_id#\d+L?, ", line):
            below = next(x for x in lines[at + 1:] if "Project" not in x and "Filter" not in x and "InputAdapter" not in x and "WholeStage" not in x)
            assert "Aggregate" in below or "catalog_export" in below or "Scan ExistingRDD" in below, (line, below)


def test_every_job_takes_spark_and_folder():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == "vitrine.jobs" and not name.startswith("_"):
            assert list(inspect.signature(fn).parameters) == ["spark", "data_dir"], name
