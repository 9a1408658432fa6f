"""Every report equals its independently written DuckDB statement, on the
medium table set and on the small set with odd rows (NULLs, copies,
repeated keys); sorted reports must also keep the stated order."""

import os

import pytest

from tests.compare import duck, rows_of, same_multiset
from vitrine import jobs
from vitrine.plans import duckdb_sql

SORTED = {
    "monthly_sales", "monthly_orders", "quarterly_sales", "weekday_profile", "monthly_growth",
    "revenue_moving_average", "category_ranking", "top_products", "top_products_by_units",
    "top_products_by_revenue", "top_products_by_unit_revenue", "top_products_per_category",
    "customer_segments", "purchase_frequency", "top_customers", "new_vs_returning",
    "cohort_retention", "cohort_retention_matrix", "shipping_bands", "shipping_impact",
    "ticket_distribution", "basket_size_bands", "lines_per_order", "preview_rows",
    "category_monthly_sales", "repeat_purchase_intervals", "order_line_gap",
    "net_monthly_revenue", "month_close_changes", "monthly_profit",
}

PAIRS = sorted(
    name.lower() for name in dir(duckdb_sql)
    if name.isupper() and not name.startswith("_") and name != "CLEAN_TABLES"
    and isinstance(getattr(duckdb_sql, name), str) and hasattr(jobs, name.lower())
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    return folder, duck(folder)


@pytest.mark.parametrize("name", PAIRS)
def test_report_matches_sql(spark, table_set, name):
    folder, con = table_set
    got = rows_of(getattr(jobs, name)(spark, folder).collect())
    want = rows_of(con.sql(getattr(duckdb_sql, name.upper())).fetchall())
    assert same_multiset(got, want), f"{name}: {len(got)} rows against {len(want)}"
    if name in SORTED:
        assert got == want, f"{name}: order differs"
