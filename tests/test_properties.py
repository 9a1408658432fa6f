"""Properties on generated exports: counts that must add up, agreement with
the DuckDB statements, and results unchanged by repartitioning the input.
All generated names and values are made up for the test."""

import datetime
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import duck, rows_of, same_multiset
from tests.shop_rows import write_tables
from vitrine import jobs
from vitrine.plans import duckdb_sql

NAMES = st.sampled_from(["Ana", "ana", " Ana", "Bia", "Caio", "", "  ", "nan", None, "João", "João"])
MONEY = st.sampled_from(["10.00", "49.99", "50", "100.5", "150.00", "199.99", "200", "0", "-3.50", "", "N/A",
                         None, "abc", "15", "30.00", "30.01"])
TIMES = st.sampled_from(["2025-01-31 23:59:59", "2025-02-01T00:00:00", "2025-03-15 12:00:00",
                         "2025-05-02 08:30:00", "2024-12-31 10:00:00", "", None, "2025-02-30 10:00:00"])


@st.composite
def exports(draw):
    rows = []
    n_batches = draw(st.integers(1, 4))
    for b in range(n_batches):
        exported = datetime.datetime(2025, 6, 1 + b, 3, 15)
        line = 2
        for _ in range(draw(st.integers(0, 8))):
            order = draw(st.integers(1, 12))
            header = (draw(TIMES), draw(MONEY), draw(MONEY), draw(NAMES))
            for _ in range(draw(st.integers(1, 3))):
                row = (100 + b, line, exported, order, *header, None, None, None, None, None, None, None,
                       draw(st.sampled_from([1, 2, 3, 4, 9, None])), draw(st.sampled_from([1, 2, 0, -1, 6, None])),
                       draw(st.sampled_from(["10.00", "25.5", "", None, "7"])))
                rows.append(row)
                if draw(st.booleans()) and draw(st.booleans()):
                    rows.append(row)
                line += 1
    catalog = [(2, 1, "Argola Prata 925", "Brincos", None, None, None, 3, 1),
               (3, 2, "Colar Banhado a Ouro", "Colares", None, None, None, None, 1),
               (4, 3, "Anel", None, None, None, None, 1, 0),
               (5, 3, "Anel Repetido", "Anéis", None, None, None, 1, 1),
               (6, 4, "", "Brincos", None, None, None, 1, 1)]
    return rows, catalog


CHECKED = ["clean_orders", "kpi_overview", "monthly_growth", "revenue_moving_average", "customer_segments",
           "new_vs_returning", "cohort_retention", "shipping_bands", "ticket_distribution", "basket_size_bands",
           "lines_per_order", "top_products_per_category", "sales_export_rejects", "order_corrections",
           "incremental_sales_load", "repeat_purchase_intervals", "category_monthly_sales"]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(exports())
def test_generated_exports(spark, data):
    sales, catalog = data
    folder = write_tables(spark, tempfile.mkdtemp(prefix="vitrine-prop-"), sales, catalog)
    con = duck(folder)
    for name in CHECKED:
        got = rows_of(getattr(jobs, name)(spark, folder).collect())
        want = rows_of(con.sql(getattr(duckdb_sql, name.upper())).fetchall())
        assert same_multiset(got, want), name

    orders = jobs.clean_orders(spark, folder).collect()
    known = {o.customer_id for o in orders if o.customer_id != "nao_informado"}
    for report in (jobs.shipping_bands, jobs.shipping_impact, jobs.ticket_distribution):
        assert sum(r.orders for r in report(spark, folder).collect()) == len(orders)
    for r in jobs.new_vs_returning(spark, folder).collect():
        assert r.new_customers + r.returning_customers == r.total_customers
    assert sum(r.month_0 for r in jobs.cohort_retention(spark, folder).collect()) == len(known)
    assert sum(r.customers for r in jobs.customer_segments(spark, folder).collect()) == len(known)


def test_repartitioning_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from vitrine.operators import cleaning
    from vitrine.plans import customers, sales
    from vitrine.sources.exports import read_sales_export
    raw = read_sales_export(spark, folder)
    for shuffled in (raw.repartition(7), raw.repartition(3, "batch_id"), raw.coalesce(1)):
        for report in (sales.monthly_growth, customers.cohort_retention, sales.kpi_overview):
            a = rows_of(report(cleaning.clean_orders(raw)).collect())
            b = rows_of(report(cleaning.clean_orders(shuffled)).collect())
            assert a == b
