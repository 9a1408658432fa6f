"""Published tables and views hold the same rows as the reports they stand for."""

import datetime
import glob
import os

import pyarrow.parquet

from tests.compare import rows_of, same_multiset
from vitrine import jobs
from vitrine.sources import warehouse


def test_published_views_match_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    listing = jobs.publish_views(spark, folder).collect()
    assert len(listing) == 12
    assert spark.table("loja_bi.pedidos").count() == jobs.clean_orders(spark, folder).count()
    assert spark.table("loja_bi.itens_vendidos").count() == jobs.clean_items(spark, folder).count()
    assert spark.table("loja_bi.catalogo_produtos").count() == jobs.clean_products(spark, folder).count()
    for view, report in (("vw_kpis_principais", jobs.kpi_overview), ("vw_vendas_mensais", jobs.monthly_sales),
                         ("vw_performance_categorias", jobs.category_performance),
                         ("vw_segmentacao_clientes", jobs.customer_segments),
                         ("vw_analise_frete", jobs.shipping_bands), ("vw_analise_cesta", jobs.basket_size_bands),
                         ("vw_top_produtos", jobs.top_products),
                         ("vw_performance_dia_semana", jobs.weekday_performance)):
        assert same_multiset(rows_of(spark.table(view).collect()), rows_of(report(spark, folder).collect())), view
    fact = rows_of(spark.table("vw_fato_completa_powerbi").collect())
    assert same_multiset(fact, rows_of(jobs.sales_fact(spark, folder).collect()))
    jobs.publish_views(spark, folder)
    assert spark.table("loja_bi.pedidos").count() == jobs.clean_orders(spark, folder).count()


def test_reports_over_the_warehouse_match_reports_over_exports(spark, data_root):
    from vitrine.plans import publish, sales
    folder = os.path.join(data_root, "sf0.001")
    out, stored, _ = jobs._warehouse_into(spark, folder, "warehouse-read")
    tables = publish.read_warehouse(spark, f"{out}/warehouse")
    assert same_multiset(rows_of(sales.monthly_growth(tables.orders).collect()),
                         rows_of(jobs.monthly_growth(spark, folder).collect()))
    from vitrine.plans import products
    assert same_multiset(rows_of(products.category_performance(tables.items, tables.products).collect()),
                         rows_of(jobs.category_performance(spark, folder).collect()))


def test_clean_items_match_sql_and_have_unique_ids(spark, data_root):
    from tests.compare import duck
    from vitrine.plans import duckdb_sql
    folder = os.path.join(data_root, "sf0.01")
    items = jobs.clean_items(spark, folder)
    ids = items.select("item_id").collect()
    assert len(ids) == len({r.item_id for r in ids}) and min(r.item_id for r in ids) > 0
    got = rows_of(items.drop("item_id").collect())
    want = rows_of(duck(folder).sql(duckdb_sql.CLEAN_ITEMS_WITHOUT_ID).fetchall())
    assert same_multiset(got, want)


def test_command_line_report_writes_the_job_result(spark, data_root, scratch):
    from vitrine.__main__ import main
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "growth")
    main(["report", "monthly_growth", folder, out])
    assert same_multiset(rows_of(spark.read.parquet(out).collect()),
                         rows_of(jobs.monthly_growth(spark, folder).collect()))


def test_a_date_filter_within_a_year_skips_most_of_its_rows(spark, data_root, scratch):
    before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "24")  # as many files as a large table would have
    try:
        orders = jobs.clean_orders(spark, os.path.join(data_root, "sf0.01"))
        warehouse.write_parquet_tables({"orders": orders}, scratch, layouts=warehouse.WAREHOUSE_LAYOUT)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    low, high, rows, read = datetime.datetime(2024, 6, 1), datetime.datetime(2024, 6, 30), 0, 0
    for file in glob.glob(f"{scratch}/orders/year=2024/*.parquet"):
        groups = pyarrow.parquet.ParquetFile(file).metadata
        at = groups.schema.names.index("ordered_at")
        for k in range(groups.num_row_groups):
            stats = groups.row_group(k).column(at).statistics
            rows += groups.row_group(k).num_rows
            read += groups.row_group(k).num_rows * (stats.min <= high and stats.max >= low)
    assert 0 < read < 0.4 * rows


def test_warehouse_filters_read_no_more_than_the_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {(r.table_name, r.column_name): r[2:] for r in jobs.warehouse_layout(spark, folder).collect()}
    orders = jobs.clean_orders(spark, folder).collect()
    assert len(found) == 7 and all(0 < matching <= read <= total for total, matching, read in found.values())
    for column in ("ordered_at", "customer_id", "year_month"):
        values = [r[column] for r in orders]
        assert found["orders", column][:2] == (len(values), values.count(max(values)))
    assert found["orders", "ordered_at"][2] < len(orders)  # the last year only


def test_preview_of_lines_is_their_beginning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    key = lambda r: (r.order_id, r.product_id, r.quantity, r.unit_price)
    assert [*map(key, jobs.preview_items(spark, folder).collect())] == sorted(map(key, jobs.clean_items(spark, folder).collect()))[:5]
