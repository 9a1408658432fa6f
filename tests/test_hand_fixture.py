"""Hand-built rows with known answers for the band edges, the missing-buyer
marker, gaps between months, ties and first-row rules."""

from decimal import Decimal as D

import pytest

from tests.shop_rows import write_tables
from vitrine import jobs


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_tables(spark, shop):
    orders = {r.order_id: r for r in jobs.clean_orders(spark, shop).collect()}
    items = jobs.clean_items(spark, shop).collect()
    products = jobs.clean_products(spark, shop).collect()
    assert len(orders) == 7 and len(items) == 8 and len(products) == 6
    assert orders[1].order_total == D("50.00")
    assert orders[4].customer_id == "nao_informado"
    assert orders[6].shipping is None
    assert sorted(r.product_id for r in items if r.order_id == 5) == [11, 11]
    assert len({r.item_id for r in items}) == 8 and min(r.item_id for r in items) > 0
    names = {r.product_id: r.product_name for r in products}
    assert names[10] == "Argola Prata 925" and names[11] == "Gota Banhado a Ouro"
    assert {r.product_id: r.stock for r in products}[13] is None


def test_orphans(spark, shop):
    assert rows(jobs.orphan_product_ids(spark, shop)) == [(99, 1, 1)]


def test_executive_summary(spark, shop):
    r = jobs.executive_summary(spark, shop).first()
    assert (r.orders, r.customers, r.revenue, r.shipping) == (7, 4, D("799.99"), D("85.01"))
    assert (r.average_ticket, r.average_shipping, r.days) == (D("114.28"), D("14.17"), 93)


def test_growth_and_moving_average_skip_empty_months(spark, shop):
    growth = rows(jobs.monthly_growth(spark, shop))
    assert [(g[0], g[2], g[4]) for g in growth] == [
        ("2025-01", D("99.99"), None), ("2025-02", D("250.00"), D("150.03")), ("2025-04", D("450.00"), D("80.00"))]
    moving = rows(jobs.revenue_moving_average(spark, shop))
    assert [m[2] for m in moving] == [D("99.99"), D("175.00"), D("266.66")]


def test_customer_segments_exclude_marker(spark, shop):
    seg = {r.segment: (r.customers, r.average_value, r.percent) for r in jobs.customer_segments(spark, shop).collect()}
    assert seg == {
        "Cliente Único (1 compra)": (1, D("230.00"), D("33.33")),
        "Cliente Recorrente (2 compras)": (1, D("69.99"), D("33.33")),
        "Cliente Fiel (3+ compras)": (1, D("350.00"), D("33.33")),
    }


def test_band_edges(spark, shop):
    dash = {r.shipping_band: r.orders for r in jobs.shipping_bands(spark, shop).collect()}
    assert dash == {"Frete Grátis": 2, "Frete Baixo (até R$15)": 2, "Frete Médio (R$15-30)": 1, "Frete Alto (> R$30)": 2}
    analysis = {r.shipping_band: r.orders for r in jobs.shipping_impact(spark, shop).collect()}
    assert analysis == {"Frete Grátis": 2, "Frete Baixo (até R$10)": 1, "Frete Médio (R$10-15)": 1,
                        "Frete Alto (acima R$15)": 3}
    assert [r.orders for r in jobs.ticket_distribution(spark, shop).collect()] == [2, 1, 1, 1, 2]
    baskets = {r.basket_band: r.orders for r in jobs.basket_size_bands(spark, shop).collect()}
    assert baskets == {"1 Item (Unitário)": 1, "2 Itens (Dupla)": 3, "3 a 5 Itens (Cesta Média)": 1,
                       "6+ Itens (Cesta Grande)": 1}
    assert [(r.line_count, r.orders) for r in jobs.lines_per_order(spark, shop).collect()] == [(1, 4), (2, 2)]


def test_categories_and_ranks(spark, shop):
    assert rows(jobs.category_performance(spark, shop)) == [("Brincos", 4, 12, D("629.99"), D("62.14"), D("100.00"))]
    ranked = rows(jobs.top_products_per_category(spark, shop))
    assert ranked == [("Brincos", "Gota Banhado a Ouro", D("230.00"), 1),
                      ("Brincos", "Ponto de Luz Prata 925", D("230.00"), 1),
                      ("Brincos", "Argola Prata 925", D("169.99"), 3)]


def test_new_vs_returning_and_cohorts(spark, shop):
    assert rows(jobs.new_vs_returning(spark, shop)) == [("2025-01", 2, 0, 2), ("2025-02", 0, 1, 1), ("2025-04", 1, 2, 3)]
    assert rows(jobs.cohort_retention(spark, shop)) == [("2025-01", 2, 1, 0, D("50.00")), ("2025-04", 1, 0, 0, D("0.00"))]


def test_rank_ties_keep_all_rows(spark, tmp_path):
    from tests.shop_rows import sale
    sales = [sale(1, 2 + i, 100 + i, "2025-03-01 10:00:00", "10.00", "0", "Ana", pid, 1, price)
             for i, (pid, price) in enumerate([(1, "50.00"), (2, "40.00"), (3, "30.00"), (4, "30.00")])]
    catalog = [(2 + i, pid, f"Produto {pid}", "Colares", None, None, None, 1, 1) for i, pid in enumerate([1, 2, 3, 4])]
    shop = write_tables(spark, str(tmp_path), sales, catalog)
    ranked = rows(jobs.top_products_per_category(spark, shop))
    assert [r[3] for r in ranked] == [1, 2, 3, 3]


def test_header_only_export(spark, tmp_path):
    shop = write_tables(spark, str(tmp_path), [], [])
    assert jobs.clean_orders(spark, shop).count() == 0
    assert rows(jobs.table_counts(spark, shop)) == [("Produtos", 0), ("Pedidos", 0), ("Itens Vendidos", 0)]
    summary = jobs.kpi_overview(spark, shop).first()
    assert summary.orders == 0 and summary.revenue is None and summary.average_ticket is None
    assert jobs.monthly_growth(spark, shop).count() == 0


def test_deletions(spark, tmp_path):
    import datetime
    at = datetime.datetime(2025, 6, 1)
    shop = write_tables(spark, str(tmp_path), order_removals=[(1, 5, at, None), (1, 999, at, None), (2, 5, at, "again")],
                        product_removals=[(7, 15, at), (7, 99, at), (8, 15, at), (8, 10, at)])
    remaining = dict(rows(jobs.delete_orders(spark, shop)))
    assert 5 not in remaining and len(remaining) == 6 and sum(remaining.values()) == 6
    decisions = {r.request_id: (r.products, r.status, r.blockers) for r in jobs.delete_products(spark, shop).collect()}
    assert decisions == {7: (2, "removed", 0), 8: (2, "refused", 1)}


def test_quality_checks_report_planted_defects(spark, shop):
    from pyspark.sql import functions as F
    from vitrine.operators.cleaning import ShopTables
    from vitrine.plans import quality
    t = jobs._tables(spark, shop, item_ids=True)
    broken_items = t.items.withColumn(
        "line_total", F.when(F.col("order_id") == 3, F.lit(1).cast("decimal(10,2)")).otherwise(F.col("line_total")))
    assert quality.line_total_check(broken_items).first().wrong_total == 1
    without_product = ShopTables(t.orders, t.items, t.products.where(F.col("product_id") != 14))
    assert dict(rows(quality.orphan_counts(without_product)))["Itens órfãos (sem produto)"] == 1
    doubled = ShopTables(t.orders.unionByName(t.orders.where(F.col("order_id") == 1)), t.items, t.products)
    violations = {(r.table_name, r.column_name, r.rule): r.violations
                  for r in quality.constraint_violations(doubled).collect()}
    assert violations[("orders", "order_id", "primary_key")] == 2
    assert len(violations) == 20
    no_calendar = t.orders.withColumn("weekday", F.lit(None).cast("string"))
    from vitrine.plans import sales
    assert sales.calendar_completeness(no_calendar).first().weekday_filled == 0


def test_cleaning_job_is_repeatable(spark, shop):
    from vitrine.operators.etl import clean_paths
    from vitrine.sources import warehouse
    first = jobs._etl_into(spark, shop, "repeat")
    second = jobs._etl_into(spark, shop, "repeat")
    assert first[1].collect() == second[1].collect()
    totals = first[1].first()
    assert (totals.orders, totals.lines, totals.products, totals.orphan_ids) == (7, 8, 6, 1)
    assert totals.revenue == D("799.99") and totals.shipping == D("85.01")
    items = [warehouse.read_clean_csv(spark, clean_paths(f"{out}/clean")["items"], warehouse.ITEMS_SCHEMA)
             .orderBy("item_id").collect() for out, _ in (first, second)]
    assert items[0] == items[1]
    rejects = warehouse.read_clean_csv(spark, clean_paths(f"{first[0]}/clean")["rejects"], warehouse.REJECTS_SCHEMA)
    assert rejects.count() == 0


def test_every_constraint_rule_reports_its_planted_defect(spark, shop):
    from pyspark.sql import functions as F
    from vitrine.operators.cleaning import ShopTables
    from vitrine.plans import quality
    t = jobs._tables(spark, shop, item_ids=True)
    long_text = F.lit("x" * 300)
    products = t.products.withColumns({
        "product_name": F.when(F.col("product_id") == 15, F.lit(None)).when(F.col("product_id") == 14, long_text)
        .otherwise(F.col("product_name")),
        "category": F.when(F.col("product_id") == 13, long_text).otherwise(F.col("category")),
        "category_2": F.when(F.col("product_id") == 13, long_text).otherwise(F.col("category_2")),
        "category_3": F.when(F.col("product_id") == 13, long_text).otherwise(F.col("category_3")),
        "brand": F.when(F.col("product_id") == 13, long_text).otherwise(F.col("brand")),
    }).unionByName(t.products.where(F.col("product_id") == 10))
    orders = t.orders.withColumns({
        "ordered_at": F.when(F.col("order_id") == 7, F.lit(None)).otherwise(F.col("ordered_at")),
        "order_total": F.when(F.col("order_id") == 7, F.lit(None)).otherwise(F.col("order_total")),
        "customer_id": F.when(F.col("order_id") == 2, long_text).otherwise(F.col("customer_id")),
        "year_month": F.when(F.col("order_id") == 2, F.lit("2025-01-01")).otherwise(F.col("year_month")),
        "weekday": F.when(F.col("order_id") == 2, long_text).otherwise(F.col("weekday")),
    })
    orders = orders.unionByName(orders.where(F.col("order_id") == 5))
    planted = t.items.where(F.col("order_id") == 3).withColumns({
        "item_id": F.lit(None).cast("long"), "order_id": F.lit(404).cast("long"),
        "product_id": F.lit(505).cast("long"), "quantity": F.lit(None).cast("int"),
        "unit_price": F.lit(None).cast("decimal(10,2)")})
    nulls = t.items.where(F.col("order_id") == 1).limit(1).withColumns({
        "order_id": F.lit(None).cast("long"), "product_id": F.lit(None).cast("long")})
    items = t.items.unionByName(planted).unionByName(nulls)
    counts = {(r.table_name, r.column_name, r.rule): r.violations
              for r in quality.constraint_violations(ShopTables(orders, items, products)).collect()}
    assert len(counts) == 20
    assert all(v >= 1 for v in counts.values()), {k: v for k, v in counts.items() if v < 1}
    orphans = dict(rows(quality.orphan_counts(ShopTables(t.orders.where(F.col("order_id") != 1), t.items, t.products))))
    assert orphans == {"Itens órfãos (sem pedido)": 2, "Itens órfãos (sem produto)": 0}
