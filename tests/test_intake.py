"""Exports enter the cleaning job from CSV and Parquet with their text intact,
defaults only for absent columns, and a clear error for a missing one."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.shop_rows import FIXTURE_SALES, frame, sale, write_tables
from vitrine.functions.text import pseudonym
from vitrine.operators.etl import read_clean_tables, run_csv_etl, run_etl
from vitrine.sources.csv_exports import write_export_csv


def test_csv_exports_run_through_the_cleaning_job(spark, scratch):
    # Made-up buyers; the second name looks like the first one's UTF-8 bytes.
    rows = [sale(2, 2, 1, "2025-01-05 10:00:00", "50.00", "7.00", "João", 10, 2, "20.00"),
            sale(3, 2, 2, "2025-01-05 11:00:00", "60.00", "8.00", "JoÃ£o", 10, 1, "20.00"),
            sale(3, 3, 3, "2025-01-05 12:00:00", "70.00", "9.00", "Zoë ✓", 10, 1, "x"),
            sale(4, 2, 4, "2025-01-05 13:00:00", "80.00", "9.00", None, 11, 1, "5.00")]
    sales = os.path.join(scratch, "sales")
    write_export_csv(frame(spark, rows[:1]), sales, "comma")
    write_export_csv(frame(spark, rows[1:2]), sales, "semicolon")
    write_export_csv(frame(spark, rows[2:3]), sales, "comma")
    write_export_csv(frame(spark, rows[3:]), sales, "comma", without=("shipping_price",))
    catalog = os.path.join(scratch, "catalog.csv")
    with open(catalog, "w", encoding="utf-8") as f:
        f.write("product_id,name,category_1\n10,Argola,Brincos\n10,Outra,Brincos\n")
    totals = run_csv_etl(spark, sales, catalog, os.path.join(scratch, "out")).first()
    assert (totals.orders, totals.lines, totals.products, totals.orphan_ids) == (4, 2, 1, 1)
    clean = read_clean_tables(spark, os.path.join(scratch, "out"))
    orders = {r.order_id: r for r in clean.orders.collect()}
    want = dict(frame(spark, rows).select("id", pseudonym(F.col("customer_name"))).collect())
    assert {k: r.customer_id for k, r in orders.items()} == want
    assert [orders[k].shipping for k in (1, 2, 3, 4)] == [Decimal("7.00"), Decimal("8.00"), Decimal("9.00"), Decimal("0.00")]
    product = clean.products.first()
    assert (product.product_name, product.stock, product.active) == ("Argola", 0, 1)
    items = clean.items.collect()
    assert {r.order_id for r in items} == {1, 2} and len({r.item_id for r in items}) == 2


def test_csv_export_without_a_required_column_is_refused(spark, scratch):
    write_export_csv(frame(spark, FIXTURE_SALES), scratch, "comma", without=("total",))
    with pytest.raises(ValueError, match="total"):
        run_csv_etl(spark, scratch, scratch, scratch)


def test_text_stays_intact_and_absent_columns_get_defaults(spark, scratch):
    # Made-up catalog texts: a line break, quotes and padding, an empty category.
    catalog = [(2, 10, 'Argola\n"Prata"; 925 ', "", None, None, None, None, None), (3, 12, "Anel", " Anéis", None, None, None, 1, 1)]
    folder = write_tables(spark, os.path.join(scratch, "in"), catalog=catalog)
    assert run_etl(spark, folder, os.path.join(scratch, "out")).first().products == 2
    products = {r.product_id: r for r in read_clean_tables(spark, os.path.join(scratch, "out")).products.collect()}
    assert (products[10].product_name, products[10].category, products[10].stock) == ('Argola\n"Prata"; 925 ', "", None)
    assert products[12].category == " Anéis"


def test_missing_required_column_is_named(spark, scratch):
    from vitrine.sources.exports import read_catalog_export, read_sales_export
    frame(spark, FIXTURE_SALES).drop("total").write.parquet(os.path.join(scratch, "sales_export.parquet"))
    with pytest.raises(ValueError, match="total"):
        read_sales_export(spark, scratch)
    spark.createDataFrame([(2, 10, "Anel")], "line_no long, product_id long, name string").write.parquet(
        os.path.join(scratch, "catalog_export.parquet"))
    row = read_catalog_export(spark, scratch).first()
    assert (row.stock, row.active, row.brand) == (0, 1, None)


def test_wanted_columns_of_unlike_files(spark, scratch):
    from vitrine.sources.csv_exports import WANTED_HEADERS, load_wanted_columns
    write_export_csv(frame(spark, FIXTURE_SALES), os.path.join(scratch, "in"), "comma", without=("shipping_price",))
    os.makedirs(os.path.join(scratch, "in", "batch_id=2"))
    with open(os.path.join(scratch, "in", "batch_id=2", "turned.csv"), "w", encoding="utf-8") as file:
        file.write("coupon;total;id\nx;10.5;7\n;  ;8\n")  # made up for the test
    found = {(r.batch_id, r.header): (r.state, r.filled) for r in load_wanted_columns(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).collect()}
    assert found[1, "Order Shippings__price"] == ("missing", 0) and found[1, "id"] == ("kept", len(FIXTURE_SALES))
    assert found[2, "coupon"] == ("ignored", 1) and found[2, "total"] == ("kept", 2) and found[2, "created_at"] == ("missing", 0)
    table = spark.read.parquet(os.path.join(scratch, "out"))
    assert table.columns == ["batch_id", *WANTED_HEADERS]
    assert sorted(map(tuple, table.where("batch_id = 2").select("id", "total", "created_at").collect())) == [("7", "10.5", None), ("8", "  ", None)]
