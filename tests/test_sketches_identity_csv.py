"""Approximate reports against exact brute force, identity resolution against
a plain union-find, and the CSV dialect reader on awkward text."""

import os

import pytest
from pyspark.sql import functions as F

from tests.shop_rows import frame, sale
from vitrine import jobs
from vitrine.operators import cleaning, identity
from vitrine.plans import sketches


def test_approx_monthly_customers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    orders = jobs.clean_orders(spark, folder)
    exact = dict(orders.where(F.col("customer_id") != "nao_informado").groupBy("year_month")
                 .agg(F.countDistinct("customer_id")).collect())
    approx = dict(sketches.approx_monthly_customers(orders).collect())
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_ticket_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    orders = jobs.clean_orders(spark, folder)
    totals = {}
    for r in orders.select("year_month", "order_total").collect():
        totals.setdefault(r.year_month, []).append(r.order_total)
    for r in sketches.approx_ticket_quantiles(orders).collect():
        values = totals[r.year_month]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_frequent_products_are_exactly_the_heavy_ones(spark, data_root):
    tables = jobs._tables(spark, os.path.join(data_root, "sf0.01"))
    items = tables.items
    per_product = dict(items.groupBy("product_id").agg(F.sum("quantity")).collect())
    total = sum(per_product.values())
    got = dict(sketches.frequent_products(items, tables.products).collect())
    assert set(got) == {p for p, u in per_product.items() if u >= 0.01 * total}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_identity_resolution_matches_union_find(spark):
    # Made-up contacts: a chain linked through e-mail, then tax number, then
    # phone; a marker-only buyer; and a contact shared by an unknown buyer.
    rows = [
        sale(1, 2, 1, "2025-01-01 10:00:00", "1", "0", "Ana", 1, 1, "1", email="a@x.test"),
        sale(1, 3, 2, "2025-01-01 10:00:00", "1", "0", "Ana Souza", 1, 1, "1", email="a@x.test", cgc="111"),
        sale(1, 4, 3, "2025-01-01 10:00:00", "1", "0", "ANA", 1, 1, "1", cgc="111", phone="9"),
        sale(1, 5, 4, "2025-01-01 10:00:00", "1", "0", "Ana S.", 1, 1, "1", phone="9"),
        sale(1, 6, 5, "2025-01-01 10:00:00", "1", "0", "Bia", 1, 1, "1", email="b@x.test"),
        sale(1, 7, 6, "2025-01-01 10:00:00", "1", "0", None, 1, 1, "1", email="b@x.test"),
        sale(1, 8, 7, "2025-01-01 10:00:00", "1", "0", "Caio", 1, 1, "1", email="N/A"),
        sale(1, 9, 8, "2025-01-01 10:00:00", "1", "0", "Duda", 1, 1, "1", email="N/A"),
    ]
    pseudo = cleaning.pseudonymize(frame(spark, rows))
    got = {r.customer_id: (r.person_id, r.person_size) for r in identity.connected_customers(pseudo).collect()}
    hashed = pseudo.collect()
    edges = []
    for r in hashed:
        if r.customer_id == "nao_informado":
            continue
        edges.append((r.customer_id, r.customer_id))
        for kind, value in (("e", r.email_hash), ("c", r.cgc_hash), ("p", r.phone_hash)):
            if value != "nao_informado":
                edges.append((r.customer_id, f"~{kind}{value}"))
    roots = union_find(edges)
    members = {}
    for node, root in roots.items():
        if not node.startswith("~"):
            members.setdefault(root, []).append(node)
    want = {}
    for group in members.values():
        for node in group:
            want[node] = (min(group), len(group))
    assert got == want
    assert sorted(size for _, size in got.values()) == [1, 1, 1, 4, 4, 4, 4]


def test_csv_dialects_round_trip(spark, scratch):
    from vitrine.sources.csv_exports import read_export_csv, write_export_csv
    # Made-up text with separators, quotes, a line break, padding and accents.
    odd = ['Rua "Nova"; 12', "Av. das Flores, 7", "linha 1\nlinha 2", "  espaço  ", "Conceição", ""]
    rows = [sale(b, 2 + i, 100 + i, "2025-01-01 10:00:00", "10.5", "0", text, 1, 1, "3")
            for b in (2, 3) for i, text in enumerate(odd)]
    df = frame(spark, rows)
    write_export_csv(df.where("batch_id = 2"), scratch, "comma")
    write_export_csv(df.where("batch_id = 3"), scratch, "semicolon")
    back = {(r.batch_id, r.line_no): r for r in read_export_csv(spark, scratch).collect()}
    assert len(back) == 12
    for b in (2, 3):
        for i, text in enumerate(odd):
            r = back[(b, 2 + i)]
            assert r.customer_name == (text or None)
            assert (r.id, r.total, r.quantity, r.street) == (str(100 + i), "10.5", "1", None)


def test_a_large_csv_export_is_read_in_blocks(spark, scratch):
    from vitrine.sources.csv_exports import read_export_csv, write_export_csv
    rows = [sale(b, 2 + i, i, "2025-01-01 10:00:00", "10.5", "0", 'Rua "Nova"; 12, fim', 1, 1, "3") for b in (2, 3) for i in range(3000)]
    write_export_csv(frame(spark, rows).where("batch_id = 2"), scratch, "comma")
    write_export_csv(frame(spark, rows).where("batch_id = 3"), scratch, "semicolon")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = read_export_csv(spark, scratch)
        assert back.count() == 6000 and back.where("line_no = int(id) + 2").count() == 6000
        assert back.select("customer_name").distinct().collect() == [('Rua "Nova"; 12, fim',)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_a_large_catalog_is_read_in_blocks(spark, scratch):
    from vitrine.sources.csv_exports import read_catalog_csv
    path, limit = os.path.join(scratch, "catalog.csv"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    with open(path, "w", encoding="utf-8") as file:
        file.write("product_id,name\n" + "".join(f"{k},Anel {k}\n" for k in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_catalog_csv(spark, path)
        assert rows.select(F.col("line_no") - F.col("product_id")).distinct().collect() == [(2,)] and rows.count() == 5000
        assert spark.read.csv(path).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_catalog_csv_and_column_helpers(spark, scratch):
    from vitrine.operators.cleaning import CATALOG_RENAMES, SALES_RENAMES, rename_columns, select_present
    from vitrine.sources.csv_exports import read_catalog_csv
    path = os.path.join(scratch, "catalog.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("product_id,name,category_1,stock\n10,Argola Prata 925,Brincos,4\n"
                '11,"Gota, Banhado a Ouro",Brincos,\n,Sem Id,Brincos,1\n')
    rows = read_catalog_csv(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, r.product_id, r.name, r.stock, r.brand) for r in rows] == [
        (2, 10, "Argola Prata 925", 4, None), (3, 11, "Gota, Banhado a Ouro", None, None), (4, None, "Sem Id", 1, None)]
    df = spark.createDataFrame([(1, "x", "y")], "product_id long, name string, extra string")
    renamed = select_present(rename_columns(df, CATALOG_RENAMES), ["product_id", "product_name", "brand"])
    assert renamed.columns == ["product_id", "product_name"]
    raw = spark.createDataFrame([(1, "2025-01-01 10:00:00", "Ana")],
                                "id long, created_at string, `customers__via__customer_id__name` string")
    assert rename_columns(raw, SALES_RENAMES).columns == ["order_id", "ordered_at", "customer_id"]


def test_identity_resolution_on_a_long_chain(spark):
    # Made-up buyers: each shares one e-mail with the next, a chain of 40.
    rows = [sale(1, 2 + 2 * i + k, i, "2025-01-01 10:00:00", "1", "0", f"Cliente {i:03d}", 1, 1, "1",
                 email=f"c{i + k}@x.test") for i in range(40) for k in (0, 1)]
    pseudo = cleaning.pseudonymize(frame(spark, rows))
    persons = identity.connected_customers(pseudo).collect()
    assert len(persons) == 40
    assert {r.person_size for r in persons} == {40}
    assert len({r.person_id for r in persons}) == 1
    assert persons[0].person_id == min(r.customer_id for r in persons)


def test_only_shared_contacts_link_customers(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x"), ("a", "y"), ("d", "z")], "customer_id string, contact string")
    assert sorted(identity.customer_links(edges).collect()) == [("b", "a"), ("c", "a")]


def test_resolved_retention_moves_one_row_a_customer(spark):
    orders = spark.createDataFrame([(k, "ab"[k % 2]) for k in range(3)], "order_id long, customer_id string")
    persons = spark.createDataFrame([("a", "a"), ("b", "a")], "customer_id string, person_id string")
    report = identity.resolved_retention(orders, persons)
    assert report.select("persons", "repeat_persons").collect() == [(1, 1)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [customer_id" in plan[plan.index("Join"):]


def test_csv_exports_hold_copies_of_a_row_once(spark, scratch):
    from vitrine.sources.csv_exports import read_export_csv, write_export_csv
    rows = [sale(1, 2 + i, 7 + i, "2025-01-01 10:00:00", "10.5", "0", "Ana", 1, 1, "3") for i in (0, 0, 1)]  # the first was loaded twice
    write_export_csv(frame(spark, rows), scratch, "comma")
    assert sorted(read_export_csv(spark, scratch).select("line_no", "id").collect()) == [(2, "7"), (3, "8")]


def test_files_are_detected_without_sorting_their_lines(spark, scratch):
    from vitrine.sources.csv_exports import detect_dialects, write_export_csv
    write_export_csv(frame(spark, [sale(1, 2, 7, "2025-01-01 10:00:00", "10.5", "0", "Ana", 1, 1, "3")]), scratch, "semicolon")
    files = detect_dialects(spark, scratch)
    assert [(f.sep, f.encoding, f.breaks, f.header[:3]) for f in files.collect()] == [(";", "ISO-8859-1", False, "id;")]
    assert "Sort" not in files._jdf.queryExecution().sparkPlan().toString()


def test_compressed_exports_are_read_for_the_wanted_columns(spark, scratch):
    from vitrine.sources.csv_exports import read_sales_csv, write_export_csv
    rows = [sale(b, 2 + i, 7 + i, "2025-01-01 10:00:00", "10.5", "0", "João; Ana", 1, 1, "3") for b in (1, 2) for i in range(3)]  # made up
    write_export_csv(frame(spark, rows), scratch, "semicolon", compression="gzip")
    back = read_sales_csv(spark, scratch, ("id", "batch_id", "line_no", "customer_name"))
    assert back.columns == ["batch_id", "line_no", "exported_at", "id", "customer_name"]
    assert sorted(back.drop("exported_at").collect()) == [(b, 2 + i, 7 + i, "João; Ana") for b in (1, 2) for i in range(3)]
    assert {name.rsplit(".", 1)[-1] for _, _, names in os.walk(scratch) for name in names if name.startswith("part-")} == {"gz"}


def test_a_short_line_fails_whichever_columns_are_wanted(spark, scratch):
    from vitrine.sources.csv_exports import EXPORT_HEADERS, read_export_csv
    with open(os.path.join(scratch, "batch_id=1.csv"), "w", encoding="utf-8") as file:
        file.write(",".join(h for h, _ in EXPORT_HEADERS) + "\n7,2025-01-01\n")  # made up: a line cut short
    with pytest.raises(Exception, match="MALFORMED"):
        read_export_csv(spark, scratch, ("id",)).collect()


def test_large_exports_are_sorted_by_more_tasks(spark, monkeypatch):
    from vitrine import session
    monkeypatch.setattr(session, "SORTED_ROWS", 10)
    rows = spark.range(10_000).selectExpr("id % 500 as batch_id")
    assert session.dealt_by(rows, "batch_id").rdd.getNumPartitions() == 1000
