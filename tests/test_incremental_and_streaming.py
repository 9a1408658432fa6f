"""Incremental and streaming loads: replays, restarts, late files and the
grouping of files into loads must not change any result."""

import datetime
import decimal
import hashlib
import os
import time

import pytest

from tests.compare import rows_of, same_multiset
from tests.shop_rows import frame, sale
from vitrine.operators import cleaning
from vitrine.streaming import daily, ingest, order_versions, refresh


def at(day, hour=3):
    return datetime.datetime(2025, 3, day, hour, 15)


# Three export files. Order 10 is re-exported with a new total; order 11's
# first header has no total, so it never becomes a clean order but is
# merged from its valid later file; order 12 arrives late and makes buyer
# "Caio" a customer two days earlier than his first file said; one line of
# file 2 is a copy.
FILES = {
    201: [sale(201, 2, 10, "2025-03-01 09:00:00", "100.00", "0", "Ana", 1, 1, "100.00", exported_at=at(2)),
          sale(201, 3, 11, "2025-03-01 10:00:00", "N/A", "5", "Bia", 2, 1, "30.00", exported_at=at(2)),
          sale(201, 4, 11, "2025-03-01 10:00:00", "N/A", "5", "Bia", 3, 2, "10.00", exported_at=at(2))],
    202: [sale(202, 2, 10, "2025-03-01 09:00:00", "90.00", "0", "Ana", 1, 1, "90.00", exported_at=at(3)),
          sale(202, 3, 13, "2025-03-02 11:00:00", "40.00", "", "Caio", 4, 1, "40.00", exported_at=at(3)),
          sale(202, 3, 13, "2025-03-02 11:00:00", "40.00", "", "Caio", 4, 1, "40.00", exported_at=at(3))],
    203: [sale(203, 2, 11, "2025-03-01 10:00:00", "40.00", "5", "Bia", 2, 1, "30.00", exported_at=at(5)),
          sale(203, 3, 12, "2025-02-28 20:00:00", "55.50", "7.5", "Caio", 4, 1, "55.50", exported_at=at(5)),
          sale(203, 4, 14, "bad time", "12.00", "0", " ", 5, 1, "12.00", exported_at=at(5))],
}


def all_rows(spark):
    return frame(spark, [r for rows in FILES.values() for r in rows])


def land(spark, landing, batch, name=None, rows=None, age_days=0):
    """Write an export file, or some rows of it, as it would land; its time may lie behind."""
    path = os.path.join(landing, f"file={name or batch}")
    frame(spark, FILES[batch] if rows is None else rows).coalesce(1).write.parquet(path)
    for file in os.listdir(path):
        then = time.time() - age_days * 86_400
        os.utime(os.path.join(path, file), (then, then))


def expected_orders(spark):
    def order(order_id, ordered_at, name, total, shipping, batch_id):
        return (order_id, datetime.datetime.fromisoformat(ordered_at), hashlib.sha256(name.encode()).hexdigest()[:12],
                decimal.Decimal(total), shipping and decimal.Decimal(shipping), batch_id, 1)

    return rows_of([order(10, "2025-03-01 09:00:00", "Ana", "90.00", "0.00", 202),
                    order(11, "2025-03-01 10:00:00", "Bia", "40.00", "5.00", 203),
                    order(12, "2025-02-28 20:00:00", "Caio", "55.50", "7.50", 203),
                    order(13, "2025-03-02 11:00:00", "Caio", "40.00", None, 202)])


def orders_of(spark, store):
    return rows_of(order_versions.current_orders(spark, store).collect())


def test_load_order_and_replays_do_not_matter(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    for step in ([(202, None)], [(203, None), (201, None)], [(201, "201-again")]):
        for batch, name in step:
            land(spark, landing, batch, name)
        ingest.stream_exports(spark, landing, store, files_per_batch=1, recursive=True)
    assert same_multiset(orders_of(spark, store), expected_orders(spark))
    written = order_versions.write_merged_tables(spark, store, os.path.join(scratch, "merged"))
    assert same_multiset(rows_of(written["orders"].collect()), expected_orders(spark))
    lines = {(r.order_id, r.batch_id, r.line_no, r.unit_price) for r in written["items"].collect()}
    assert lines == {(10, 202, 2, 90), (11, 203, 2, 30), (12, 203, 3, decimal.Decimal("55.50")), (13, 202, 3, 40)}
    assert written["items"].count() == 4
    assert sorted(r.order_id for r in written["rejects"].collect()) == [11, 14]


@pytest.mark.parametrize("age_days", [0, 1, 40])
def test_late_files_correct_earlier_days_whatever_the_clock_says(spark, scratch, age_days):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    assert daily.streamed_daily_revenue(spark, store).count() == 0
    land(spark, landing, 202)
    ingest.stream_exports(spark, landing, store, recursive=True)
    assert dict(daily.streamed_new_customers(spark, store).collect()) == {datetime.date(2025, 3, 1): 1, datetime.date(2025, 3, 2): 1}
    land(spark, landing, 201, age_days=age_days)  # as if the clock had been set back
    land(spark, landing, 203, age_days=age_days)
    ingest.stream_exports(spark, landing, store, recursive=True)
    orders = cleaning.clean_orders(all_rows(spark))
    got = daily.streamed_daily_revenue(spark, store).collect()
    assert same_multiset(rows_of(got), rows_of(daily.daily_revenue(orders).collect()))
    assert {r.order_date: r.revenue for r in got}[datetime.date(2025, 3, 1)] == 100
    assert dict(daily.streamed_new_customers(spark, store).collect()) == {datetime.date(2025, 3, 1): 1, datetime.date(2025, 2, 28): 1}


def test_a_file_in_two_parts_is_whole(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    land(spark, landing, 201, "one", [FILES[201][2], FILES[202][0]])
    ingest.stream_exports(spark, landing, store, recursive=True)
    land(spark, landing, 201, "two", FILES[201][:2] + FILES[202][1:] + FILES[203])
    ingest.stream_exports(spark, landing, store, recursive=True)
    assert same_multiset(orders_of(spark, store), expected_orders(spark))
    corrected = {r.order_id: (r.files, r.total_change) for r in order_versions.corrected_orders(spark, store).collect()}
    assert corrected == {10: (2, -10), 11: (2, None)}


def test_output_of_a_stopped_batch_does_not_count(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    land(spark, landing, 202)
    ingest.stream_exports(spark, landing, store, recursive=True)
    before = orders_of(spark, store)
    left = ingest.parsed_rows(all_rows(spark))  # files that the stream's log does not name
    left.write.mode("append").parquet(os.path.join(store, "rows"))
    assert orders_of(spark, store) == before


def test_nights_renew_only_changed_months(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    removals = lambda *ids: spark.createDataFrame([(x,) for x in ids], "order_id long")

    def night(*removed):
        months = {r.year_month: (r.orders, r.revenue, r.lines) for r in refresh.refresh_warehouse(spark, landing, removals(*removed), store, recursive=True).collect()}
        return months, {x: sorted(os.listdir(f"{store}/orders/{x}")) for x in os.listdir(f"{store}/orders") if x.startswith("year_month=")}

    land(spark, landing, 202)
    land(spark, landing, 203)
    months, _ = night()
    assert months == {"2025-02": (1, decimal.Decimal("55.50"), 1), "2025-03": (3, 170, 3)}
    months, files = night(13, 999, None)
    assert months["2025-03"] == (2, 130, 2)
    assert night() == (months, files)  # nothing new: removed orders stay away and no file is written
    land(spark, landing, 202, "202-again")
    land(spark, landing, 201)
    assert night(12)[0] == {"2025-03": (2, 130, 2)}
    assert night(12)[1]["year_month=2025-03"] == files["year_month=2025-03"]
    lines = spark.read.parquet(f"{store}/lines").where("year_month = '2025-03'").collect()
    assert {(r.order_id, r.line_no) for r in lines} == {(10, 2), (11, 2)}


@pytest.mark.parametrize("table_set", ["sf0.001"])
def test_incremental_matches_sql(spark, data_root, table_set):
    from tests.compare import duck
    from vitrine import jobs
    from vitrine.plans import duckdb_sql
    folder = os.path.join(data_root, table_set)
    got = rows_of(jobs.incremental_sales_load(spark, folder).collect())
    want = rows_of(duck(folder).sql(duckdb_sql.INCREMENTAL_SALES_LOAD).fetchall())
    assert same_multiset(got, want)


def test_reports_of_first_orders_and_corrections_shuffle_stored_rows_by_order(spark):
    from vitrine.streaming.ingest import parsed_rows
    from vitrine.streaming.order_versions import earliest_orders, file_headers
    # Made-up rows: two lines of an order, and the order again in a later file.
    rows = parsed_rows(frame(spark, [sale(b, line, 7, "2025-01-01 10:00:00", total, "0", "Ana", 1, 1, "3")
                                     for b, line, total in ((1, 2, "10"), (1, 3, "99"), (2, 2, "11"))]))
    first, headers = earliest_orders(rows), file_headers(rows)
    assert [(r.order_id, int(r.order_total)) for r in first.collect()] == [(7, 10)]
    assert sorted((r.batch_id, int(r.total)) for r in headers.collect()) == [(1, 10), (2, 11)]
    for report in (first, headers):
        assert report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("hashpartitioning") == 1
