"""Forecasts on series with a known answer, and the repeat-purchase model's
held-out accuracy on made-up customers whose behaviour depends on the data."""

import datetime
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import forecasts


def orders_frame(spark, rows):
    return spark.createDataFrame(rows, "order_id long, ordered_at timestamp_ntz, customer_id string, "
                                       "order_total decimal(10,2), shipping decimal(10,2)")


def test_linear_revenue_is_extended_exactly(spark):
    rows = [(m, datetime.datetime(2024, m, 10), "c", Decimal(1000 + 100 * m), Decimal(0)) for m in range(1, 13)]
    out = forecasts.revenue_forecast(orders_frame(spark, rows)).collect()
    assert [r.year_month for r in out] == ["2025-01", "2025-02", "2025-03"]
    assert [r.revenue_forecast for r in out] == [Decimal("2300.00"), Decimal("2400.00"), Decimal("2500.00")]
    assert all(r.lower == r.revenue_forecast == r.upper for r in out)


def test_revenue_forecast_beats_last_years_months_on_held_out_ones(spark, data_root):
    orders = jobs.clean_orders(spark, os.path.join(data_root, "sf0.01")).select("ordered_at", "year_month", "order_total").cache()
    revenue = dict(orders.groupBy("year_month").agg(F.sum("order_total")).collect())
    forecast = forecasts.revenue_forecast(orders.where("year_month < '2025-10'")).collect()
    assert [r.year_month for r in forecast] == ["2025-10", "2025-11", "2025-12"]
    off = sum(abs(r.revenue_forecast - revenue[r.year_month]) for r in forecast)
    assert off < sum(abs(revenue[m.replace("2025", "2024")] - revenue[m]) for m in ("2025-10", "2025-11", "2025-12"))


def test_demand_forecast_counts_empty_months_as_zero(spark):
    orders = orders_frame(spark, [(1, datetime.datetime(2025, 1, 5), "c", Decimal(1), Decimal(0)),
                                  (2, datetime.datetime(2025, 3, 5), "c", Decimal(1), Decimal(0))])
    items = spark.createDataFrame([(1, 7, 6), (2, 7, 3)], "order_id long, product_id long, quantity int")
    products = spark.createDataFrame([(7, "Anel", 1, 1)], "product_id long, product_name string, stock int, active int")
    r = forecasts.product_demand_forecast(orders, items, products).first()
    assert (r.units_last_months, r.forecast_units, r.reorder_units, r.forecast_month) == (9, Decimal("3.00"), 2, "2025-04")


def test_repeat_model_beats_chance_on_held_out_customers(spark):
    # Made-up customers: those whose first order had free shipping come back
    # within 90 days four times out of five, the others one time in five.
    rng = random.Random(7)
    rows, oid = [], 0
    start = datetime.datetime(2024, 1, 1)
    for c in range(600):
        free = c % 2 == 0
        first = start + datetime.timedelta(days=rng.randrange(200))
        oid += 1
        rows.append((oid, first, f"c{c:04d}", Decimal(rng.randrange(30, 300)), Decimal(0 if free else 15)))
        if rng.random() < (0.8 if free else 0.2):
            oid += 1
            rows.append((oid, first + datetime.timedelta(days=rng.randrange(5, 80)), f"c{c:04d}",
                         Decimal(50), Decimal(0)))
    rows.append((oid + 1, datetime.datetime(2025, 6, 30), "last", Decimal(10), Decimal(0)))
    orders = orders_frame(spark, rows)
    items = spark.createDataFrame([(r[0], 1, 1) for r in rows], "order_id long, product_id long, quantity int")
    features = forecasts.first_order_features(orders, items).where(F.col("label").isNotNull())
    train = features.where(F.col("customer_id") < "c0400")
    test = features.where(F.col("customer_id") >= "c0400")
    model = forecasts.fit_repeat_model(train)
    scored = model.transform(test.withColumn("weight", F.lit(1.0))).select("label", "prediction").collect()
    accuracy = sum(r.label == r.prediction for r in scored) / len(scored)
    assert accuracy >= 0.7
