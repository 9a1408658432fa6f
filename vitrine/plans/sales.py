"""Order-level sales reports: KPIs, calendar trends and weekday profiles.

All of them read only the orders table. Grouped reports aggregate with
map-side partial aggregation; windows (growth, moving average) run over
the small per-month result, never over the orders themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import WEEKDAY_LABELS, day_span, weekday_order
from vitrine.functions.money import div_round, exact_mean, money_sum, percent
from vitrine.functions.text import WHITESPACE_CLASS

DEFAULT_LIFT_DAYS = ("Quinta-feira", "Sexta-feira")


def kpi_overview(orders: DataFrame) -> DataFrame:
    """Headline figures; the missing-customer marker counts as one customer."""
    return orders.agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        money_sum(F.col("order_total")).alias("revenue"),
        exact_mean(F.col("order_total")).alias("average_ticket"),
        money_sum(F.col("shipping")).alias("shipping"),
        F.min("ordered_at").alias("first_sale"),
        F.max("ordered_at").alias("last_sale"),
    )


def executive_summary(orders: DataFrame) -> DataFrame:
    """KPIs plus revenue with shipping, average shipping and days of operation."""
    totals = orders.agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("order_total").alias("_revenue"),
        F.sum("shipping").alias("_shipping"),
        exact_mean(F.col("order_total")).alias("average_ticket"),
        exact_mean(F.col("shipping")).alias("average_shipping"),
        F.min("ordered_at").alias("first_sale"),
        F.max("ordered_at").alias("last_sale"),
    )
    return totals.select(
        "orders", "customers",
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("_shipping").cast("decimal(38,2)").alias("shipping"),
        (F.col("_revenue") + F.coalesce(F.col("_shipping"), F.lit(0))).cast("decimal(38,2)")
        .alias("revenue_with_shipping"),
        "average_ticket", "average_shipping", "first_sale", "last_sale",
        day_span(F.col("first_sale"), F.col("last_sale")).alias("days"),
    )


def revenue_reconciliation(orders: DataFrame) -> DataFrame:
    """One row to reconcile the load with the books."""
    totals = orders.agg(
        F.sum("order_total").alias("_revenue"),
        F.sum("shipping").alias("_shipping"),
        F.count("*").alias("orders"),
        F.min("ordered_at").alias("first_sale"),
        F.max("ordered_at").alias("last_sale"),
    )
    return totals.select(
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("_shipping").cast("decimal(38,2)").alias("shipping"),
        (F.col("_revenue") + F.coalesce(F.col("_shipping"), F.lit(0))).cast("decimal(38,2)")
        .alias("revenue_with_shipping"),
        div_round(F.col("_revenue"), F.col("orders")).alias("average_ticket"),
        "orders", "first_sale", "last_sale",
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Per calendar month with its year and month number, sorted."""
    return (
        orders.groupBy("year_month", "year", "month")
        .agg(
            F.count("*").alias("orders"),
            money_sum(F.col("order_total")).alias("revenue"),
            exact_mean(F.col("order_total")).alias("average_ticket"),
        )
        .orderBy("year_month")
    )


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Orders, revenue, average ticket and shipping per month, sorted."""
    return (
        orders.groupBy("year_month")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            money_sum(F.col("order_total")).alias("revenue"),
            exact_mean(F.col("order_total")).alias("average_ticket"),
            money_sum(F.col("shipping")).alias("shipping"),
        )
        .orderBy("year_month")
    )


def quarterly_sales(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("year", "quarter")
        .agg(
            F.count("*").alias("orders"),
            money_sum(F.col("order_total")).alias("revenue"),
            exact_mean(F.col("order_total")).alias("average_ticket"),
        )
        .orderBy("year", "quarter")
    )


def weekday_performance(orders: DataFrame) -> DataFrame:
    """Per weekday label: orders, revenue, average ticket and share of orders."""
    per_day = orders.groupBy("weekday").agg(
        F.count("*").alias("orders"),
        money_sum(F.col("order_total")).alias("revenue"),
        exact_mean(F.col("order_total")).alias("average_ticket"),
    )
    everything = Window.partitionBy()
    return per_day.select(
        "weekday", "orders", "revenue", "average_ticket",
        percent(F.col("orders"), F.sum("orders").over(everything)).alias("orders_percent"),
    )


def weekday_profile(orders: DataFrame) -> DataFrame:
    """weekday_performance listed Sunday to Saturday."""
    return weekday_performance(orders).orderBy(weekday_order(F.col("weekday"), WEEKDAY_LABELS))


def _monthly_revenue(orders: DataFrame) -> DataFrame:
    return orders.groupBy("year_month").agg(
        F.count("*").alias("orders"), F.sum("order_total").alias("revenue"),
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Revenue growth against the previous month that had orders."""
    by_month = Window.orderBy("year_month")
    monthly = _monthly_revenue(orders).withColumn("_prev", F.lag("revenue").over(by_month))
    return monthly.select(
        "year_month", "orders",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("_prev").cast("decimal(38,2)").alias("previous_revenue"),
        F.when(F.col("_prev") != 0, percent(F.col("revenue") - F.col("_prev"), F.col("_prev")))
        .alias("growth_percent"),
    ).orderBy("year_month")


def revenue_moving_average(orders: DataFrame, rows: int = 3) -> DataFrame:
    """Monthly revenue and its mean over this and up to `rows - 1` earlier months."""
    frame = Window.orderBy("year_month").rowsBetween(-(rows - 1), 0)
    monthly = _monthly_revenue(orders)
    return monthly.select(
        "year_month",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        div_round(F.sum("revenue").over(frame), F.count("revenue").over(frame)).alias("moving_average"),
    ).orderBy("year_month")


def weekday_lift(orders: DataFrame, days: tuple[str, ...] = DEFAULT_LIFT_DAYS) -> DataFrame:
    """Average ticket of the chosen weekdays against the other days.

    The lift is computed from the unrounded means:
    100 * (chosen_sum * other_n - other_sum * chosen_n) / (other_sum * chosen_n).
    """
    chosen = F.col("weekday").isin(*days)
    sums = orders.agg(
        F.count_if(chosen).alias("chosen_orders"),
        F.sum(F.when(chosen, F.col("order_total"))).alias("_cs"),
        F.count_if(~chosen | F.col("weekday").isNull()).alias("other_orders"),
        F.sum(F.when(~chosen | F.col("weekday").isNull(), F.col("order_total"))).alias("_os"),
    )
    cs, os_, cn, on = F.col("_cs"), F.col("_os"), F.col("chosen_orders"), F.col("other_orders")
    lift = F.when((cn > 0) & (on > 0) & (os_ != 0),
                  percent(cs * on - os_ * cn, os_ * cn))
    return sums.select(
        "chosen_orders", div_round(cs, cn).alias("chosen_average_ticket"),
        "other_orders", div_round(os_, on).alias("other_average_ticket"),
        lift.alias("lift_percent"),
    )


def calendar_completeness(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count("*").alias("total_rows"),
        F.count("year_month").alias("year_month_filled"),
        F.count("weekday").alias("weekday_filled"),
        F.count("month").alias("month_filled"),
        F.count("year").alias("year_filled"),
        F.count("quarter").alias("quarter_filled"),
    )


def preview_rows(orders: DataFrame, n: int = 5) -> DataFrame:
    """The n orders with the smallest order id, sorted."""
    return orders.orderBy("order_id").limit(n)


def undone_orders(statuses: DataFrame) -> DataFrame:
    """order_id and status of the orders whose latest status is cancelled or
    returned."""
    padding = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    latest = statuses.where(F.col("status").isNotNull()).groupBy("order_id").agg(
        F.max_by("status", "changed_at").alias("status"))
    return latest.select("order_id", F.lower(F.regexp_replace("status", padding, "")).alias("status")).where(
        F.col("status").isin("cancelado", "devolvido"))


def net_monthly_revenue(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Revenue per month of the order, less orders whose latest status is
    cancelled or returned."""
    undone = undone_orders(statuses)
    total = F.col("order_total")

    def revenue(rows: Column) -> Column:
        return F.coalesce(money_sum(F.when(rows, total)), F.lit(0)).cast("decimal(38,2)")

    cancelled, returned = F.col("status") == "cancelado", F.col("status") == "devolvido"
    monthly = orders.join(undone, "order_id", "left").groupBy("year_month").agg(
        F.count("*").alias("orders"), money_sum(total).alias("revenue"),
        F.count_if(cancelled).alias("cancelled_orders"), revenue(cancelled).alias("cancelled_revenue"),
        F.count_if(returned).alias("returned_orders"), revenue(returned).alias("returned_revenue"))
    net = F.col("revenue") - F.col("cancelled_revenue") - F.col("returned_revenue")
    return monthly.withColumn("net_revenue", net.cast("decimal(38,2)")).orderBy("year_month")
