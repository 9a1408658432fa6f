"""Customer reports: segments, frequency, top customers, cohorts and churn.

Only known customers count: the missing-customer marker is removed before
any grouping or window over customers, so it never becomes a hot key.
Per-customer work is one aggregation by customer id; cohort reports reduce
orders to distinct customer-months before counting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.bands import loyalty_segment
from vitrine.functions.calendar import day_span
from vitrine.functions.money import div_round, exact_mean, percent
from vitrine.functions.text import is_known_customer
from vitrine.operators.ranking import ranked_with_sum_ahead
from vitrine.session import checkpointed


def known_orders(orders: DataFrame) -> DataFrame:
    return orders.where(is_known_customer(F.col("customer_id")))


def customer_totals(orders: DataFrame) -> DataFrame:
    """Per known customer: orders, lifetime value, first and last purchase."""
    return known_orders(orders).groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("order_total").alias("lifetime_value"),
        F.min("ordered_at").alias("first_purchase"),
        F.max("ordered_at").alias("last_purchase"),
    )


def customer_segments(orders: DataFrame) -> DataFrame:
    per_segment = customer_totals(orders).groupBy(loyalty_segment(F.col("orders")).alias("segment")).agg(
        F.count("*").alias("customers"),
        exact_mean(F.col("lifetime_value")).alias("average_value"),
    )
    everything = Window.partitionBy()
    return per_segment.select(
        "segment", "customers", "average_value",
        percent(F.col("customers"), F.sum("customers").over(everything)).alias("percent"),
    ).orderBy(F.col("customers").desc(), "segment")


def purchase_frequency(orders: DataFrame) -> DataFrame:
    per_count = customer_totals(orders).groupBy(F.col("orders").alias("order_count")).agg(
        F.count("*").alias("customers"),
        exact_mean(F.col("lifetime_value")).alias("average_spend"),
    )
    everything = Window.partitionBy()
    return per_count.select(
        "order_count", "customers", "average_spend",
        percent(F.col("customers"), F.sum("customers").over(everything)).alias("customers_percent"),
    ).orderBy("order_count")


def _customer_columns() -> list:
    return [
        "customer_id", "orders",
        F.col("lifetime_value").cast("decimal(38,2)").alias("lifetime_value"),
        div_round(F.col("lifetime_value"), F.col("orders")).alias("average_ticket"),
        "first_purchase", "last_purchase",
        day_span(F.col("first_purchase"), F.col("last_purchase")).alias("days"),
    ]


def top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    top = customer_totals(orders).orderBy(F.col("lifetime_value").desc(), "customer_id").limit(n)
    return top.select(*_customer_columns()).orderBy(F.col("lifetime_value").desc(), "customer_id")


def retention_churn(orders: DataFrame) -> DataFrame:
    totals = customer_totals(orders).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    )
    retention = percent(F.col("repeat_customers"), F.col("customers"))
    return totals.select(
        "customers", "repeat_customers", retention.alias("retention_percent"),
        (F.lit(100) - retention).cast("decimal(38,2)").alias("churn_percent"),
    )


def churn_impact(orders: DataFrame, recovery_rate: Decimal | float | str = Decimal(1)) -> DataFrame:
    """Revenue forgone by one-time customers, scaled by a recovery rate in [0, 1]."""
    rate = Decimal(str(recovery_rate))
    if not Decimal(0) <= rate <= Decimal(1):
        raise ValueError("recovery_rate must lie between 0 and 1")
    one_time = customer_totals(orders).where(F.col("orders") == 1)
    totals = one_time.agg(
        F.count("*").alias("one_time_customers"),
        F.sum("lifetime_value").alias("_sum"),
    )
    r = F.lit(rate).cast("decimal(5,4)")
    return totals.select(
        "one_time_customers",
        div_round(F.col("_sum"), F.col("one_time_customers")).alias("one_time_average_ticket"),
        r.alias("recovery_rate"),
        div_round(F.coalesce(F.col("_sum"), F.lit(0)) * r, F.lit(1)).alias("estimated_loss"),
    )


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, month) of known customers, with cohort month and offset.

    Orders are reduced to distinct customer-months first (an aggregation, so
    a customer with a huge number of orders is combined map-side), and the
    window over each customer then sees at most one row per calendar month.
    """
    month = F.trunc(F.to_date("ordered_at"), "month")
    months = known_orders(orders).select("customer_id", month.alias("_month")).distinct()
    months = months.withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id")))
    return months.withColumn(
        "_offset", F.months_between("_month", "_cohort").cast("int"))


def new_vs_returning(orders: DataFrame) -> DataFrame:
    months = customer_months(orders)
    per_month = months.groupBy(F.date_format("_month", "yyyy-MM").alias("year_month")).agg(
        F.count_if(F.col("_offset") == 0).alias("new_customers"),
        F.count_if(F.col("_offset") > 0).alias("returning_customers"),
        F.count("*").alias("total_customers"),
    )
    return per_month.orderBy("year_month")


def cohort_retention(orders: DataFrame, horizon: int = 2) -> DataFrame:
    months = customer_months(orders)
    per_cohort = months.groupBy(F.date_format("_cohort", "yyyy-MM").alias("cohort")).agg(
        *[F.count_if(F.col("_offset") == k).alias(f"month_{k}") for k in range(horizon + 1)])
    return per_cohort.withColumn(
        "retention_month_1_percent", percent(F.col("month_1"), F.col("month_0")),
    ).orderBy("cohort")


def cohort_retention_matrix(orders: DataFrame) -> DataFrame:
    """Buyers per cohort and month offset, up to the last month with any order."""
    months = customer_months(orders)
    last_month = orders.agg(F.trunc(F.to_date(F.max("ordered_at")), "month")).scalar()
    buyers = months.groupBy("_cohort", "_offset").agg(F.count("*").alias("buyers"))
    sizes = buyers.where(F.col("_offset") == 0).select("_cohort", F.col("buyers").alias("cohort_size"))
    grid = sizes.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.months_between(last_month, "_cohort").cast("int"))))
    matrix = grid.join(buyers, ["_cohort", "_offset"], "left")
    b = F.coalesce(F.col("buyers"), F.lit(0)).cast("long")
    return matrix.select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort"),
        F.col("_offset").alias("offset_months"),
        "cohort_size", b.alias("buyers"),
        percent(b, F.col("cohort_size")).alias("retention_percent"),
    ).orderBy("cohort", "offset_months")


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Days between consecutive orders of each known customer.

    Gaps depend only on order dates: n orders on one date give n - 1 pairs
    with gap 0, and each pair of consecutive distinct dates gives one pair.
    Orders are therefore reduced to (customer, date) counts by aggregation,
    and the window that finds the previous date sees one row per date a
    customer bought on, however many orders that customer has.
    """
    per_day = known_orders(orders).groupBy("customer_id", F.to_date("ordered_at").alias("_day")).agg(
        F.count("*").alias("_n"))
    same_day = per_day.where(F.col("_n") > 1).select(
        "customer_id", F.lit(0).alias("gap_days"), (F.col("_n") - 1).alias("_pairs"))
    by_customer = Window.partitionBy("customer_id").orderBy("_day")
    across_days = per_day.select(
        "customer_id", F.datediff("_day", F.lag("_day").over(by_customer)).alias("gap_days"),
        F.lit(1).cast("long").alias("_pairs"),
    ).where(F.col("gap_days").isNotNull())
    gaps = same_day.unionByName(across_days)
    return gaps.groupBy("gap_days").agg(
        F.sum("_pairs").alias("pairs"), F.countDistinct("customer_id").alias("customers"),
    ).orderBy("gap_days")


def reactivation_targets(orders: DataFrame) -> DataFrame:
    """Known customers who have stayed away longer than their usual interval.

    The interval is the mean gap between a customer's orders; customers with
    one order take the mean gap of all. Days are compared as whole numbers,
    before the interval is rounded.
    """
    totals = customer_totals(orders).withColumn("_days", day_span(F.col("first_purchase"), F.col("last_purchase")))
    everyone = totals.agg(F.sum("_days").alias("days"), F.sum(F.col("orders") - 1).alias("gaps"))
    repeats = F.col("orders") > 1
    rows = totals.withColumns({
        "days_since": day_span(F.col("last_purchase"), orders.agg(F.max("ordered_at")).scalar()),
        "_days": F.when(repeats, F.col("_days")).otherwise(everyone.select("days").scalar()),
        "_gaps": F.when(repeats, F.col("orders") - 1).otherwise(everyone.select("gaps").scalar()),
    })
    return rows.where("_gaps > 0 and days_since * _gaps > _days").select(
        "customer_id", "orders", F.to_date("last_purchase").alias("last_purchase"), "days_since",
        div_round(F.col("_days"), F.col("_gaps")).alias("usual_interval"),
        F.col("lifetime_value").cast("decimal(38,2)").alias("lifetime_value"))


def customer_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The BI customer dimension: one row per known customer."""
    if "customer_id" in items.columns:
        bought = known_orders(items).select("customer_id", "product_id")
    else:
        known = known_orders(orders).select("order_id", "customer_id")
        bought = items.select("order_id", "product_id").join(known, "order_id")
    variety = bought.groupBy("customer_id").agg(F.countDistinct("product_id").alias("distinct_products"))
    profile = customer_totals(orders).join(variety, "customer_id", "left")
    return profile.select(
        *_customer_columns(),
        loyalty_segment(F.col("orders")).alias("segment"),
        F.date_format("first_purchase", "yyyy-MM").alias("cohort"),
        F.coalesce(F.col("distinct_products"), F.lit(0)).alias("distinct_products"),
    )


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Every known customer scored from 1 to 5 on how recently, how often and for
    how much they bought, for campaigns.

    A score is 1 plus the fifths of all customers that do strictly worse, so
    equal values score equally. Customers are counted per value first, and
    values are ranked instead of customers.
    """
    days = day_span(F.col("last_purchase"), orders.agg(F.max("ordered_at")).scalar())
    totals = checkpointed(customer_totals(orders).select(
        "customer_id", days.alias("days_since"), "orders", F.col("lifetime_value").cast("decimal(38,2)").alias("lifetime_value")))
    everyone, scored = totals.agg(F.count("*")).scalar(), totals
    for name, column, worst in (("recency", "days_since", F.desc), ("frequency", "orders", F.asc), ("value", "lifetime_value", F.asc)):
        values = ranked_with_sum_ahead(totals.groupBy(column).agg(F.count("*").alias("_n")), [worst(column)], "_n")
        score = 1 + F.floor(5 * F.col("ahead") / everyone)
        scored = scored.join(values.select(column, score.cast("int").alias(f"{name}_score")), column)
    return scored.select(*totals.columns, "recency_score", "frequency_score", "value_score")
