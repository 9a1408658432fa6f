"""Forecasts and a repeat-purchase model for planning and campaigns.

All three work on aggregates Spark computes from the clean tables: the
monthly revenue series (one row per month), per-product monthly units and
per-customer first-order features. Model fitting uses Spark ML, which
trains on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import div_round
from vitrine.functions.text import is_known_customer
from vitrine.session import checkpointed


def revenue_forecast(orders: DataFrame, horizon: int = 3) -> DataFrame:
    """Next `horizon` months of revenue, with a band of 1.96 standard deviations.

    With two years of data a month is expected at its revenue a year before,
    times the growth of the last twelve months over the twelve before them; the
    band comes from how far the last twelve months were off by that rule.
    Shorter series are extended by their least-squares linear trend. Months
    without orders count as revenue 0 within the observed span.
    """
    month = F.trunc(F.to_date("ordered_at"), "month")
    monthly = orders.groupBy(month.alias("month")).agg(F.sum("order_total").alias("revenue"))
    first = monthly.agg(F.min("month")).scalar()
    last = monthly.agg(F.max("month")).scalar()
    span = monthly.agg(F.months_between(F.max("month"), F.min("month")).cast("int")).scalar()
    calendar = (monthly.agg(F.explode(F.sequence(F.lit(0), span)).alias("t"))
                .select("t", F.add_months(first, F.col("t")).alias("month")))
    # One row per month; `back` counts months from the last one. `fit` and `spread` are single rows.
    series = checkpointed(calendar.join(monthly, "month", "left").select(
        "t", (span - F.col("t")).alias("back"), F.coalesce("revenue", F.lit(0)).cast("double").alias("y")))
    fit = series.agg(
        F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"),
        F.count("*").alias("months_used"), F.max("t").alias("t_last"),
        F.try_divide(F.sum(F.when(F.col("back") < 12, F.col("y"))),
                     F.sum(F.when(F.col("back").between(12, 23), F.col("y")))).alias("growth"))
    year_before = series.select((F.col("back") - 12).alias("back"), F.col("y").alias("before"))
    known = series.join(year_before, "back", "left").crossJoin(F.broadcast(fit))
    off_trend = F.col("y") - F.col("intercept") - F.col("slope") * F.col("t")
    off_season = F.when(F.col("back") < 12, F.col("y") - F.col("before") * F.col("growth"))
    spread = known.agg(
        F.sqrt(F.sum(off_trend * off_trend) / F.greatest(F.count("*") - 2, F.lit(1))).alias("trend_spread"),
        F.sqrt(F.avg(off_season * off_season)).alias("season_spread"))
    ahead = fit.crossJoin(spread).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    # The same month of the last year in the data, and the years to grow it by.
    ahead = ahead.withColumn("back", (-1 - (F.col("k") - 1) % 12).cast("int")).join(year_before, "back", "left")
    seasonal = (F.col("months_used") >= 24) & F.col("growth").isNotNull()
    years = F.floor((F.col("k") - 1) / 12) + 1
    point = F.when(seasonal, F.col("before") * F.pow("growth", years)).otherwise(
        F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("k")))
    band = 1.96 * F.when(seasonal, F.col("season_spread")).otherwise(F.col("trend_spread"))
    return ahead.select(
        F.date_format(F.add_months(last, F.col("k")), "yyyy-MM").alias("year_month"),
        F.round(point, 2).cast("decimal(38,2)").alias("revenue_forecast"),
        F.round(point - band, 2).cast("decimal(38,2)").alias("lower"),
        F.round(point + band, 2).cast("decimal(38,2)").alias("upper"),
        F.col("months_used").cast("int").alias("months_used"),
        F.when(seasonal, "last_year_with_growth").otherwise("linear_trend").alias("method"),
    ).orderBy("year_month")


def product_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame,
                            months: int = 3) -> DataFrame:
    """Next month's units per active product: the mean of the last `months`
    calendar months (a month without sales counts 0), and the units to buy
    so that stock covers it."""
    last = orders.agg(F.trunc(F.to_date(F.max("ordered_at")), "month")).scalar()
    start = F.add_months(last, -(months - 1))
    is_recent = F.trunc(F.to_date("ordered_at"), "month") >= start
    if "ordered_at" in items.columns:
        recent_lines = items.where(is_recent)
    else:
        recent_lines = items.join(orders.where(is_recent).select("order_id"), "order_id", "left_semi")
    units = recent_lines.groupBy("product_id").agg(F.sum("quantity").alias("units_recent"))
    active = products.where(F.col("active") == 1).select("product_id", "product_name", "stock")
    plan = active.join(units, "product_id", "left")
    recent = F.coalesce(F.col("units_recent"), F.lit(0)).cast("long")
    forecast = div_round(recent, F.lit(months))
    reorder = F.greatest(F.ceil(forecast - F.coalesce(F.col("stock"), F.lit(0))), F.lit(0))
    return plan.select(
        "product_id", "product_name", "stock", recent.alias("units_last_months"),
        forecast.alias("forecast_units"), reorder.cast("long").alias("reorder_units"),
        F.date_format(F.add_months(last, 1), "yyyy-MM").alias("forecast_month"),
    )


def first_order_features(orders: DataFrame, items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Per known customer: features of the first order and whether another
    order followed within `horizon_days` (NULL while that window is still open)."""
    known = orders.where(is_known_customer(F.col("customer_id")))
    # First and next order per customer by aggregation and a join on the
    # customer, which adaptive execution can split for a very busy customer.
    first = known.groupBy("customer_id").agg(
        F.min(F.struct("ordered_at", "order_id", "order_total", "shipping")).alias("f"))
    firsts = first.select("customer_id", "f.ordered_at", "f.order_id", "f.order_total", "f.shipping")
    later = known.select("customer_id", F.col("ordered_at").alias("_t"), F.col("order_id").alias("_o")).join(
        firsts.select("customer_id", F.col("ordered_at").alias("_ft"), F.col("order_id").alias("_fo")),
        "customer_id")
    following = later.where(F.struct("_t", "_o") > F.struct("_ft", "_fo")).groupBy("customer_id").agg(
        F.min("_t").alias("_next"))
    firsts = firsts.join(following, "customer_id", "left")
    basket = items.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"),
        F.countDistinct("product_id").alias("products"))
    data_end = orders.agg(F.max("ordered_at")).scalar()
    window_closed = F.datediff(F.to_date(data_end), F.to_date("ordered_at")) >= horizon_days
    repeated = F.col("_next").isNotNull() & (F.datediff(F.to_date("_next"), F.to_date("ordered_at")) <= horizon_days)
    feats = firsts.join(basket, "order_id", "left").select(
        "customer_id", F.col("ordered_at").alias("first_purchase"),
        F.col("order_total").cast("double").alias("order_total"),
        F.coalesce(F.col("shipping"), F.lit(0)).cast("double").alias("shipping"),
        (F.col("shipping") == 0).cast("double").alias("free_shipping"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        F.dayofweek("ordered_at").cast("double").alias("weekday"),
        F.month("ordered_at").cast("double").alias("month"),
        F.when(window_closed, repeated.cast("double")).alias("label"),
    )
    return feats.fillna(0.0, subset=["free_shipping"])


FEATURES = ("order_total", "shipping", "free_shipping", "lines", "units", "products", "weekday", "month")


def fit_repeat_model(features: DataFrame):
    """Logistic regression on customers whose 90-day window has closed."""
    encoder = OneHotEncoder(inputCols=["weekday", "month"], outputCols=["weekday_v", "month_v"],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[c for c in FEATURES if c not in ("weekday", "month")] + ["weekday_v", "month_v"],
        outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               weightCol="weight")
    labelled = features.where(F.col("label").isNotNull())
    positives = labelled.agg(F.avg("label")).first()[0] or 0.5
    positives = min(max(positives, 1e-6), 1 - 1e-6)
    weighted = labelled.withColumn(
        "weight", F.when(F.col("label") == 1, 0.5 / positives).otherwise(0.5 / (1 - positives)))
    return Pipeline(stages=[encoder, assembler, scaler, model]).fit(weighted)


def repeat_purchase_scores(orders: DataFrame, items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Chance that each known customer orders again within `horizon_days` of the
    first order, from a model trained on customers whose window has closed."""
    features = checkpointed(first_order_features(orders, items, horizon_days))
    model = fit_repeat_model(features)
    scored = model.transform(features.withColumn("weight", F.lit(1.0)))
    return scored.select(
        "customer_id", "first_purchase",
        F.round(vector_to_array("probability")[1], 4).alias("repeat_probability"),
        F.col("label").cast("int").alias("observed_repeat"),
        F.col("label").isNull().alias("window_open"),
    )
