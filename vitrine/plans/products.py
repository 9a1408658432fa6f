"""Product and category reports.

Lines are first reduced to one row per product id (map-side partial
aggregation absorbs a best-selling product that sits on a large share of
all lines), and only that per-product result meets the product dimension.
The lines may therefore include products that the catalog lacks. Where single
lines must meet the products, a best-seller's lines are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import div_round, money_sum, parse_money, percent
from vitrine.operators.cleaning import match_products
from vitrine.operators.ranking import ranked_with_sum_ahead
from vitrine.plans.sales import net_monthly_revenue, undone_orders

# Material labels, tested in this order against the lower-cased name.
MATERIAL_RULES = (("prata", "Prata 925"), ("ouro", "Banhado a Ouro"))
OTHER_MATERIAL = "Outros"


def product_sales(items: DataFrame) -> DataFrame:
    """Per product id: units, distinct orders, revenue, line count and price sum."""
    return items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("line_total").alias("revenue"),
        F.count("unit_price").alias("_priced_lines"),
        F.sum("unit_price").alias("_price_sum"),
    )


def _sold_products(items: DataFrame, products: DataFrame) -> DataFrame:
    return product_sales(items).join(
        products.select("product_id", "product_name", "category"), "product_id", "inner")


def _average_price() -> Column:
    return div_round(F.col("_price_sum"), F.col("_priced_lines")).alias("average_unit_price")


def _top(df: DataFrame, by: str, n: int) -> DataFrame:
    return df.orderBy(F.col(by).desc(), F.col("product_id").asc()).limit(n)


def top_products(items: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the highest revenue; ties by smaller product id."""
    top = _top(_sold_products(items, products), "revenue", n)
    return top.select(
        "product_name", "category", F.col("units").cast("long").alias("units"), "orders",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"), _average_price(),
    ).orderBy(F.col("revenue").desc())


def top_products_by_units(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    top = _top(_sold_products(items, products), "units", n)
    return top.select(
        "product_name", "category", F.col("units").cast("long").alias("units"), "orders",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"), _average_price(),
    ).orderBy(F.col("units").desc())


def top_products_by_revenue(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    top = _top(_sold_products(items, products), "revenue", n)
    return top.select(
        "product_name", "category", F.col("units").cast("long").alias("units"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"), _average_price(),
    ).orderBy(F.col("revenue").desc())


def top_products_by_unit_revenue(items: DataFrame, products: DataFrame,
                                 min_units: int = 3, n: int = 15) -> DataFrame:
    """Products with at least `min_units` units, top n by rounded revenue per unit."""
    sold = _sold_products(items, products).where(F.col("units") >= min_units)
    sold = sold.withColumn("revenue_per_unit", div_round(F.col("revenue"), F.col("units")))
    top = _top(sold, "revenue_per_unit", n)
    return top.select(
        "product_name", "category", F.col("units").cast("long").alias("units"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"), "revenue_per_unit",
    ).orderBy(F.col("revenue_per_unit").desc())


def category_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per non-NULL category: products sold, units, revenue, mean line price, share."""
    sold = _sold_products(items, products).where(F.col("category").isNotNull())
    per_category = sold.groupBy("category").agg(
        F.count("*").alias("products_sold"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").alias("_revenue"),
        F.sum("_price_sum").alias("_price_sum"),
        F.sum("_priced_lines").alias("_priced_lines"),
    )
    everything = Window.partitionBy()
    return per_category.select(
        "category", "products_sold", "units",
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        _average_price(),
        percent(F.col("_revenue"), F.sum("_revenue").over(everything)).alias("revenue_percent"),
    )


def category_ranking(items: DataFrame, products: DataFrame) -> DataFrame:
    return category_performance(items, products).orderBy(F.col("revenue").desc(), "category")


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Top k product names by revenue per category, ties sharing a rank."""
    sold = _sold_products(items, products).where(F.col("category").isNotNull())
    by_name = sold.groupBy("category", "product_name").agg(F.sum("revenue").alias("_revenue"))
    ranked = by_name.withColumn(
        "rank", F.rank().over(Window.partitionBy("category").orderBy(F.col("_revenue").desc())))
    return (
        ranked.where(F.col("rank") <= k)
        .select("category", "product_name", F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
                "rank")
        .orderBy("category", "rank", "product_name")
    )


def material_of(name: Column, rules=MATERIAL_RULES, other: str = OTHER_MATERIAL) -> Column:
    """First rule whose keyword occurs in the name, any letter case."""
    lowered = F.lower(name)
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def classify_material(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", material_of(F.col("product_name")).alias("material"))


def material_mix(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per material: products, units, revenue, their shares and stock on hand."""
    sold = product_sales(items).select("product_id", "units", "revenue")
    per_product = products.select(
        "product_id", "stock", material_of(F.col("product_name")).alias("material"),
    ).join(sold, "product_id", "left")
    per_material = per_product.groupBy("material").agg(
        F.count("*").alias("products"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("_revenue"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("stock"),
    )
    everything = Window.partitionBy()
    return per_material.select(
        "material", "products", "units",
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        percent(F.col("units"), F.sum("units").over(everything)).alias("units_percent"),
        percent(F.col("_revenue"), F.sum("_revenue").over(everything)).alias("revenue_percent"),
        "stock",
    )


def category_monthly_sales(orders: DataFrame, items: DataFrame, products: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Per (year_month, category): units, orders, revenue and share of the month.
    `sold` as in match_products."""
    lines = items if "year_month" in items.columns else \
        items.join(orders.select("order_id", "year_month"), "order_id")
    per_product_month = lines.groupBy("year_month", "product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    categories = products.select("product_id", "category").where(F.col("category").isNotNull())
    categorized = match_products(per_product_month, categories, "order_id", "inner", items if sold is None else sold)
    per_cell = categorized.groupBy("year_month", "category").agg(
        F.sum("units").cast("long").alias("units"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").alias("_revenue"),
    )
    month = Window.partitionBy("year_month")
    return per_cell.select(
        "year_month", "category", "units", "orders",
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        percent(F.col("_revenue"), F.sum("_revenue").over(month)).alias("revenue_percent"),
    ).orderBy("year_month", "category")


def restock_report(orders: DataFrame, items: DataFrame, products: DataFrame,
                   window_days: int = 90) -> DataFrame:
    """Days of stock cover per active product from the last `window_days` of sales."""
    last_day = orders.agg(F.to_date(F.max("ordered_at"))).scalar()
    is_recent = F.to_date("ordered_at") >= F.date_sub(last_day, window_days - 1)
    if "ordered_at" in items.columns:
        recent_lines = items.where(is_recent)
    else:
        recent_lines = items.join(orders.where(is_recent).select("order_id"), "order_id", "left_semi")
    recent = recent_lines.groupBy("product_id").agg(F.sum("quantity").alias("units_90d"))
    active = products.where(F.col("active") == 1).select(
        "product_id", "product_name", material_of(F.col("product_name")).alias("material"), "stock")
    report = active.join(recent, "product_id", "left")
    units = F.coalesce(F.col("units_90d"), F.lit(0)).cast("long")
    return report.select(
        "product_id", "product_name", "material", "stock", units.alias("units_90d"),
        F.when((units > 0) & F.col("stock").isNotNull(),
               div_round(F.col("stock") * window_days, units)).alias("days_of_cover"),
    )


def cost_changes(costs: DataFrame) -> DataFrame:
    """product_id, day and unit_cost of the costs that parse; `costs` has
    product_id, valid_from and unit_cost as text."""
    return costs.select("product_id", F.to_date("valid_from").alias("day"), parse_money(F.col("unit_cost")).alias("unit_cost")).where(
        F.col("unit_cost").isNotNull())


def costed_days(order_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """units, revenue and lines per product and day of the order, and the
    purchase cost that held, NULL before the first one.

    Costs change at midnight, so lines are added up per product and day before
    a day takes the latest cost up to it.
    """
    daily = order_lines.groupBy("product_id", F.to_date("ordered_at").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"), F.count("*").alias("lines"))
    so_far = Window.partitionBy("product_id").orderBy("day", F.col("lines").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.unionByName(cost_changes(costs), allowMissingColumns=True).withColumn(
        "unit_cost", F.last("unit_cost", ignorenulls=True).over(so_far)).where(F.col("lines").isNotNull())


def product_margins(order_lines: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Gross margin per sold product, each line at the purchase cost that held
    when it was ordered."""
    days = costed_days(order_lines, costs)
    costed = F.col("unit_cost").isNotNull()
    sold = days.groupBy("product_id").agg(
        F.sum("units").cast("long").alias("units"), money_sum(F.col("revenue")).alias("revenue"),
        F.coalesce(F.sum(F.when(~costed, F.col("lines"))), F.lit(0)).cast("long").alias("uncosted_lines"),
        F.coalesce(money_sum(F.when(costed, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias("costed_revenue"),
        F.coalesce(money_sum(F.col("units") * F.col("unit_cost")), F.lit(0)).cast("decimal(38,2)").alias("cost"))
    margin = (F.col("costed_revenue") - F.col("cost")).cast("decimal(38,2)")
    return sold.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "units", "revenue", "uncosted_lines", "costed_revenue", "cost",
        margin.alias("margin"), percent(margin, F.col("costed_revenue")).alias("margin_percent"))


def product_abc_classes(items: DataFrame, products: DataFrame) -> DataFrame:
    """The whole catalog ranked by revenue: A until 80 percent of it are
    reached, B until 95 percent, C for the rest."""
    sold = items.groupBy("product_id").agg(F.sum("line_total").alias("_sold"))
    revenue = products.select("product_id", "stock").join(sold, "product_id", "left").select(
        "product_id", "stock", F.coalesce("_sold", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    ranked = ranked_with_sum_ahead(revenue, [F.desc("revenue"), F.asc("product_id")], "revenue")
    total = ranked.agg(F.sum("revenue").cast("decimal(30,2)")).scalar()
    ahead = F.col("ahead").cast("decimal(30,2)")
    return ranked.select(
        "product_id", "rank", "revenue",
        percent(ahead + F.col("revenue").cast("decimal(30,2)"), total).alias("cumulative_percent"),
        F.when(ahead * 100 < total * 80, "A").when(ahead * 100 < total * 95, "B").otherwise("C").alias("abc_class"),
        "stock")


def monthly_profit(orders: DataFrame, order_lines: DataFrame, products: DataFrame, statuses: DataFrame, costs: DataFrame) -> DataFrame:
    """What the shop earned each month: revenue after cancellations and returns,
    less the purchase cost of the goods that stayed sold. Lines without a known
    cost add nothing to it and are counted."""
    kept = order_lines.join(undone_orders(statuses), "order_id", "left_anti")
    days = costed_days(kept, costs).join(products.select("product_id"), "product_id", "left_semi")
    goods = days.groupBy(F.date_format("day", "yyyy-MM").alias("year_month")).agg(
        money_sum(F.col("units") * F.col("unit_cost")).alias("_cost"), F.sum(F.when(F.col("unit_cost").isNull(), F.col("lines"))).alias("_uncosted"))
    net, cost = F.col("net_revenue"), F.coalesce("_cost", F.lit(0)).cast("decimal(38,2)")
    profit = (net - F.col("goods_cost")).cast("decimal(38,2)")
    monthly = net_monthly_revenue(orders, statuses).select("year_month", "net_revenue").join(goods, "year_month", "left")
    return monthly.select("year_month", "net_revenue", cost.alias("goods_cost"), F.coalesce("_uncosted", F.lit(0)).cast("long").alias("uncosted_lines")).select(
        "*", profit.alias("profit"), percent(profit, net).alias("profit_percent")).orderBy("year_month")


def idle_stock(orders: DataFrame, order_lines: DataFrame, products: DataFrame, costs: DataFrame, idle_days: int = 180) -> DataFrame:
    """Products in stock without a sale in the last `idle_days` days of the data,
    with the money tied up in them at their present purchase cost."""
    today = orders.agg(F.to_date(F.max("ordered_at"))).scalar()
    sold = order_lines.where("quantity > 0").groupBy("product_id").agg(F.to_date(F.max("ordered_at")).alias("last_sold"))
    cost = cost_changes(costs).where(F.col("day") <= today).groupBy("product_id").agg(F.max_by("unit_cost", "day").alias("unit_cost"))
    idle = products.where("stock > 0").join(sold, "product_id", "left").where(
        F.col("last_sold").isNull() | (F.col("last_sold") <= F.date_sub(today, idle_days)))
    return idle.join(cost, "product_id", "left").select(
        "product_id", "product_name", "stock", "last_sold", "unit_cost", (F.col("stock") * F.col("unit_cost")).cast("decimal(38,2)").alias("stock_value"))


CUBE = ("year_month", "category", "material")


def dashboard_cube(order_lines: DataFrame, products: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Orders, units and revenue for every combination of month, category and
    material and all their subtotals, so that dashboard filters need no lines.

    breakdown names the columns that a row is broken down by; the others are
    NULL. An order has one month, so it counts in a subtotal by its first row of
    each category, of each material and of all; totals per combination of all
    three then hold every subtotal. `sold` as in match_products.
    """
    described = products.select("product_id", "category", material_of(F.col("product_name")).alias("material"))
    per_order = match_products(order_lines, described, "order_id", "inner", sold).repartition("order_id").groupBy(*CUBE, "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    place = {by: F.row_number().over(Window.partitionBy("order_id", *by).orderBy("category", "material"))
             for by in ((), ("category",), ("material",))}
    cells = per_order.withColumns({"_of_all": place[()], "_of_category": place["category",], "_of_material": place["material",]}).groupBy(*CUBE).agg(
        F.count("*").alias("_both"), *[F.count_if(F.col(c) == 1).alias(c) for c in ("_of_all", "_of_category", "_of_material")],
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    counted = F.when(F.grouping("category") + F.grouping("material") == 0, F.sum("_both")).when(
        F.grouping("category") == 0, F.sum("_of_category")).when(F.grouping("material") == 0, F.sum("_of_material")).otherwise(F.sum("_of_all"))
    totals = cells.cube(*CUBE).agg(
        F.grouping_id().alias("_left_out"), counted.alias("orders"),
        F.sum("units").cast("long").alias("units"), money_sum(F.col("revenue")).alias("revenue"))
    shown = [F.when(F.col("_left_out").bitwiseAND(4 >> place) == 0, F.lit(name)) for place, name in enumerate(CUBE)]
    return totals.select(F.concat_ws(",", *shown).alias("breakdown"), *CUBE, "orders", "units", "revenue")
