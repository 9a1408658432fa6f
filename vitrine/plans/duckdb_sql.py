"""DuckDB SQL that states what each report returns, written independently of
the DataFrame code and used by the tests to check it.

Every statement reads the raw tables (sales_export, catalog_export,
order_removals, product_removals) registered as views under those names,
rebuilds the clean tables in common table expressions named shop_orders,
shop_items and shop_products, and computes one report. Averages and
percents are rounded once, halves away from zero, with integer arithmetic
so that no value passes through floating point.
"""

from __future__ import annotations

from pyspark.sql.types import StringType

from vitrine.functions.bands import ANALYSIS_SHIPPING_LABELS, DASHBOARD_SHIPPING_LABELS
from vitrine.functions.calendar import WEEKDAY_LABELS
from vitrine.functions.text import MISSING_TOKENS
from vitrine.sources.exports import CATALOG_EXPORT_SCHEMA, SALES_EXPORT_SCHEMA

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_BLANK = (r"'^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'")
_MONEY_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_TIME_RE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def money(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, {_MONEY_RE}) THEN TRY_CAST({text} AS DECIMAL(10,2)) END)"


def order_time(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, {_TIME_RE}) THEN TRY_CAST({text} AS TIMESTAMP) END)"


def pseudonym(text: str) -> str:
    return (f"(CASE WHEN {text} IS NULL OR regexp_matches({text}, {_BLANK}) OR {text} IN ({_TOKENS}) "
            f"THEN 'nao_informado' ELSE substr(sha256({text}), 1, 12) END)")


def exact(num: str, den: str, num_scale: int = 2, den_scale: int = 0, places: int = 2) -> str:
    """round(num / den, places), halves away from zero, as DECIMAL(38, places)."""
    a = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    b = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    shift = den_scale - num_scale + places
    n = f"({a} * {10 ** shift})" if shift >= 0 else a
    d = b if shift >= 0 else f"({b} * {10 ** -shift})"
    unit = "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) "
            f"* CAST({unit} AS DECIMAL({places + 1},{places})) END)")


def mean(col: str, scale: int = 2) -> str:
    return exact(f"sum({col})", f"count({col})", scale, 0)


def pct(part: str, whole: str, part_scale: int = 0, whole_scale: int = 0, places: int = 2) -> str:
    return exact(f"({part}) * 100", whole, part_scale, whole_scale, places)


_WEEKDAY_CASE = "CASE dayofweek(ordered_at) " + " ".join(
    f"WHEN {i} THEN '{label}'" for i, label in enumerate(WEEKDAY_LABELS)) + " END"

CLEAN_TABLES = f"""
WITH first_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at, batch_id, line_no) AS rn
        FROM sales_export) WHERE rn = 1
), headers AS (
    SELECT id AS order_id, batch_id AS first_batch,
           {order_time('created_at')} AS ordered_at,
           {money('total')} AS order_total,
           {money('shipping_price')} AS shipping,
           {pseudonym('customer_name')} AS customer_id
    FROM first_rows
), shop_orders AS (
    SELECT order_id, ordered_at, customer_id, order_total, shipping,
           strftime(ordered_at, '%Y-%m') AS year_month,
           {_WEEKDAY_CASE} AS weekday,
           CAST(month(ordered_at) AS INTEGER) AS month,
           CAST(year(ordered_at) AS INTEGER) AS year,
           CAST(quarter(ordered_at) AS INTEGER) AS quarter
    FROM headers WHERE ordered_at IS NOT NULL AND order_total IS NOT NULL
), shop_products AS (
    SELECT product_id, name AS product_name, category_1 AS category, category_2, category_3,
           brand, stock, active
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn
          FROM catalog_export
          WHERE product_id IS NOT NULL AND name IS NOT NULL AND name <> '' AND name NOT IN ({_TOKENS}))
    WHERE rn = 1
), candidates AS (
    SELECT s.batch_id, s.line_no, s.id AS order_id, s.product_id, s.quantity,
           {money('s.item_price')} AS unit_price
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY id) AS copy_no
          FROM sales_export) s
    JOIN headers h ON s.id = h.order_id AND s.batch_id = h.first_batch
    WHERE s.copy_no = 1 AND h.ordered_at IS NOT NULL AND h.order_total IS NOT NULL
), parsed_lines AS (
    SELECT * FROM candidates
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
), shop_items AS (
    SELECT order_id, product_id, quantity, unit_price,
           CAST(quantity * unit_price AS DECIMAL(10,2)) AS line_total
    FROM parsed_lines WHERE product_id IN (SELECT product_id FROM shop_products)
), known AS (
    SELECT * FROM shop_orders WHERE customer_id <> 'nao_informado'
), per_customer AS (
    SELECT customer_id, count(*) AS orders, sum(order_total) AS lifetime_value,
           min(ordered_at) AS first_purchase, max(ordered_at) AS last_purchase
    FROM known GROUP BY customer_id
), per_product AS (
    SELECT i.product_id, p.product_name, p.category, sum(i.quantity) AS units,
           count(DISTINCT i.order_id) AS orders, sum(i.line_total) AS revenue,
           sum(i.unit_price) AS price_sum, count(i.unit_price) AS priced_lines
    FROM shop_items i JOIN shop_products p ON i.product_id = p.product_id
    GROUP BY i.product_id, p.product_name, p.category
)
"""


def _q(body: str) -> str:
    return CLEAN_TABLES + body


CLEAN_ORDERS = _q("SELECT * FROM shop_orders")
CLEAN_PRODUCTS = _q("SELECT * FROM shop_products")
CLEAN_ITEMS_WITHOUT_ID = _q("SELECT * FROM shop_items")

PSEUDONYMIZE_CUSTOMERS = f"""
SELECT DISTINCT batch_id, line_no,
       {pseudonym('customer_name')} AS customer_id, {pseudonym('customer_email')} AS email_hash,
       {pseudonym('customer_cgc')} AS cgc_hash, {pseudonym('customer_phone')} AS phone_hash,
       {pseudonym('receiver')} AS receiver_hash, {pseudonym('street')} AS street_hash,
       {pseudonym('street_number')} AS number_hash, {pseudonym('zipcode')} AS zipcode_hash
FROM sales_export
"""

SALES_EXPORT_REJECTS = _q(f"""
, first_file AS (
    SELECT DISTINCT s.batch_id, s.line_no, s.id, s.created_at, s.total, s.product_id, s.quantity,
           s.item_price, (s.batch_id = f.batch_id AND s.line_no = f.line_no) AS is_header,
           (h.ordered_at IS NOT NULL AND h.order_total IS NOT NULL) AS valid
    FROM sales_export s JOIN first_rows f ON s.id = f.id AND s.batch_id = f.batch_id
    JOIN headers h ON h.order_id = s.id
)
SELECT batch_id, line_no, id AS order_id, reason FROM (
    SELECT *, CASE
        WHEN is_header AND {order_time('created_at')} IS NULL THEN 'bad_created_at'
        WHEN is_header AND {money('total')} IS NULL THEN 'bad_total'
        WHEN product_id IS NULL THEN 'missing_product'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN {money('item_price')} IS NULL THEN 'bad_price'
        WHEN NOT valid THEN 'order_rejected' END AS reason
    FROM first_file) WHERE reason IS NOT NULL
""")

ORPHAN_PRODUCT_IDS = _q("""
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)
GROUP BY product_id
""")

TABLE_COUNTS = _q("""
SELECT 'Produtos' AS table_label, count(*) AS row_count FROM shop_products
UNION ALL SELECT 'Pedidos', count(*) FROM shop_orders
UNION ALL SELECT 'Itens Vendidos', count(*) FROM shop_items
""")

ORPHAN_COUNTS = _q("""
SELECT 'Itens órfãos (sem pedido)' AS check_label,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) AS orphan_lines
FROM shop_items
UNION ALL
SELECT 'Itens órfãos (sem produto)',
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM shop_products))
FROM shop_items
""")

REVENUE_RECONCILIATION = _q(f"""
SELECT CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(shipping) AS DECIMAL(38,2)) AS shipping,
       CAST(sum(order_total) + coalesce(sum(shipping), 0) AS DECIMAL(38,2)) AS revenue_with_shipping,
       {exact('sum(order_total)', 'count(*)')} AS average_ticket,
       count(*) AS orders, min(ordered_at) AS first_sale, max(ordered_at) AS last_sale
FROM shop_orders
""")

CALENDAR_COMPLETENESS = _q("""
SELECT count(*) AS total_rows, count(year_month) AS year_month_filled, count(weekday) AS weekday_filled,
       count(month) AS month_filled, count(year) AS year_filled, count(quarter) AS quarter_filled
FROM shop_orders
""")

LINE_TOTAL_CHECK = _q("""
SELECT count(*) AS lines, count(line_total) AS with_total,
       count(*) FILTER (WHERE line_total IS NOT NULL AND line_total <> quantity * unit_price) AS wrong_total
FROM shop_items
""")

PREVIEW_ROWS = _q("SELECT * FROM shop_orders ORDER BY order_id LIMIT 5")

ETL_AUDIT = _q("""
SELECT 'raw_rows' AS stage, (SELECT count(*) FROM (SELECT DISTINCT batch_id, line_no FROM sales_export)) AS row_count
UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'lines_before_orphans', (SELECT count(*) FROM parsed_lines)
UNION ALL SELECT 'catalog_rows', (SELECT count(*) FROM catalog_export)
UNION ALL SELECT 'products_kept', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'products_removed', (SELECT count(*) FROM catalog_export) - (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'orphan_ids', (SELECT count(DISTINCT product_id) FROM parsed_lines
                                WHERE product_id NOT IN (SELECT product_id FROM shop_products))
UNION ALL SELECT 'orphan_lines_removed', (SELECT count(*) FROM parsed_lines) - (SELECT count(*) FROM shop_items)
""")

KPI_OVERVIEW = _q(f"""
SELECT count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, {mean('order_total')} AS average_ticket,
       CAST(sum(shipping) AS DECIMAL(38,2)) AS shipping,
       min(ordered_at) AS first_sale, max(ordered_at) AS last_sale
FROM shop_orders
""")

EXECUTIVE_SUMMARY = _q(f"""
SELECT count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(shipping) AS DECIMAL(38,2)) AS shipping,
       CAST(sum(order_total) + coalesce(sum(shipping), 0) AS DECIMAL(38,2)) AS revenue_with_shipping,
       {mean('order_total')} AS average_ticket, {mean('shipping')} AS average_shipping,
       min(ordered_at) AS first_sale, max(ordered_at) AS last_sale,
       CAST(date_diff('day', CAST(min(ordered_at) AS DATE), CAST(max(ordered_at) AS DATE)) AS INTEGER) AS days
FROM shop_orders
""")

MONTHLY_SALES = _q(f"""
SELECT year_month, year, month, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, {mean('order_total')} AS average_ticket
FROM shop_orders GROUP BY year_month, year, month ORDER BY year_month
""")

MONTHLY_ORDERS = _q(f"""
SELECT year_month, count(DISTINCT order_id) AS orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, {mean('order_total')} AS average_ticket,
       CAST(sum(shipping) AS DECIMAL(38,2)) AS shipping
FROM shop_orders GROUP BY year_month ORDER BY year_month
""")

QUARTERLY_SALES = _q(f"""
SELECT year, quarter, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, {mean('order_total')} AS average_ticket
FROM shop_orders GROUP BY year, quarter ORDER BY year, quarter
""")

_WEEKDAYS = _q(f"""
, per_day AS (
    SELECT weekday, count(*) AS orders, CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue,
           {mean('order_total')} AS average_ticket
    FROM shop_orders GROUP BY weekday
)
SELECT weekday, orders, revenue, average_ticket,
       {pct('orders', 'sum(orders) OVER ()')} AS orders_percent
FROM per_day
""")
WEEKDAY_PERFORMANCE = _WEEKDAYS
WEEKDAY_PROFILE = _WEEKDAYS + " ORDER BY CASE weekday " + " ".join(
    f"WHEN '{label}' THEN {i}" for i, label in enumerate(WEEKDAY_LABELS)) + " END"

MONTHLY_GROWTH = _q(f"""
, monthly AS (
    SELECT year_month, count(*) AS orders, sum(order_total) AS revenue FROM shop_orders GROUP BY year_month
), lagged AS (
    SELECT *, lag(revenue) OVER (ORDER BY year_month) AS prev FROM monthly
)
SELECT year_month, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(prev AS DECIMAL(38,2)) AS previous_revenue,
       CASE WHEN prev <> 0 THEN {exact('(revenue - prev) * 100', 'prev', 2, 2)} END AS growth_percent
FROM lagged ORDER BY year_month
""")

REVENUE_MOVING_AVERAGE = _q(f"""
, monthly AS (
    SELECT year_month, sum(order_total) AS revenue FROM shop_orders GROUP BY year_month
), framed AS (
    SELECT year_month, revenue,
           sum(revenue) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
           count(revenue) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
    FROM monthly
)
SELECT year_month, CAST(revenue AS DECIMAL(38,2)) AS revenue, {exact('s', 'n')} AS moving_average
FROM framed ORDER BY year_month
""")


def _shipping_band_case(low: int, high: int, labels: tuple[str, ...]) -> str:
    return (f"CASE WHEN shipping = 0 THEN '{labels[0]}' "
            f"WHEN shipping > 0 AND shipping <= {low} THEN '{labels[1]}' "
            f"WHEN shipping > {low} AND shipping <= {high} THEN '{labels[2]}' ELSE '{labels[3]}' END")


SHIPPING_BANDS = _q(f"""
SELECT {_shipping_band_case(15, 30, DASHBOARD_SHIPPING_LABELS)} AS shipping_band, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, {mean('order_total')} AS average_ticket,
       {mean('shipping')} AS average_shipping
FROM shop_orders GROUP BY 1 ORDER BY average_shipping ASC NULLS LAST, shipping_band
""")

SHIPPING_IMPACT = _q(f"""
, per_band AS (
    SELECT {_shipping_band_case(10, 15, ANALYSIS_SHIPPING_LABELS)} AS shipping_band, count(*) AS orders,
           {mean('order_total')} AS average_ticket, {mean('shipping')} AS average_shipping
    FROM shop_orders GROUP BY 1
)
SELECT shipping_band, orders, average_ticket, average_shipping,
       {pct('orders', 'sum(orders) OVER ()')} AS orders_percent
FROM per_band ORDER BY average_shipping ASC NULLS LAST, shipping_band
""")

TICKET_DISTRIBUTION = _q(f"""
, per_band AS (
    SELECT CASE WHEN order_total < 50 THEN 'Até R$ 50' WHEN order_total < 100 THEN 'R$ 50 - R$ 100'
                WHEN order_total < 150 THEN 'R$ 100 - R$ 150' WHEN order_total < 200 THEN 'R$ 150 - R$ 200'
                ELSE 'Acima de R$ 200' END AS ticket_band,
           count(*) AS orders, CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, min(order_total) AS smallest
    FROM shop_orders GROUP BY 1
)
SELECT ticket_band, orders, revenue, {pct('orders', 'sum(orders) OVER ()')} AS orders_percent
FROM per_band ORDER BY smallest
""")

BASKET_SIZE_BANDS = _q(f"""
, per_order AS (SELECT order_id, sum(quantity) AS units FROM shop_items GROUP BY order_id),
per_band AS (
    SELECT CASE WHEN units = 1 THEN '1 Item (Unitário)' WHEN units = 2 THEN '2 Itens (Dupla)'
                WHEN units BETWEEN 3 AND 5 THEN '3 a 5 Itens (Cesta Média)' ELSE '6+ Itens (Cesta Grande)' END
           AS basket_band, count(*) AS orders
    FROM per_order GROUP BY 1
)
SELECT basket_band, orders, {pct('orders', 'sum(orders) OVER ()')} AS orders_percent
FROM per_band ORDER BY orders DESC, basket_band
""")

LINES_PER_ORDER = _q(f"""
, counts AS (SELECT order_id, count(*) AS line_count FROM shop_items GROUP BY order_id),
per_count AS (
    SELECT line_count, count(*) AS orders, {mean('o.order_total')} AS average_ticket
    FROM counts c JOIN shop_orders o USING (order_id) GROUP BY line_count
)
SELECT line_count, orders, average_ticket, {pct('orders', 'sum(orders) OVER ()')} AS orders_percent
FROM per_count ORDER BY line_count
""")

ITEM_SUMMARY = _q(f"""
SELECT count(*) AS lines, sum(quantity) AS units, {mean('quantity', 0)} AS average_units,
       {mean('unit_price')} AS average_unit_price
FROM shop_items
""")

_AVG_PRICE = exact("price_sum", "priced_lines")

TOP_PRODUCTS = _q(f"""
SELECT product_name, category, units, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {_AVG_PRICE} AS average_unit_price
FROM per_product ORDER BY revenue DESC, product_id LIMIT 20
""")

TOP_PRODUCTS_BY_UNITS = _q(f"""
SELECT product_name, category, units, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {_AVG_PRICE} AS average_unit_price
FROM per_product ORDER BY units DESC, product_id LIMIT 10
""")

TOP_PRODUCTS_BY_REVENUE = _q(f"""
SELECT product_name, category, units, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {_AVG_PRICE} AS average_unit_price
FROM per_product ORDER BY revenue DESC, product_id LIMIT 10
""")

TOP_PRODUCTS_BY_UNIT_REVENUE = _q(f"""
SELECT product_name, category, units, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {exact('revenue', 'units')} AS revenue_per_unit
FROM per_product WHERE units >= 3 ORDER BY revenue_per_unit DESC, product_id LIMIT 15
""")

_CATEGORIES = _q(f"""
, per_category AS (
    SELECT category, count(*) AS products_sold, sum(units) AS units, sum(revenue) AS revenue,
           sum(price_sum) AS price_sum, sum(priced_lines) AS priced_lines
    FROM per_product WHERE category IS NOT NULL GROUP BY category
)
SELECT category, products_sold, units, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {_AVG_PRICE} AS average_unit_price,
       {exact('revenue * 100', 'sum(revenue) OVER ()', 2, 2)} AS revenue_percent
FROM per_category
""")
CATEGORY_PERFORMANCE = _CATEGORIES
CATEGORY_RANKING = _CATEGORIES + " ORDER BY revenue DESC, category"

TOP_PRODUCTS_PER_CATEGORY = _q("""
, by_name AS (
    SELECT category, product_name, sum(revenue) AS revenue FROM per_product
    WHERE category IS NOT NULL GROUP BY category, product_name
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM by_name
)
SELECT category, product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, rank
FROM ranked WHERE rank <= 3 ORDER BY category, rank, product_name
""")

CUSTOMER_SEGMENTS = _q(f"""
, per_segment AS (
    SELECT CASE WHEN orders = 1 THEN 'Cliente Único (1 compra)' WHEN orders = 2 THEN 'Cliente Recorrente (2 compras)'
                ELSE 'Cliente Fiel (3+ compras)' END AS segment,
           count(*) AS customers, {mean('lifetime_value')} AS average_value
    FROM per_customer GROUP BY 1
)
SELECT segment, customers, average_value, {pct('customers', 'sum(customers) OVER ()')} AS percent
FROM per_segment ORDER BY customers DESC, segment
""")

PURCHASE_FREQUENCY = _q(f"""
, per_count AS (
    SELECT orders AS order_count, count(*) AS customers, {mean('lifetime_value')} AS average_spend
    FROM per_customer GROUP BY orders
)
SELECT order_count, customers, average_spend,
       {pct('customers', 'sum(customers) OVER ()')} AS customers_percent
FROM per_count ORDER BY order_count
""")

TOP_CUSTOMERS = _q(f"""
SELECT customer_id, orders, CAST(lifetime_value AS DECIMAL(38,2)) AS lifetime_value,
       {exact('lifetime_value', 'orders')} AS average_ticket, first_purchase, last_purchase,
       CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS INTEGER) AS days
FROM per_customer ORDER BY lifetime_value DESC, customer_id LIMIT 10
""")

RETENTION_CHURN = _q(f"""
, totals AS (SELECT count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers FROM per_customer)
SELECT customers, repeat_customers, {pct('repeat_customers', 'customers')} AS retention_percent,
       CAST(100 - {pct('repeat_customers', 'customers')} AS DECIMAL(38,2)) AS churn_percent
FROM totals
""")

CHURN_IMPACT = _q(f"""
, one_time AS (SELECT count(*) AS n, sum(lifetime_value) AS s FROM per_customer WHERE orders = 1)
SELECT n AS one_time_customers, {exact('s', 'n')} AS one_time_average_ticket,
       CAST(1 AS DECIMAL(5,4)) AS recovery_rate, CAST(coalesce(s, 0) AS DECIMAL(38,2)) AS estimated_loss
FROM one_time
""")

WEEKDAY_LIFT = _q(f"""
, sums AS (
    SELECT count(*) FILTER (WHERE weekday IN ('Quinta-feira', 'Sexta-feira')) AS cn,
           sum(order_total) FILTER (WHERE weekday IN ('Quinta-feira', 'Sexta-feira')) AS cs,
           count(*) FILTER (WHERE weekday NOT IN ('Quinta-feira', 'Sexta-feira')) AS on_,
           sum(order_total) FILTER (WHERE weekday NOT IN ('Quinta-feira', 'Sexta-feira')) AS os
    FROM shop_orders
)
SELECT cn AS chosen_orders, {exact('cs', 'cn')} AS chosen_average_ticket,
       on_ AS other_orders, {exact('os', 'on_')} AS other_average_ticket,
       CASE WHEN cn > 0 AND on_ > 0 AND os <> 0 THEN {exact('(cs * on_ - os * cn) * 100', 'os * cn', 2, 2)} END
           AS lift_percent
FROM sums
""")

_CUSTOMER_MONTHS = """
, months AS (
    SELECT DISTINCT customer_id, strftime(ordered_at, '%Y-%m') AS ym FROM known
), firsts AS (
    SELECT customer_id, min(ym) AS first_ym FROM months GROUP BY customer_id
)
"""

NEW_VS_RETURNING = _q(_CUSTOMER_MONTHS + """
SELECT m.ym AS year_month, count(*) FILTER (WHERE m.ym = f.first_ym) AS new_customers,
       count(*) FILTER (WHERE m.ym > f.first_ym) AS returning_customers, count(*) AS total_customers
FROM months m JOIN firsts f USING (customer_id) GROUP BY m.ym ORDER BY m.ym
""")

_COHORT_OFFSETS = """
, cm AS (
    SELECT DISTINCT customer_id, date_trunc('month', ordered_at) AS m FROM known
), cohorts AS (
    SELECT customer_id, min(m) AS c FROM cm GROUP BY customer_id
), offsets AS (
    SELECT strftime(c, '%Y-%m') AS cohort, c,
           CAST(date_diff('month', c, m) AS INTEGER) AS k, customer_id
    FROM cm JOIN cohorts USING (customer_id)
)
"""

COHORT_RETENTION = _q(_COHORT_OFFSETS + f"""
, per_cohort AS (
    SELECT cohort, count(*) FILTER (WHERE k = 0) AS month_0, count(*) FILTER (WHERE k = 1) AS month_1,
           count(*) FILTER (WHERE k = 2) AS month_2
    FROM offsets GROUP BY cohort
)
SELECT cohort, month_0, month_1, month_2, {pct('month_1', 'month_0')} AS retention_month_1_percent
FROM per_cohort ORDER BY cohort
""")

COHORT_RETENTION_MATRIX = _q(_COHORT_OFFSETS + f"""
, last_month AS (SELECT date_trunc('month', max(ordered_at)) AS l FROM shop_orders),
sizes AS (SELECT cohort, c, count(*) AS cohort_size FROM offsets WHERE k = 0 GROUP BY cohort, c),
grid AS (
    SELECT s.cohort, s.cohort_size, CAST(g.k AS INTEGER) AS k
    FROM sizes s, last_month, LATERAL generate_series(0, date_diff('month', s.c, last_month.l)) AS g(k)
),
buyers AS (SELECT cohort, k, count(*) AS buyers FROM offsets GROUP BY cohort, k)
SELECT g.cohort, g.k AS offset_months, g.cohort_size, coalesce(b.buyers, 0) AS buyers,
       {pct('coalesce(b.buyers, 0)', 'g.cohort_size')} AS retention_percent
FROM grid g LEFT JOIN buyers b ON b.cohort = g.cohort AND b.k = g.k
ORDER BY g.cohort, g.k
""")

REPEAT_PURCHASE_INTERVALS = _q("""
, gaps AS (
    SELECT customer_id,
           date_diff('day', CAST(lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS DATE),
                     CAST(ordered_at AS DATE)) AS gap_days
    FROM known
)
SELECT CAST(gap_days AS INTEGER) AS gap_days, count(*) AS pairs, count(DISTINCT customer_id) AS customers
FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days ORDER BY gap_days
""")

REACTIVATION_TARGETS = _q(f"""
, spans AS (
    SELECT *, CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS BIGINT) AS span,
           date_diff('day', CAST(last_purchase AS DATE), (SELECT CAST(max(ordered_at) AS DATE) FROM shop_orders)) AS away
    FROM per_customer
), usual AS (
    SELECT *, CASE WHEN orders > 1 THEN span ELSE (SELECT sum(span) FROM spans) END AS num,
           CASE WHEN orders > 1 THEN orders - 1 ELSE (SELECT sum(orders - 1) FROM spans) END AS den
    FROM spans
)
SELECT customer_id, orders, CAST(last_purchase AS DATE) AS last_purchase, CAST(away AS INTEGER) AS days_since,
       {exact('num', 'den', 0)} AS usual_interval, CAST(lifetime_value AS DECIMAL(38,2)) AS lifetime_value
FROM usual WHERE den > 0 AND away * den > num
""")

CUSTOMER_PROFILE = _q(f"""
, variety AS (
    SELECT k.customer_id, count(DISTINCT i.product_id) AS distinct_products
    FROM shop_items i JOIN known k USING (order_id) GROUP BY k.customer_id
)
SELECT c.customer_id, orders, CAST(lifetime_value AS DECIMAL(38,2)) AS lifetime_value,
       {exact('lifetime_value', 'orders')} AS average_ticket, first_purchase, last_purchase,
       CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS INTEGER) AS days,
       CASE WHEN orders = 1 THEN 'Cliente Único (1 compra)' WHEN orders = 2 THEN 'Cliente Recorrente (2 compras)'
            ELSE 'Cliente Fiel (3+ compras)' END AS segment,
       strftime(first_purchase, '%Y-%m') AS cohort, coalesce(distinct_products, 0) AS distinct_products
FROM per_customer c LEFT JOIN variety v USING (customer_id)
""")

_MATERIAL_CASE = ("CASE WHEN lower(product_name) LIKE '%prata%' THEN 'Prata 925' "
                  "WHEN lower(product_name) LIKE '%ouro%' THEN 'Banhado a Ouro' ELSE 'Outros' END")

CLASSIFY_MATERIAL = _q(f"SELECT product_id, product_name, {_MATERIAL_CASE} AS material FROM shop_products")

MATERIAL_MIX = _q(f"""
, sold AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue FROM shop_items GROUP BY product_id),
per_material AS (
    SELECT {_MATERIAL_CASE} AS material, count(*) AS products, coalesce(sum(s.units), 0) AS units,
           coalesce(sum(s.revenue), 0) AS revenue, coalesce(sum(p.stock), 0) AS stock
    FROM shop_products p LEFT JOIN sold s USING (product_id) GROUP BY 1
)
SELECT material, products, units, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {pct('units', 'sum(units) OVER ()')} AS units_percent,
       {exact('revenue * 100', 'sum(revenue) OVER ()', 2, 2)} AS revenue_percent, stock
FROM per_material
""")

CATEGORY_MONTHLY_SALES = _q(f"""
, cells AS (
    SELECT o.year_month, p.category, sum(i.quantity) AS units, count(DISTINCT i.order_id) AS orders,
           sum(i.line_total) AS revenue
    FROM shop_items i JOIN shop_orders o USING (order_id) JOIN shop_products p USING (product_id)
    WHERE p.category IS NOT NULL GROUP BY o.year_month, p.category
)
SELECT year_month, category, units, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {exact('revenue * 100', 'sum(revenue) OVER (PARTITION BY year_month)', 2, 2)} AS revenue_percent
FROM cells ORDER BY year_month, category
""")

RESTOCK_REPORT = _q(f"""
, last_day AS (SELECT CAST(max(ordered_at) AS DATE) AS d FROM shop_orders),
recent AS (
    SELECT i.product_id, sum(i.quantity) AS units_90d
    FROM shop_items i JOIN shop_orders o USING (order_id), last_day
    WHERE CAST(o.ordered_at AS DATE) >= last_day.d - INTERVAL 89 DAY GROUP BY i.product_id
)
SELECT p.product_id, p.product_name, {_MATERIAL_CASE} AS material, p.stock,
       coalesce(r.units_90d, 0) AS units_90d,
       CASE WHEN coalesce(r.units_90d, 0) > 0 AND p.stock IS NOT NULL
            THEN {exact('p.stock * 90', 'r.units_90d', 0, 0)} END AS days_of_cover
FROM shop_products p LEFT JOIN recent r USING (product_id) WHERE p.active = 1
""")

PRODUCT_PAIRS = _q(f"""
, baskets AS (SELECT DISTINCT order_id, product_id FROM shop_items WHERE product_id IS NOT NULL),
per_product_orders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
), total AS (SELECT count(DISTINCT order_id) AS t FROM shop_items)
SELECT product_a, product_b, orders,
       {pct('orders', 'total.t', places=4)} AS support_percent,
       {pct('orders', 'pa.n', places=4)} AS confidence_a_percent,
       {pct('orders', 'pb.n', places=4)} AS confidence_b_percent
FROM pairs CROSS JOIN total
JOIN per_product_orders pa ON pa.product_id = pairs.product_a
JOIN per_product_orders pb ON pb.product_id = pairs.product_b
""")

SALES_FACT = _q("""
SELECT i.order_id, o.ordered_at, o.year_month, o.weekday, o.customer_id, o.order_total, o.shipping,
       i.quantity, i.unit_price, i.line_total, p.product_name, p.category, p.brand
FROM shop_items i JOIN shop_orders o USING (order_id) JOIN shop_products p USING (product_id)
""")


DELETE_ORDERS = _q("""
, kept AS (SELECT order_id FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_removals))
SELECT k.order_id, count(i.order_id) AS lines
FROM kept k LEFT JOIN (SELECT order_id FROM shop_items
                       WHERE order_id NOT IN (SELECT order_id FROM order_removals)) i USING (order_id)
GROUP BY k.order_id
""")

DELETE_PRODUCTS = _q("""
, sold AS (SELECT DISTINCT product_id FROM shop_items),
requests AS (SELECT DISTINCT request_id, product_id FROM product_removals)
SELECT r.request_id, count(*) AS products,
       CASE WHEN count(s.product_id) > 0 THEN 'refused' ELSE 'removed' END AS status,
       count(s.product_id) AS blockers
FROM requests r LEFT JOIN sold s ON s.product_id = r.product_id
GROUP BY r.request_id
""")

EXPORT_LATENESS = f"""
WITH per_line AS (
    SELECT batch_id, line_no, count(*) AS copies, any_value(id) AS id, any_value(exported_at) AS exported_at,
           CAST({order_time('any_value(created_at)')} AS DATE) AS created_day
    FROM sales_export GROUP BY batch_id, line_no
)
SELECT batch_id, any_value(exported_at) AS exported_at, count(*) AS rows, count(DISTINCT id) AS orders,
       count(DISTINCT CASE WHEN date_diff('day', created_day, CAST(exported_at AS DATE)) >= 2 THEN id END)
           AS late_orders,
       CAST(max(date_diff('day', created_day, CAST(exported_at AS DATE))) AS INTEGER) AS max_delay_days,
       max(copies) AS copies
FROM per_line GROUP BY batch_id
"""

ORDER_CORRECTIONS = f"""
WITH file_headers AS (
    SELECT id AS order_id, batch_id, exported_at, {money('total')} AS total,
           {money('shipping_price')} AS shipping
    FROM (SELECT *, row_number() OVER (PARTITION BY id, batch_id ORDER BY line_no) AS rn FROM sales_export)
    WHERE rn = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at, batch_id) AS first_rank,
              row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, batch_id DESC) AS last_rank,
              count(*) OVER (PARTITION BY order_id) AS files,
              count(DISTINCT (total, shipping)) OVER (PARTITION BY order_id) AS versions
    FROM file_headers
)
SELECT f.order_id, f.files, f.batch_id AS first_batch_id, f.total AS first_total, f.shipping AS first_shipping,
       l.batch_id AS last_batch_id, l.total AS last_total, l.shipping AS last_shipping,
       CAST(l.total - f.total AS DECIMAL(11,2)) AS total_change
FROM ranked f JOIN ranked l ON f.order_id = l.order_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.versions > 1
"""

SHOP_ETL = _q(f"""
SELECT CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(shipping) AS DECIMAL(38,2)) AS shipping,
       {mean('order_total')} AS average_ticket, count(*) AS orders,
       (SELECT count(*) FROM shop_items) AS lines, (SELECT count(*) FROM shop_products) AS products,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM candidates c
                              WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)))
           AS orphan_ids
FROM shop_orders
""")

PUBLISH_VIEWS = """
SELECT * FROM (VALUES ('catalogo_produtos', 'table'), ('itens_vendidos', 'table'), ('pedidos', 'table'),
    ('vw_analise_cesta', 'view'), ('vw_analise_frete', 'view'), ('vw_fato_completa_powerbi', 'view'),
    ('vw_kpis_principais', 'view'), ('vw_performance_categorias', 'view'),
    ('vw_performance_dia_semana', 'view'), ('vw_segmentacao_clientes', 'view'),
    ('vw_top_produtos', 'view'), ('vw_vendas_mensais', 'view')) AS t(name, kind)
ORDER BY name
"""

_ITEM_KEYS = "(SELECT batch_id, line_no, order_id, product_id, quantity, unit_price FROM parsed_lines " \
             "WHERE product_id IN (SELECT product_id FROM shop_products))"

CONSTRAINT_VIOLATIONS = _q(f"""
, items_keyed AS {_ITEM_KEYS}
SELECT * FROM (VALUES
    ('products', 'product_id', 'primary_key',
     (SELECT coalesce(sum(n), 0) FROM (SELECT product_id, count(*) AS n FROM shop_products GROUP BY product_id)
      WHERE product_id IS NULL OR n > 1))
) AS t(table_name, column_name, rule, violations)
UNION ALL SELECT 'orders', 'order_id', 'primary_key',
    (SELECT coalesce(sum(n), 0) FROM (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id)
     WHERE order_id IS NULL OR n > 1)
UNION ALL SELECT 'items', 'item_id', 'primary_key',
    (SELECT coalesce(sum(n), 0) FROM (SELECT batch_id, line_no, count(*) AS n FROM items_keyed GROUP BY 1, 2)
     WHERE n > 1)
UNION ALL SELECT 'products', 'product_name', 'not_null', (SELECT count(*) FROM shop_products WHERE product_name IS NULL)
UNION ALL SELECT 'orders', 'ordered_at', 'not_null', (SELECT count(*) FROM shop_orders WHERE ordered_at IS NULL)
UNION ALL SELECT 'orders', 'order_total', 'not_null', (SELECT count(*) FROM shop_orders WHERE order_total IS NULL)
UNION ALL SELECT 'items', 'order_id', 'not_null', (SELECT count(*) FROM shop_items WHERE order_id IS NULL)
UNION ALL SELECT 'items', 'product_id', 'not_null', (SELECT count(*) FROM shop_items WHERE product_id IS NULL)
UNION ALL SELECT 'items', 'quantity', 'not_null', (SELECT count(*) FROM shop_items WHERE quantity IS NULL)
UNION ALL SELECT 'items', 'unit_price', 'not_null', (SELECT count(*) FROM shop_items WHERE unit_price IS NULL)
UNION ALL SELECT 'products', 'product_name', 'max_length', (SELECT count(*) FROM shop_products WHERE length(product_name) > 255)
UNION ALL SELECT 'products', 'category', 'max_length', (SELECT count(*) FROM shop_products WHERE length(category) > 100)
UNION ALL SELECT 'products', 'category_2', 'max_length', (SELECT count(*) FROM shop_products WHERE length(category_2) > 100)
UNION ALL SELECT 'products', 'category_3', 'max_length', (SELECT count(*) FROM shop_products WHERE length(category_3) > 100)
UNION ALL SELECT 'products', 'brand', 'max_length', (SELECT count(*) FROM shop_products WHERE length(brand) > 100)
UNION ALL SELECT 'orders', 'customer_id', 'max_length', (SELECT count(*) FROM shop_orders WHERE length(customer_id) > 50)
UNION ALL SELECT 'orders', 'year_month', 'max_length', (SELECT count(*) FROM shop_orders WHERE length(year_month) > 7)
UNION ALL SELECT 'orders', 'weekday', 'max_length', (SELECT count(*) FROM shop_orders WHERE length(weekday) > 20)
UNION ALL SELECT 'items', 'order_id', 'foreign_key',
    (SELECT count(*) FROM shop_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
UNION ALL SELECT 'items', 'product_id', 'foreign_key',
    (SELECT count(*) FROM shop_items WHERE product_id NOT IN (SELECT product_id FROM shop_products))
""")

_VIOLATION_ROWS = CONSTRAINT_VIOLATIONS[len(CLEAN_TABLES):].replace(", items_keyed AS", "items_keyed AS", 1)

WAREHOUSE_BUILD = CLEAN_TABLES + f"""
, {_VIOLATION_ROWS.split("SELECT * FROM (VALUES", 1)[0].strip()}
, rules AS (SELECT * FROM (VALUES{_VIOLATION_ROWS.split("SELECT * FROM (VALUES", 1)[1]})
SELECT c.table_name, c.row_count, coalesce(r.violations, 0) AS violations
FROM (SELECT 'products' AS table_name, (SELECT count(*) FROM shop_products) AS row_count
      UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders)
      UNION ALL SELECT 'items', (SELECT count(*) FROM shop_items)) c
LEFT JOIN (SELECT table_name, sum(violations) AS violations FROM rules GROUP BY table_name) r USING (table_name)
"""

_FILE_VERSIONS = f"""
WITH rows_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY id) AS copy_no
                   FROM sales_export) WHERE copy_no = 1
), versions AS (
    SELECT id AS order_id, batch_id, exported_at, {order_time('created_at')} AS ordered_at,
           {pseudonym('customer_name')} AS customer_id, {money('total')} AS order_total,
           {money('shipping_price')} AS shipping, lines
    FROM (SELECT *, row_number() OVER (PARTITION BY id, batch_id ORDER BY line_no) AS rn,
                 count(*) OVER (PARTITION BY id, batch_id) AS lines FROM rows_once)
    WHERE rn = 1
)
"""

INCREMENTAL_SALES_LOAD = _FILE_VERSIONS + """
SELECT order_id, ordered_at, customer_id, order_total, shipping, batch_id, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, batch_id DESC) AS rn
    FROM versions WHERE ordered_at IS NOT NULL AND order_total IS NOT NULL)
WHERE rn = 1
"""

STREAMING_DAILY_REVENUE = _q("""
SELECT CAST(ordered_at AS DATE) AS order_date, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(shipping) AS DECIMAL(38,2)) AS shipping
FROM shop_orders GROUP BY 1
""")

STREAMING_NEW_CUSTOMERS = _q("""
SELECT first_date, count(*) AS new_customers FROM (
    SELECT customer_id, CAST(min(ordered_at) AS DATE) AS first_date FROM known GROUP BY customer_id)
GROUP BY first_date
""")

_PSEUDONYMS = PSEUDONYMIZE_CUSTOMERS

_COMPONENTS = f"""
WITH RECURSIVE rows_hashed AS ({_PSEUDONYMS}),
edges AS (
    SELECT DISTINCT customer_id, contact FROM (
        SELECT customer_id, 'e:' || email_hash AS contact FROM rows_hashed WHERE email_hash <> 'nao_informado'
        UNION ALL SELECT customer_id, 'c:' || cgc_hash FROM rows_hashed WHERE cgc_hash <> 'nao_informado'
        UNION ALL SELECT customer_id, 'p:' || phone_hash FROM rows_hashed WHERE phone_hash <> 'nao_informado')
    WHERE customer_id <> 'nao_informado'
), nodes AS (
    SELECT DISTINCT customer_id FROM rows_hashed WHERE customer_id <> 'nao_informado'
), reach(customer_id, label) AS (
    SELECT customer_id, customer_id FROM nodes
    UNION
    SELECT b.customer_id, r.label
    FROM reach r JOIN edges a ON a.customer_id = r.customer_id JOIN edges b ON b.contact = a.contact
), persons AS (
    SELECT customer_id, min(label) AS person_id FROM reach GROUP BY customer_id
)
"""

CUSTOMER_IDENTITY_RESOLUTION = _COMPONENTS + """
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS person_size FROM persons
"""

RESOLVED_RETENTION_CHURN = "WITH RECURSIVE " + CLEAN_TABLES.strip()[len("WITH "):] + ", " + \
    _COMPONENTS.strip()[len("WITH RECURSIVE "):] + f"""
, per_person AS (
    SELECT p.person_id, count(*) AS orders FROM known o JOIN persons p USING (customer_id) GROUP BY p.person_id
), totals AS (SELECT count(*) AS persons, count(*) FILTER (WHERE orders >= 2) AS repeat_persons FROM per_person)
SELECT persons, repeat_persons, {pct('repeat_persons', 'persons')} AS retention_percent,
       CAST(100 - {pct('repeat_persons', 'persons')} AS DECIMAL(38,2)) AS churn_percent
FROM totals
"""

FREQUENT_PRODUCTS_SKETCH = _q("""
, units_per_product AS (SELECT product_id, sum(quantity) AS units FROM shop_items GROUP BY product_id)
SELECT product_id, CAST(units AS DOUBLE) AS units FROM units_per_product
WHERE units >= (SELECT sum(units) FROM units_per_product) * 0.01
""")

ORDER_LINE_GAP = _q("""
, per_order AS (
    SELECT o.order_id, o.year_month, o.order_total, sum(i.line_total) AS lines_total
    FROM shop_items i JOIN shop_orders o USING (order_id) GROUP BY o.order_id, o.year_month, o.order_total
)
SELECT year_month, count(*) AS orders, count(*) FILTER (WHERE order_total <> lines_total) AS orders_with_gap,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS order_revenue, CAST(sum(lines_total) AS DECIMAL(38,2)) AS line_revenue,
       CAST(sum(order_total - lines_total) AS DECIMAL(38,2)) AS gap
FROM per_order GROUP BY year_month ORDER BY year_month
""")

NET_MONTHLY_REVENUE = _q(r"""
, latest AS (SELECT order_id, lower(regexp_replace(arg_max(status, changed_at), '^\s+|\s+$', '', 'g')) AS status
             FROM order_status WHERE status IS NOT NULL GROUP BY order_id),
marked AS (SELECT o.*, coalesce(l.status, '') AS status FROM shop_orders o LEFT JOIN latest l USING (order_id))
SELECT year_month, count(*) AS orders, sum(order_total) AS revenue,
       count(*) FILTER (status = 'cancelado') AS cancelled_orders,
       coalesce(sum(order_total) FILTER (status = 'cancelado'), 0) AS cancelled_revenue,
       count(*) FILTER (status = 'devolvido') AS returned_orders,
       coalesce(sum(order_total) FILTER (status = 'devolvido'), 0) AS returned_revenue,
       coalesce(sum(order_total) FILTER (status NOT IN ('cancelado', 'devolvido')), 0) AS net_revenue
FROM marked GROUP BY year_month ORDER BY year_month
""")

PRODUCT_MARGINS = _q(f"""
, costs AS (SELECT DISTINCT product_id, valid_from, {money('unit_cost')} AS unit_cost FROM product_costs
            WHERE {money('unit_cost')} IS NOT NULL),
costed AS (SELECT i.*, c.unit_cost
           FROM (SELECT i.*, o.ordered_at FROM shop_items i JOIN shop_orders o USING (order_id)) i
           ASOF LEFT JOIN costs c ON i.product_id = c.product_id AND i.ordered_at >= c.valid_from),
sums AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue,
                count(*) FILTER (unit_cost IS NULL) AS uncosted_lines,
                coalesce(sum(line_total) FILTER (unit_cost IS NOT NULL), 0) AS costed_revenue,
                coalesce(sum(quantity * unit_cost), 0) AS cost
         FROM costed GROUP BY product_id)
SELECT product_id, product_name, units, revenue, uncosted_lines, costed_revenue, cost, costed_revenue - cost AS margin,
       {pct('costed_revenue - cost', 'costed_revenue', 2, 2)} AS margin_percent
FROM sums JOIN shop_products USING (product_id)
""")

PRODUCT_ABC_CLASSES = _q(f"""
, sold AS (SELECT p.product_id, p.stock, coalesce(sum(i.line_total), 0) AS revenue
           FROM shop_products p LEFT JOIN shop_items i ON p.product_id = i.product_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS reached, sum(revenue) OVER () AS total
           FROM sold WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, rank, revenue, {pct('reached', 'total', 2, 2)} AS cumulative_percent,
       CASE WHEN 5 * (reached - revenue) < 4 * total THEN 'A' WHEN 20 * (reached - revenue) < 19 * total THEN 'B'
            ELSE 'C' END AS abc_class, stock
FROM ranked
""")

PRODUCT_RECOMMENDATIONS = _q("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM shop_items),
pairs AS (SELECT a.product_id AS bought, b.product_id AS candidate, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 3),
own AS (SELECT DISTINCT customer_id, product_id FROM shop_items JOIN known USING (order_id)),
scores AS (SELECT customer_id, candidate AS product_id, sum(orders) AS score
           FROM own JOIN pairs ON own.product_id = pairs.bought
           WHERE candidate IN (SELECT product_id FROM shop_products WHERE active = 1)
             AND (customer_id, candidate) NOT IN (SELECT (customer_id, product_id) FROM own)
           GROUP BY 1, 2)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM scores QUALIFY rank <= 5
""")

MONTH_CLOSE_CHANGES = _FILE_VERSIONS + """
, valid AS (SELECT *, date_trunc('month', ordered_at) AS month FROM versions
            WHERE ordered_at IS NOT NULL AND order_total IS NOT NULL),
months AS (SELECT DISTINCT month AS closing FROM valid),
in_time AS (SELECT * FROM months JOIN valid ON CAST(exported_at AS DATE) <= closing + INTERVAL 1 MONTH
            QUALIFY row_number() OVER (PARTITION BY closing, order_id ORDER BY exported_at DESC, batch_id DESC) = 1),
newest AS (SELECT * FROM valid
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, batch_id DESC) = 1),
states AS (SELECT month, 1 AS closed, 0 AS now, order_total FROM in_time WHERE month = closing
           UNION ALL SELECT month, 0, 1, order_total FROM newest)
SELECT strftime(month, '%Y-%m') AS year_month, sum(closed) AS closed_orders, sum(closed * order_total) AS closed_revenue,
       sum(now) AS current_orders, sum(now * order_total) AS current_revenue,
       sum(now * order_total) - sum(closed * order_total) AS revenue_change
FROM states GROUP BY month ORDER BY month
"""

CUSTOMER_RFM_SCORES = _q("""
, spans AS (SELECT *, CAST(date_diff('day', CAST(last_purchase AS DATE), (SELECT CAST(max(ordered_at) AS DATE) FROM shop_orders)) AS INTEGER) AS days_since
            FROM per_customer)
SELECT customer_id, days_since, orders, lifetime_value,
       1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER () AS value_score
FROM spans
""")

DASHBOARD_CUBE = _q(f"""
, described AS (SELECT i.*, o.year_month, p.category, {_MATERIAL_CASE} AS material
                FROM shop_items i JOIN shop_orders o USING (order_id) JOIN shop_products p USING (product_id))
SELECT concat_ws(',', CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(material) = 0 THEN 'material' END) AS breakdown,
       year_month, category, material, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(line_total) AS revenue
FROM described GROUP BY CUBE (year_month, category, material) HAVING count(*) > 0
""")

IDLE_STOCK = _q(f"""
, today AS (SELECT CAST(max(ordered_at) AS DATE) AS d FROM shop_orders),
sold AS (SELECT product_id, CAST(max(ordered_at) AS DATE) AS last_sold FROM shop_items JOIN shop_orders USING (order_id) WHERE quantity > 0 GROUP BY 1),
cost AS (SELECT product_id, arg_max({money('unit_cost')}, valid_from) AS unit_cost FROM product_costs, today
         WHERE {money('unit_cost')} IS NOT NULL AND CAST(valid_from AS DATE) <= d GROUP BY 1)
SELECT p.product_id, p.product_name, p.stock, last_sold, unit_cost, p.stock * unit_cost AS stock_value
FROM shop_products p LEFT JOIN sold USING (product_id) LEFT JOIN cost USING (product_id), today
WHERE p.stock > 0 AND (last_sold IS NULL OR last_sold < d - 179)
""")

MONTHLY_PROFIT = _q(rf"""
, latest AS (SELECT order_id, lower(regexp_replace(arg_max(status, changed_at), '^\s+|\s+$', '', 'g')) AS status
             FROM order_status WHERE status IS NOT NULL GROUP BY order_id),
standing AS (SELECT o.*, coalesce(l.status, '') NOT IN ('cancelado', 'devolvido') AS stands FROM shop_orders o LEFT JOIN latest l USING (order_id)),
costs AS (SELECT DISTINCT product_id, valid_from, {money('unit_cost')} AS unit_cost FROM product_costs WHERE {money('unit_cost')} IS NOT NULL),
goods AS (SELECT i.year_month, sum(quantity * unit_cost) AS cost, count(*) FILTER (unit_cost IS NULL) AS uncosted
          FROM (SELECT i.*, s.ordered_at, s.year_month FROM shop_items i JOIN standing s USING (order_id) WHERE stands) i
          ASOF LEFT JOIN costs c ON i.product_id = c.product_id AND i.ordered_at >= c.valid_from GROUP BY 1),
monthly AS (SELECT year_month, coalesce(sum(order_total) FILTER (stands), 0) AS net FROM standing GROUP BY 1)
SELECT year_month, net AS net_revenue, coalesce(cost, 0) AS goods_cost, coalesce(uncosted, 0) AS uncosted_lines,
       net - coalesce(cost, 0) AS profit, {pct('net - coalesce(cost, 0)', 'net', 2, 2)} AS profit_percent
FROM monthly LEFT JOIN goods USING (year_month) ORDER BY year_month
""")


def _profile(table: str, rows: str, column: str, is_text: bool) -> str:
    missing = f"{pseudonym(column)} = 'nao_informado'" if is_text else f"{column} IS NULL"
    longest = f"max(length({column})) FILTER (NOT absent)" if is_text else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) FILTER (absent) AS missing,
       count(DISTINCT {column}) FILTER (NOT absent) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {rows} WHERE NOT ({missing}) GROUP BY {column})), 0) AS top_count,
       {longest} AS max_length FROM (SELECT *, {missing} AS absent FROM {rows})"""


EXPORT_PROFILE = ("WITH once AS (SELECT DISTINCT ON (batch_id, line_no) * FROM sales_export)" + " UNION ALL ".join(
    [_profile("sales_export", "once", f.name, f.dataType == StringType()) for f in SALES_EXPORT_SCHEMA]
    + [_profile("catalog_export", "catalog_export", f.name, f.dataType == StringType()) for f in CATALOG_EXPORT_SCHEMA]))

WAREHOUSE_REFRESH = f"""
SELECT strftime(ordered_at, '%Y-%m') AS year_month, count(*) AS orders, sum(order_total) AS revenue, coalesce(sum(shipping), 0) AS shipping,
       sum(lines) AS lines
FROM ({INCREMENTAL_SALES_LOAD}) WHERE order_id NOT IN (SELECT order_id FROM order_removals WHERE order_id IS NOT NULL) GROUP BY 1
"""
