"""Cleaning: raw export rows to pseudonymized orders, lines and products.

File order of export rows is (exported_at, batch_id, line_no). An order's
header is its first row in file order; its lines are its rows in the file of
that first row, copies of one (batch_id, line_no) counted once.

All of it is one shuffle of the export by order id: one aggregation gathers
each order's distinct rows, and the order header, the candidate lines and
the rejects are all read off that per-order table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import parse_order_time, with_calendar
from vitrine.functions.money import parse_money
from vitrine.functions.text import is_missing_token, pseudonym
from vitrine.session import checkpointed
from vitrine.sources.exports import PERSONAL_COLUMNS

FILE_ORDER = ("exported_at", "batch_id", "line_no")
HEADER_FIELDS = ("created_at", "total", "shipping_price", "customer_name")
LINE_FIELDS = ("product_id", "quantity", "item_price")
# Fields of an export row kept per order, file order first so that the
# smallest row of an order is its first row.
ROW_FIELDS = FILE_ORDER + HEADER_FIELDS + LINE_FIELDS

ORDER_COLUMNS = (
    "order_id", "ordered_at", "customer_id", "order_total", "shipping",
    "year_month", "weekday", "month", "year", "quarter",
)
ITEM_COLUMNS = ("item_id", "order_id", "product_id", "quantity", "unit_price", "line_total")
PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "category_2", "category_3",
    "brand", "stock", "active",
)

# Reasons for quarantined export rows, in the order they are tested.
REJECT_REASONS = (
    "bad_created_at", "bad_total", "missing_product", "bad_quantity", "bad_price",
    "order_rejected",
)


# Export headers of the sales and catalog exports and the model's names for them.
SALES_RENAMES = {
    "id": "order_id", "created_at": "ordered_at", "total": "order_total",
    "Order Shippings__price": "shipping", "customers__via__customer_id__name": "customer_id",
    "Products__id": "product_id", "Order Items__quantity": "quantity", "Order Items__price": "unit_price",
}
CATALOG_RENAMES = {
    "product_id": "product_id", "name": "product_name", "category_1": "category",
    "category_2": "category_2", "category_3": "category_3", "brand": "brand", "stock": "stock",
    "active": "active",
}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the mapped columns that are present; absent ones are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and k != v})


def select_present(df: DataFrame, wanted: tuple[str, ...] | list[str]) -> DataFrame:
    """Project the wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in wanted if c in df.columns])


@dataclass(frozen=True)
class ShopTables:
    """The clean star schema.

    `order_lines`, when present, holds the same rows as `items` with the
    order's columns already attached (ordered_at, customer_id, order_total,
    shipping and the calendar columns), so reports that need both need no
    join of lines to orders.
    """

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    order_lines: DataFrame | None = None


def order_groups(sales: DataFrame) -> DataFrame:
    """One row per order id: its distinct export rows (`_rows`), its first row
    in file order (`_header`) and whether that header makes a valid order.

    The rows are gathered with collect_set, whose map-side combine drops
    copies of a row before the shuffle, so a row loaded many times costs one
    row per task however often it was copied; an order's distinct rows are
    its lines times the files it appears in, a small bounded set.
    """
    groups = sales.groupBy("id").agg(F.collect_set(F.struct(*ROW_FIELDS)).alias("_rows"))
    return _with_validity(groups.withColumn("_header", F.array_min("_rows")))


def order_headers(sales: DataFrame) -> DataFrame:
    """One row per order id with its first row in file order (`_header`) and
    whether that header makes a valid order, for reports that need no lines.

    A min aggregation combines map-side, so neither copies nor a large
    order ever gather in one task, and only the header columns are read.
    """
    first = sales.groupBy("id").agg(F.min(F.struct(*FILE_ORDER, *HEADER_FIELDS)).alias("_header"))
    return _with_validity(first)


def _with_validity(groups: DataFrame) -> DataFrame:
    h = F.col("_header")
    return (
        groups.withColumn("_ordered_at", parse_order_time(h["created_at"]))
        .withColumn("_order_total", parse_money(h["total"]))
        .withColumn("_valid", F.col("_ordered_at").isNotNull() & F.col("_order_total").isNotNull())
    )


def first_file_rows(groups: DataFrame) -> DataFrame:
    """Each order's distinct rows in the file of its first row, with the
    order's header fields and whether the row is the header itself."""
    first_file = F.filter("_rows", lambda r: r["batch_id"] == F.col("_header")["batch_id"])
    rows = groups.select("id", "_header", "_ordered_at", "_order_total", "_valid",
                         F.explode(first_file).alias("_r"))
    return rows.select(
        "id", "_header", "_ordered_at", "_order_total", "_valid",
        *[F.col("_r")[f].alias(f) for f in ROW_FIELDS],
        (F.col("_r")["line_no"] == F.col("_header")["line_no"]).alias("_is_header"),
    )


def _order_columns() -> list[Column]:
    h = F.col("_header")
    return [
        F.col("id").alias("order_id"),
        F.col("_ordered_at").alias("ordered_at"),
        pseudonym(h["customer_name"]).alias("customer_id"),
        F.col("_order_total").alias("order_total"),
        parse_money(h["shipping_price"]).alias("shipping"),
    ]


def orders_from_groups(groups: DataFrame) -> DataFrame:
    """One clean order per id whose header is valid, with calendar columns;
    `groups` comes from order_groups or order_headers."""
    headers = groups.where(F.col("_valid")).select(*_order_columns())
    return with_calendar(headers).select(*ORDER_COLUMNS)


def candidate_lines(rows: DataFrame) -> DataFrame:
    """First-file rows of kept orders, one per (batch_id, line_no)."""
    return rows.where(F.col("_valid"))


def parsed_lines(candidates: DataFrame) -> DataFrame:
    """Candidate lines with a product, a quantity and a parseable unit price."""
    return (
        candidates.select(
            "batch_id", "line_no",
            F.col("id").alias("order_id"), "product_id", "quantity",
            parse_money(F.col("item_price")).alias("unit_price"),
        )
        .where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
               & F.col("unit_price").isNotNull())
    )


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times price; NULL when it does not fit the column."""
    return (quantity * unit_price).try_cast("decimal(10,2)")


def heavy_products(sold: DataFrame) -> DataFrame:
    """product_id and parts of the products whose lines would fill more than a
    quarter of an even task: into so many parts they are cut.

    sold: any table with a row per line. With P shuffle partitions at most 4 P
    products can be heavy, so the result is small however large the catalog.
    """
    share = 4 * int(sold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = sold.groupBy("product_id").agg(F.count("*").alias("_lines")).where(F.col("product_id").isNotNull())
    parts = F.ceil(F.col("_lines") * share / lines.agg(F.sum("_lines")).scalar())
    return lines.select("product_id", parts.cast("int").alias("_parts")).where(F.col("_parts") > 1)


def match_products(lines: DataFrame, products: DataFrame, order_id: str, how: str, sold: DataFrame | None = None) -> DataFrame:
    """Join lines to products on product_id, so that no task gets many more
    lines than others, whatever share one product has.

    The lines of heavy products are dealt to parts by order id, and only those
    products are repeated for each part. They are found by counting `sold`, a
    table with about the same lines that is cheaper to read, or the lines.
    """
    heavy = F.broadcast(heavy_products(lines if sold is None else sold))
    # Never NULL, so no filter on it reaches the export's scan, which other branches of a report share.
    part = F.coalesce(F.pmod(F.xxhash64(order_id), F.col("_parts")).cast("int"), F.lit(0))
    every = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1))
    dealt = lines.join(heavy, "product_id", "left").withColumn("_part", part).drop("_parts")
    copies = products.join(heavy, "product_id", "left").withColumn("_part", every).drop("_parts")
    return dealt.join(copies, ["product_id", "_part"], how).drop("_part")


#: So many product ids are broadcast at most, about a megabyte.
MOST_BROADCAST_IDS = 100_000


def missing_products(sold: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct product ids of `sold` that the catalog lacks, NULL included,
    materialized. Ids are made distinct before they meet the catalog."""
    return checkpointed(sold.select("product_id").distinct().join(products.select("product_id"), "product_id", "left_anti"))


def catalogued_lines(lines: DataFrame, missing: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of catalogued products. The ids that the catalog lacks are few as a
    rule, so lines are held against those; else they meet the catalog."""
    if missing.count() <= MOST_BROADCAST_IDS:
        return lines.join(F.broadcast(missing), "product_id", "left_anti")
    return match_products(lines, products.select("product_id"), "order_id", "left_semi")


def item_offsets(sales: DataFrame) -> DataFrame:
    """Per export file, the item id offset: the sum of the largest line numbers
    of all files with a smaller batch_id. One row per file, so small."""
    per_file = sales.groupBy("batch_id").agg(F.max("line_no").cast("long").alias("_max_line"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(
        "batch_id", F.coalesce(F.sum("_max_line").over(before), F.lit(0)).alias("_offset"),
    )


def with_item_id(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """item_id = file offset + line number: unique, positive and the same on every run.

    Lines within a file have distinct line numbers and files get disjoint
    ranges, so no global sort or single-task numbering is needed.
    """
    joined = lines.join(F.broadcast(offsets), "batch_id", "left")
    return joined.withColumn("item_id", F.col("_offset") + F.col("line_no")).drop("_offset")


def clean_products(catalog: DataFrame) -> DataFrame:
    """Complete catalog rows only, the first row (smallest line_no) per product id."""
    name = F.col("name")
    complete = catalog.where(
        F.col("product_id").isNotNull() & name.isNotNull() & (name != "") & ~is_missing_token(name)
    )
    first = complete.groupBy("product_id").agg(
        F.min(F.struct("line_no", "name", "category_1", "category_2", "category_3",
                       "brand", "stock", "active")).alias("r")
    )
    return first.select(
        "product_id",
        F.col("r.name").alias("product_name"),
        F.col("r.category_1").alias("category"),
        F.col("r.category_2").alias("category_2"),
        F.col("r.category_3").alias("category_3"),
        F.col("r.brand").alias("brand"),
        F.col("r.stock").alias("stock"),
        F.col("r.active").alias("active"),
    )


def items_from_rows(rows: DataFrame, products: DataFrame, missing: DataFrame,
                    offsets: DataFrame | None = None) -> DataFrame:
    """Clean lines of kept orders, limited to catalogued products.

    Without `offsets` the lines carry no item_id; reports do not need it.
    """
    lines = catalogued_lines(parsed_lines(candidate_lines(rows)), missing, products)
    lines = lines.withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))
    if offsets is None:
        return lines.select(*[c for c in ITEM_COLUMNS if c != "item_id"])
    return with_item_id(lines, offsets).select(*ITEM_COLUMNS)


ORDER_LINE_COLUMNS = (
    "order_id", "product_id", "quantity", "unit_price", "line_total",
    "ordered_at", "customer_id", "order_total", "shipping", "year_month", "weekday", "month", "year", "quarter",
)


def sold_lines_from_rows(rows: DataFrame) -> DataFrame:
    """Complete lines with their order's columns, read off the same first-file
    rows, whether or not the catalog has their product."""
    candidates = candidate_lines(rows).select("product_id", "quantity", "item_price", *_order_columns())
    complete = (
        candidates.withColumn("unit_price", parse_money(F.col("item_price")))
        .where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
               & F.col("unit_price").isNotNull())
        .withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))
    )
    return with_calendar(complete).select(*ORDER_LINE_COLUMNS)


def sold_tables(sales: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean orders, their sold lines and the clean catalog, for reports that add
    lines up per product, or take over the product's columns, and so meet the
    catalog only once."""
    groups = order_groups(sales)
    return orders_from_groups(groups), sold_lines_from_rows(first_file_rows(groups)), clean_products(catalog)


def clean_orders(sales: DataFrame) -> DataFrame:
    return orders_from_groups(order_headers(sales))


def clean_items(sales: DataFrame, catalog: DataFrame, item_ids: bool = True) -> DataFrame:
    offsets, products = item_offsets(sales) if item_ids else None, clean_products(catalog)
    return items_from_rows(first_file_rows(order_groups(sales)), products, missing_products(sales, products), offsets)


def clean_tables(sales: DataFrame, catalog: DataFrame, item_ids: bool = False) -> ShopTables:
    """The three clean tables from the two exports.

    Orders and lines come from the same per-order aggregation, so a report
    that reads both shuffles the export once.
    """
    groups = order_groups(sales)
    rows = first_file_rows(groups)
    products = clean_products(catalog)
    missing = missing_products(sales, products)
    offsets = item_offsets(sales) if item_ids else None
    return ShopTables(
        orders=orders_from_groups(groups),
        items=items_from_rows(rows, products, missing, offsets),
        products=products,
        order_lines=catalogued_lines(sold_lines_from_rows(rows), missing, products),
    )


def pseudonymize(sales: DataFrame, columns: tuple[str, ...] = PERSONAL_COLUMNS,
                 names: tuple[str, ...] | None = None, keep_copies: bool = False) -> DataFrame:
    """One row per distinct (batch_id, line_no) with the personal columns hashed.

    With `keep_copies`, rows loaded twice stay, which saves a shuffle of the export.
    """
    names = names or (
        "customer_id", "email_hash", "cgc_hash", "phone_hash",
        "receiver_hash", "street_hash", "number_hash", "zipcode_hash",
    )
    rows = sales if keep_copies else sales.dropDuplicates(["batch_id", "line_no"])
    return rows.select("batch_id", "line_no",
                       *[pseudonym(F.col(c)).alias(n) for c, n in zip(columns, names)])


def rejects_from_rows(rows: DataFrame) -> DataFrame:
    """Rows of an order's first file that cannot become a valid order or line."""
    h = F.col("_header")
    is_header = F.col("_is_header")
    tests = (
        is_header & parse_order_time(h["created_at"]).isNull(),
        is_header & parse_money(h["total"]).isNull(),
        F.col("product_id").isNull(),
        F.col("quantity").isNull(),
        parse_money(F.col("item_price")).isNull(),
        ~F.col("_valid"),
    )
    reason = F.when(tests[0], F.lit(REJECT_REASONS[0]))
    for test, label in zip(tests[1:], REJECT_REASONS[1:]):
        reason = reason.when(test, F.lit(label))
    return (
        rows.select("batch_id", "line_no", F.col("id").alias("order_id"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def sales_export_rejects(sales: DataFrame) -> DataFrame:
    return rejects_from_rows(first_file_rows(order_groups(sales)))


def orphan_product_ids(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct product ids on kept orders' candidate lines missing from the clean
    catalog (NULL included), with their line and order counts."""
    candidates = candidate_lines(first_file_rows(order_groups(sales)))
    per_product = (candidates.groupBy("product_id", "id").agg(F.count("*").alias("_lines"))
                   .groupBy("product_id").agg(F.sum("_lines").alias("lines"), F.count("*").alias("orders")))
    return per_product.join(clean_products(catalog).select("product_id"), "product_id", "left_anti")
