"""Writing and loading the clean and warehouse tables.

Tables are Parquet. The warehouse's are sorted, orders within folders by year,
so that filters skip folders, files and parts of files. Clean tables are also exported as headed,
semicolon-separated UTF-8 CSV, the format the shop's database import expects;
no job reads its tables back from there, since CSV cannot tell empty text from
NULL.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

PRODUCTS_SCHEMA = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("category_2", StringType()),
    StructField("category_3", StringType()),
    StructField("brand", StringType()),
    StructField("stock", IntegerType()),
    StructField("active", IntegerType()),
])
CLEAN_ORDERS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("ordered_at", TimestampNTZType()),
    StructField("customer_id", StringType()),
    StructField("order_total", DecimalType(10, 2)),
    StructField("shipping", DecimalType(10, 2)),
])
CLEAN_ITEMS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DecimalType(10, 2)),
])
ORDERS_SCHEMA = StructType(CLEAN_ORDERS_SCHEMA.fields + [
    StructField("year_month", StringType()),
    StructField("weekday", StringType()),
    StructField("month", IntegerType()),
    StructField("year", IntegerType()),
    StructField("quarter", IntegerType()),
])
ITEMS_SCHEMA = StructType([StructField("item_id", LongType())] + CLEAN_ITEMS_SCHEMA.fields + [
    StructField("line_total", DecimalType(10, 2)),
])

REJECTS_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("order_id", LongType()),
    StructField("reason", StringType()),
])

# Values for columns that an input lacks entirely; NULLs in present columns stay.
DEFAULTS = {"stock": 0, "active": 1, "shipping": 0, "quantity": 1}

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}


def write_clean_csv(tables: dict[str, DataFrame], out_dir: str, compression: str = "none") -> dict[str, str]:
    """Overwrite each table as headed semicolon UTF-8 CSV under out_dir/name."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").options(**CSV_OPTIONS, compression=compression).csv(path)
        paths[name] = path
    return paths


def read_clean_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a clean CSV table with a fixed schema; bad values fail loudly."""
    opts = dict(CSV_OPTIONS)
    opts.pop("emptyValue")
    opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).csv(path)


def apply_defaults(df: DataFrame, defaults: dict = DEFAULTS) -> DataFrame:
    """Add the columns that are absent with their default; present columns keep NULLs."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


@dataclass(frozen=True)
class Layout:
    """How a table's files are laid out: in a folder per value of the `folders`
    columns, rows sorted by `order`, with Bloom filters for the `lookups`.

    Rows are dealt to files in sorted ranges, so the statistics of files, row
    groups and pages skip what a filter on `order` does not want, and the
    filters skip row groups without a wanted id.
    """

    order: tuple[str, ...]
    folders: tuple[str, ...] = ()
    lookups: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        columns = self.folders + self.order
        sorted_rows = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
        writer = sorted_rows.write.mode("overwrite").option("maxRecordsPerFile", MOST_RECORDS)
        for column in self.lookups:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        (writer.partitionBy(*self.folders) if self.folders else writer).parquet(path)


#: Rows of one file at most, some hundred megabytes.
MOST_RECORDS = 10_000_000

#: The warehouse tables: orders by time, lines beside those of their order.
WAREHOUSE_LAYOUT = {
    "orders": Layout(("ordered_at",), folders=("year",), lookups=("customer_id", "order_id")),
    "items": Layout(("order_id",), lookups=("product_id",)),
    "products": Layout(("category", "active", "product_id")),
}

#: Columns that reports and look-ups filter the warehouse by.
FILTERED_COLUMNS = {
    "orders": ("ordered_at", "customer_id", "year_month"),
    "items": ("order_id", "product_id"),
    "products": ("category", "active"),
}


def write_parquet_tables(tables: dict[str, DataFrame], out_dir: str,
                         partition_by: dict[str, list[str]] | None = None,
                         layouts: dict[str, Layout] | None = None) -> dict[str, DataFrame]:
    """Write each table as Parquet, by its layout if it has one, and return
    DataFrames that read the written files."""
    partition_by = partition_by or {}
    spark = next(iter(tables.values())).sparkSession
    written = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        if name in (layouts or {}):
            layouts[name].write(df, path)
        else:
            writer = df.write.mode("overwrite")
            if partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(path)
        written[name] = spark.read.parquet(path).select(*df.columns)
    return written


def filter_cost(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """How much of a written table a filter has to read: for each column that is
    filtered by, the rows with its largest value and the rows of the files whose
    least and largest values do not rule that value out."""
    found = None
    for table, columns in FILTERED_COLUMNS.items():
        rows = spark.read.parquet(os.path.join(warehouse_dir, table))
        for column in columns:
            wanted = rows.agg(F.max(column)).scalar()
            files = rows.groupBy("_metadata.file_path").agg(
                F.count("*").alias("n"), F.count_if(F.col(column) == wanted).alias("matching"), (F.max(column) == wanted).alias("read"))
            total = lambda value: F.coalesce(F.sum(value), F.lit(0))
            part = files.agg(total("n").alias("total_rows"), total("matching").alias("matching_rows"), total(F.when(F.col("read"), F.col("n"))).alias("read_rows"))
            part = part.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
            found = part if found is None else found.unionByName(part)
    return found
