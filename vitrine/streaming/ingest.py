"""Ingestion of export files as they land, with Structured Streaming.

The stream appends the parsed rows of every new file to a Parquet table. Its
checkpoint knows which files were read and the table's own log which output
counts, so every file is applied exactly once across stops and restarts. All
further tables are aggregations of these rows (`order_versions`, `daily`);
nothing depends on how files were grouped into micro-batches, nor on clocks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.calendar import parse_order_time
from vitrine.functions.money import parse_money
from vitrine.functions.text import pseudonym
from vitrine.sources.exports import SALES_EXPORT_SCHEMA

STORED_ROWS = """batch_id long, line_no int, exported_at timestamp_ntz, order_id long, ordered_at timestamp_ntz,
customer_id string, order_total decimal(10,2), shipping decimal(10,2), product_id long, quantity int, unit_price decimal(10,2)"""


def parsed_rows(sales: DataFrame) -> DataFrame:
    """Export rows as they are stored: parsed, and without personal data."""
    return sales.select(
        "batch_id", "line_no", "exported_at", F.col("id").alias("order_id"),
        parse_order_time(F.col("created_at")).alias("ordered_at"), pseudonym(F.col("customer_name")).alias("customer_id"),
        parse_money(F.col("total")).alias("order_total"), parse_money(F.col("shipping_price")).alias("shipping"),
        "product_id", "quantity", parse_money(F.col("item_price")).alias("unit_price"))


def stream_exports(spark: SparkSession, landing: str, store: str, files_per_batch: int = 400,
                   recursive: bool = False) -> None:
    """Apply every export file available in `landing`, a folder or a pattern of
    paths, to the store, then stop.

    `store` is a folder for this stream alone; it holds the rows and the
    stream's checkpoint. Calling it again later picks up only files that
    arrived since. With `recursive`, files in sub-folders are read too and
    folder names are not taken as partition values.
    """
    files = (spark.readStream.schema(SALES_EXPORT_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .option("maxFileAge", "36500d")  # a file counts however far behind its time is
             .option("recursiveFileLookup", str(recursive).lower())
             .parquet(landing))
    query = (parsed_rows(files).writeStream.format("parquet")
             .option("path", f"{store.rstrip('/')}/rows").option("compression", "zstd")
             .option("checkpointLocation", f"{store.rstrip('/')}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """All rows applied to the store so far; none while nothing has landed."""
    try:
        return spark.read.schema(STORED_ROWS).parquet(f"{store.rstrip('/')}/rows")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED_ROWS)
