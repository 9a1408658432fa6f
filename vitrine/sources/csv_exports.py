"""Sales and catalog exports delivered as headed CSV files.

The shop's sales exports come as comma-separated UTF-8 or as
semicolon-separated Latin-1. The header line of each file tells its delimiter
and its columns; the delimiter tells the encoding, since Latin-1 text can look
like valid UTF-8. Files are then read in one pass per kind of header with every
column as text, under the export's own headers mapped to the model's names.

The folder or name of a file carries `batch_id=N` and `exported_at=` followed by
14 digits (year to second); without the latter the file's own time counts. A
row's line number is its position in its export (the header is line 1), counted
on through the files of an export that came in several, in the order of their
paths. Large files are read in blocks by several tasks, unless a field of
theirs holds a line break; a block is read in order, so a row's position is its
monotonically increasing id minus the smallest id of its block, after the rows
of the blocks before.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.operators.cleaning import rename_columns, select_present
from vitrine.session import dealt_by, written
from vitrine.sources.exports import (
    CATALOG_EXPORT_SCHEMA, OPTIONAL_CATALOG, OPTIONAL_SALES, SALES_EXPORT_SCHEMA, complete, require_columns,
)

# Export headers in file order, and the model's names for them.
EXPORT_HEADERS = (
    ("id", "id"),
    ("created_at", "created_at"),
    ("total", "total"),
    ("Order Shippings__price", "shipping_price"),
    ("customers__via__customer_id__name", "customer_name"),
    ("customers__via__customer_id__email", "customer_email"),
    ("customers__via__customer_id__cgc", "customer_cgc"),
    ("customers__via__customer_id__phone", "customer_phone"),
    ("Order Addresses__receiver", "receiver"),
    ("Order Addresses__street", "street"),
    ("Order Addresses__number", "street_number"),
    ("Order Addresses__zipcode", "zipcode"),
    ("Products__id", "product_id"),
    ("Order Items__quantity", "quantity"),
    ("Order Items__price", "item_price"),
)

DIALECTS = {"comma": (",", "UTF-8"), "semicolon": (";", "ISO-8859-1")}

TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "columnPruning": "false",  # a line with too few fields fails whichever columns are wanted
}


def detect_dialects(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under root: path, delimiter, encoding, header line and
    whether fields hold line breaks (a line that opens or closes a quoted field
    has an odd number of quotes).

    Comma files that are not valid UTF-8 are read as Latin-1 too.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = (spark.read.option("recursiveFileLookup", "true").text(root)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_pos"), "value"))
    # Aggregating into sets keeps Spark from sorting all lines by their file.
    per_file = lines.groupBy("path").agg(
        F.collect_set(F.is_valid_utf8("value")).alias("_utf8"),
        F.min_by("value", F.struct("_block", "_pos")).alias("header"),
        F.collect_set(quotes % 2 != 0).alias("_breaks"),
    ).select("path", "header", F.array_contains("_breaks", True).alias("breaks"), (~F.array_contains("_utf8", False)).alias("_utf8"))
    semicolon = F.col("header").contains(";")
    return per_file.select(
        "path", "header", "breaks",
        F.when(semicolon, F.lit(";")).otherwise(F.lit(",")).alias("sep"),
        F.when(semicolon | ~F.col("_utf8"), F.lit("ISO-8859-1")).otherwise(F.lit("UTF-8")).alias("encoding"),
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds line_no to rows that hold their `batch_id`, their file's `_path` and
    where in it their `_block` starts."""
    rows = written(rows.withColumn("_pos", F.monotonically_increasing_id()), "numbered-rows")  # columns hold the repeated paths once
    blocks = rows.groupBy("batch_id", "_path", "_block").agg(F.min("_pos").alias("_start"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("batch_id").orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_start") + 2).alias("_shift"))
    return rows.join(F.broadcast(blocks), ["_path", "_block"]).withColumn("line_no", F.col("_pos") + F.col("_shift"))


def _read_kinds(spark: SparkSession, root: str) -> Iterator[tuple[DataFrame, list[str], str]]:
    """The files under root, one kind of header after the other: their rows as
    text, with _path, _block and _written of the file; the headers; and a path."""
    kinds: dict[tuple[str, str, str, bool], list[str]] = {}
    for f in detect_dialects(spark, root).collect():
        kinds.setdefault((f.sep, f.encoding, f.header, f.breaks), []).append(f.path)
    for (sep, encoding, header, breaks), paths in sorted(kinds.items()):
        headers = [name.strip().strip('"') for name in header.removeprefix("\ufeff").split(sep)]
        df = (spark.read.schema(StructType([StructField(h, StringType()) for h in headers])).options(**TEXT_OPTIONS)
              .option("sep", sep).option("encoding", encoding).option("multiLine", breaks).csv(paths))
        yield df.select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                        F.col("_metadata.file_modification_time").alias("_written"), "*"), headers, paths[0]


def _batch_id() -> Column:
    return F.regexp_extract("_path", r"batch_id=(\d+)", 1).cast("long")


def read_export_csv(spark: SparkSession, root: str, wanted: tuple[str, ...] = tuple(SALES_EXPORT_SCHEMA.names)) -> DataFrame:
    """Every CSV export file under root as raw text columns, those `wanted`, with
    batch_id, line_no and exported_at.

    A file without a required column is refused; optional columns that a file
    lacks hold their default (shipping 0, personal data NULL).
    """
    rows, names = None, [name for _, name in EXPORT_HEADERS if name in wanted]
    for df, headers, path in _read_kinds(spark, root):
        require_columns(headers, [h for h, name in EXPORT_HEADERS if name not in OPTIONAL_SALES], path)
        df = rename_columns(df, dict(EXPORT_HEADERS))
        part = df.select("_path", "_block", "_written", *[
            F.col(name) if name in df.columns else F.lit(OPTIONAL_SALES[name]).cast("string").alias(name)
            for name in names])
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise ValueError(f"no export files under {root}")
    stamp = F.regexp_replace("_path", r"^.*exported_at=(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3 $4:$5:$6")
    rows = rows.withColumns({
        "batch_id": _batch_id(),
        "exported_at": F.coalesce(stamp.try_cast("timestamp_ntz"), F.col("_written").cast("timestamp_ntz")),
    })
    return _numbered(rows).select("batch_id", F.col("line_no").cast("int").alias("line_no"), "exported_at", *names)


def read_sales_csv(spark: SparkSession, root: str, wanted: tuple[str, ...] = tuple(SALES_EXPORT_SCHEMA.names)) -> DataFrame:
    """The CSV sales exports under root, typed like the Parquet export; numbers
    that do not parse are NULL, and the cleaning job quarantines their rows."""
    raw = read_export_csv(spark, root, wanted)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SALES_EXPORT_SCHEMA if f.name in raw.columns])


def write_export_csv(rows: DataFrame, root: str, dialect: str, without: tuple[str, ...] = (), compression: str = "none") -> None:
    """Write export rows as one headed CSV file per batch_id, in a folder named
    for it and for exported_at, rows in line_no order, NULL and empty text as
    empty fields; copies of a row, by batch_id and line_no, once. `without` names
    columns to leave out. A compressed file is read by one task."""
    sep, encoding = DIALECTS[dialect]
    # Numbers, so that the order below is the one that writing into folders asks for: rows are sorted once.
    text = dealt_by(rows, "batch_id").select(
        "batch_id", F.date_format("exported_at", "yyyyMMddHHmmss").try_cast("long").alias("exported_at"), "line_no",
        *[F.col(name).cast("string").alias(header) for header, name in EXPORT_HEADERS if name not in without])
    place = ["batch_id", "exported_at", "line_no"]
    ordered = text.dropDuplicates(place).sortWithinPartitions(*place).drop("line_no")
    (ordered.write.mode("append").partitionBy("batch_id", "exported_at")
     .option("header", "true").option("sep", sep).option("encoding", encoding)
     .option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("lineSep", "\n").option("compression", compression)
     .csv(root))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog export as comma-separated UTF-8 CSV, typed like the Parquet
    export, with line_no the row's position in the export (header is line 1).
    Optional columns that the file lacks hold their default."""
    breaks = detect_dialects(spark, path).agg(F.bool_or("breaks")).first()[0]  # else tasks read blocks of the file
    raw = (spark.read.options(**TEXT_OPTIONS).option("sep", ",").option("encoding", "UTF-8")
           .option("multiLine", bool(breaks)).option("inferSchema", "false").csv(path))
    rows = _numbered(raw.select(F.lit(0).alias("batch_id"), F.col("_metadata.file_block_start").alias("_block"),
                                F.col("_metadata.file_path").alias("_path"), "*"))
    typed = rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                          for f in CATALOG_EXPORT_SCHEMA if f.name in rows.columns])
    return complete(typed, CATALOG_EXPORT_SCHEMA, OPTIONAL_CATALOG, path)


#: The headers that the shop's reports need, in the order of their table.
WANTED_HEADERS = (
    "id", "created_at", "total", "Order Shippings__price", "customers__via__customer_id__name",
    "Products__id", "Order Items__quantity", "Order Items__price",
)


def load_wanted_columns(spark: SparkSession, root: str, out: str, wanted: tuple[str, ...] = WANTED_HEADERS) -> DataFrame:
    """Write the wanted columns of all export files under root as one table at
    `out`, NULL where a file lacks them, and tell what each file lacked or brought.

    Returns batch_id, header, state (kept, missing or ignored) and filled, the
    file's rows with text in that column. The order of columns does not matter.
    """
    table, found = None, None
    for df, headers, _ in _read_kinds(spark, root):
        part = select_present(df.withColumn("batch_id", _batch_id()), ("batch_id", *wanted))
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
        cells = [F.struct(F.lit(h).alias("header"), F.lit("kept" if h in wanted else "ignored").alias("state"), F.count_if(F.col(f"`{h}`") != "").alias("filled"))
                 for h in headers]
        cells += [F.struct(F.lit(h).alias("header"), F.lit("missing").alias("state"), F.lit(0).cast("long").alias("filled")) for h in wanted if h not in headers]
        files = df.groupBy(_batch_id().alias("batch_id")).agg(F.array(*cells).alias("cells")).select("batch_id", F.inline("cells"))
        found = files if found is None else found.unionByName(files)
    if table is None:
        raise ValueError(f"no export files under {root}")
    absent = {h: F.lit(None).cast("string") for h in wanted if h not in table.columns}
    table.withColumns(absent).select("batch_id", *[f"`{h}`" for h in wanted]).write.parquet(out)
    return found
