"""Command line: run the shop's jobs on folders.

  python -m vitrine etl INPUT_DIR OUTPUT_DIR
      Clean the raw exports in INPUT_DIR and write orders, items, products
      and rejects as Parquet and CSV under OUTPUT_DIR; print the run's totals.
  python -m vitrine etl-csv SALES_DIR CATALOG_FILE OUTPUT_DIR
      The same for exports delivered as CSV files.
  python -m vitrine warehouse CLEAN_DIR WAREHOUSE_DIR
      Load the tables that `etl` wrote, check constraints, write the Parquet warehouse
      and publish its tables and views; print one row per table.
  python -m vitrine report NAME INPUT_DIR [OUTPUT_DIR]
      Run one report job over the raw exports; print it, or write it as
      Parquet under OUTPUT_DIR.
"""

from __future__ import annotations

import argparse
import inspect

from vitrine import jobs
from vitrine.operators.etl import read_clean_tables, run_csv_etl, run_etl
from vitrine.plans import publish
from vitrine.session import shop_session

REPORTS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                 if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl")
    etl.add_argument("input_dir")
    etl.add_argument("output_dir")
    etl_csv = sub.add_parser("etl-csv")
    etl_csv.add_argument("sales_dir")
    etl_csv.add_argument("catalog_file")
    etl_csv.add_argument("output_dir")
    wh = sub.add_parser("warehouse")
    wh.add_argument("clean_dir")
    wh.add_argument("warehouse_dir")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=REPORTS)
    rep.add_argument("input_dir")
    rep.add_argument("output_dir", nargs="?")
    args = parser.parse_args(argv)

    spark = shop_session()
    if args.command == "etl":
        run_etl(spark, args.input_dir, args.output_dir).show(truncate=False)
    elif args.command == "etl-csv":
        run_csv_etl(spark, args.sales_dir, args.catalog_file, args.output_dir).show(truncate=False)
    elif args.command == "warehouse":
        clean = read_clean_tables(spark, args.clean_dir)
        tables = publish.prepare_tables(clean.orders, clean.items, clean.products)
        _, summary = publish.build_warehouse(tables, args.warehouse_dir)
        summary.show(truncate=False)
        publish.publish_views(spark, args.warehouse_dir).show(truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.input_dir)
        if args.output_dir:
            result.write.mode("overwrite").parquet(args.output_dir)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
