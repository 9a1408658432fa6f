"""Row comparison helpers: values are normalized so that a DECIMAL 1.50, an
integer 1 and a BIGINT 1 compare by value, and rows compare as multisets."""

from __future__ import annotations

import datetime
import decimal

import duckdb

RAW_TABLES = ("sales_export", "catalog_export", "order_removals", "product_removals", "order_status", "product_costs")


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
