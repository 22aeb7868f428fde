"""Comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

TABLES = ["change_queue", "delivered_ids", "member_rows", "catalog_product", "catalog_promotion",
          "inventory_item", "warehouse_stock", "run_log", "sync_nodes", "node_claims", "node_outages", "hop_deliveries", "member_snapshot"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((k, norm(x)) for k, x in v))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def bag(rows, columns, skip=()):
    keep = [i for i, c in enumerate(columns) if c not in skip]
    return collections.Counter(tuple(norm(r[i]) for i in keep) for r in rows)
