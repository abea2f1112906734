"""Compare a Spark result with a reference DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("reservations", "folios", "group_blocks", "pos_transactions", "reservation_ids", "hotels",
          "fx_rates", "unit_groups", "child_bands", "service_names", "revenue_accounts",
          "maintenance_counts", "extra_services", "published_future")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two sorted row lists (empty when they match)."""
    out = []
    if len(spark_rows) != len(duck_rows):
        out.append(f"row count spark={len(spark_rows)} reference={len(duck_rows)}")
    for a, b in zip(spark_rows, duck_rows):
        if len(out) >= limit:
            break
        if not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"spark={a} reference={b}")
    return out
