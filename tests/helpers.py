"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("raw_sales", "feedback_payloads", "feedback_messages", "feedback_enriched",
          "campaign_product_mapping", "sentiment_lexicon", "translation_memory")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")) if v.as_tuple().exponent == -2 else v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = [c.lower() for c in rel.columns]
    idx = [got.index(c.lower()) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-6):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
