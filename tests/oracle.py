"""Compare a Spark result with a DuckDB restatement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "eod_quotes",
    "eod_indices",
    "market_holidays",
    "quote_file_lines",
    "portfolio_specs",
    "portfolio_members",
]


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    pick = [names.index(c.lower()) for c in columns]
    return [tuple(_norm(r[i]) for i in pick) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-12):
    """Multiset equality of rows, floats compared with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, f"{ra} != {re_}"
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                if hasattr(va, "isoformat") and hasattr(ve, "isoformat"):
                    va, ve = str(va)[:10], str(ve)[:10]
                assert va == ve, f"{ra} != {re_}"


def compare(spark_df, folder: str, sql: str, rel: float = 1e-9):
    cols = spark_df.columns
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = duckdb_rows(folder, sql, cols)
    assert_same_rows(actual, expected, rel=rel)
