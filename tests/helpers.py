"""Comparison of Spark results with DuckDB reference statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "apartments",
    "apartment_attributes",
    "attribute_pairs",
    "bookings",
    "user_viewing",
    "listing_submissions",
    "currency_rates",
    "access_policy",
)


def duck(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(tables_dir) / (name + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark frame and the statement hold the same columns and the same multiset of rows."""
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = rows_of_spark(df)
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )


def assert_close_rows(df, con, sql: str, key: int) -> None:
    """As ``assert_same_rows``, but sums of doubles may differ in their last digits; ``key`` leading columns identify a row."""
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    expected = {row[:key]: row[key:] for row in cur.fetchall()}
    actual = {tuple(row)[:key]: tuple(row)[key:] for row in df.collect()}
    assert actual.keys() == expected.keys()
    for k, values in actual.items():
        assert all(a == e or math.isclose(a, e, rel_tol=1e-9) for a, e in zip(values, expected[k])), (k, values, expected[k])
