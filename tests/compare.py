"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("nat_births", "dpt_births", "official_totals", "list_pages", "name_sheet")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    # Floats are ordered on a coarse rounding so that tiny differences between
    # engines do not change the pairing of rows.
    return tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got_rows]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalise(got_rows), normalise(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if not _same(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
