"""Compare a Spark result with a reference result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

EXTRACT_VIEWS = ["customer_docs", "item_docs", "order_docs", "invoice_docs", "quotation_docs", "erp_payloads", "order_promises"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the extract tables of ``base_dir`` as views."""
    con = duckdb.connect()
    for t in EXTRACT_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def same_value(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False):
    """None when equal, else a short description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = got if ordered else sorted(got, key=_key)
    w = want if ordered else sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b):
            return f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            if not same_value(x, y, rel, abs_):
                return f"row {i} col {j}: {x!r} != {y!r}\n got  {a}\n want {b}"
    return None


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())
