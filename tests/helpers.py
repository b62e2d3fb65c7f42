"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 3) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Multiset equality with a tolerance for floats; returns (ok, first difference)."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"{ra} != {rb}"
    return True, ""


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    """Run reference SQL over the landed tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (
        "transit_sites",
        "site_keys",
        "departure_responses",
        "departure_rows",
        "departure_deviations",
        "load_runs",
    ):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    pos = [names.index(c) for c in columns]
    return [tuple(r[i] for i in pos) for r in cur.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
