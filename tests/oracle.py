"""Run a reference SQL statement in DuckDB over the Parquet tables of a folder."""

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def run_sql(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def as_rows(rows) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual, expected, ordered=False, rel=1e-9) -> bool:
    a, e = as_rows(actual), as_rows(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    if len(a) != len(e):
        return False
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    if va is not ve:
                        return False
                elif not math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif isinstance(va, date) and isinstance(ve, date):
                if va != ve:
                    return False
            elif va != ve:
                return False
    return True
