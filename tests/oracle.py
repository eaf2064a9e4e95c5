"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from wardlens.sources.warehouse import TABLE_SCHEMAS, table_path

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                         "wardlens", "plans")


def reference_sql(name: str) -> str:
    with open(os.path.join(PLANS_DIR, f"{name}.sql")) as fh:
        return fh.read()


def has_reference_sql(name: str) -> bool:
    return os.path.exists(os.path.join(PLANS_DIR, f"{name}.sql"))


def norm(v):
    """Hashable, comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else float(f"{v:.12g}"))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duckdb_rows(root: str, sql: str, spark_tz_utc: bool = True):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, root: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = [tuple(norm(x) for x in r) for r in s_rows]
    b = [tuple(norm(x) for x in r) for r in d_rows]
    if ordered:
        assert a == b
        return
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).items())[:5]
        only_b = list((cb - ca).items())[:5]
        raise AssertionError(f"rows differ: {len(a)} vs {len(b)}; spark only {only_a}; "
                             f"duckdb only {only_b}")
