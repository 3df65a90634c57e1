"""Run reference SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

LIB_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "lifelens")


def reference_sql() -> dict[str, str]:
    """Reference SQL files of the library, keyed by the report they state."""
    out = {}
    for path in sorted(glob.glob(os.path.join(LIB_DIR, "*", "*.sql"))):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(columns, records):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in spark_df.collect()]
    cols = sorted(set(names) & set(spark_df.columns))
    missing = sorted(set(names) ^ set(spark_df.columns))
    a, b = rows_of(cols, got), rows_of(cols, expected)
    if a == b and not missing:
        return True, f"{len(a)} rows"
    msg = [f"columns differ: {missing}"] if missing else []
    msg.append(f"spark {len(a)} rows, reference {len(b)} rows")
    sa, sb = set(a), set(b)
    msg.append(f"only spark: {sorted(sa - sb, key=repr)[:3]}")
    msg.append(f"only reference: {sorted(sb - sa, key=repr)[:3]}")
    return False, "; ".join(msg)
