"""Compare a Spark job with an SQL statement of its result run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

from leasebook.schemas import SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between the job's rows and the SQL rows (as multisets), at most 10."""
    cols, want_rows = duckdb_rows(folder, sql)
    got_rows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    got = Counter(tuple(_norm(v) for v in r) for r in got_rows)
    want = Counter(tuple(_norm(v) for v in r) for r in want_rows)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    out = []
    if missing:
        out.append(f"{sum((want - got).values())} rows only in SQL, e.g. {missing}")
    if extra:
        out.append(f"{sum((got - want).values())} rows only in job, e.g. {extra}")
    return out
