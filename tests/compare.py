"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import math

import duckdb

from slatewise.sources.tables import FEEDS, feed_path


def duck(base_dir: str, tables=FEEDS):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_path(base_dir, t)}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(_norm(x, digits) for x in v.tolist())
    except ImportError:
        pass
    return v


def spark_rows(df, digits=6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def duck_rows(con, sql, digits=6):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, con, sql, digits=6, rel_tol=1e-6):
    scols, srows = spark_rows(df, digits)
    dcols, drows = duck_rows(con, sql, digits)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        for col, x, y in zip(scols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=10 ** -digits * 2), (col, a, b)
            else:
                assert x == y, (col, a, b)
