"""Compare a Spark result with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, places), _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_matches_sql(spark_df, sql: str, data_dir: str, rel: float = 1e-7, places: int = 6):
    """Same columns, same row count, and equal values (floats to a relative tolerance)."""
    cols, drows = duckdb_rows(sql, data_dir)
    srows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    s_sorted = sorted(srows, key=lambda r: _key([_norm(x, 3) for x in r]))
    d_sorted = sorted(drows, key=lambda r: _key([_norm(x, 3) for x in r]))
    for a, b in zip(s_sorted, d_sorted):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                    continue
                if math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (c, a, b)
                    continue
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, a, b)
            else:
                assert _norm(x, places) == _norm(y, places), (c, a, b)
