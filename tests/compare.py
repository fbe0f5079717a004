"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("sites", "access_lines", "requests", "metric_points", "metric_docs")


def connect(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck(data_dir, sql: str) -> pd.DataFrame:
    return connect(data_dir).execute(sql).df()


def assert_same_large(sdf, data_dir, sql: str, scratch) -> None:
    """Compare a large result without collecting it: Spark writes Parquet, DuckDB
    takes the multiset difference in both directions (doubles rounded to 6 decimals)."""
    path = f"{scratch}/result.parquet"
    sdf.write.mode("overwrite").parquet(path)
    con = connect(data_dir)
    con.execute(f"CREATE VIEW expected AS {sql}")
    cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    types = {r[0]: r[1] for r in con.execute("DESCRIBE expected").fetchall()}

    def norm(c):
        t = types[c]
        if t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
            return f"round(CAST({c} AS DOUBLE), 6) AS {c}"
        if t.startswith("TIMESTAMP"):
            return f"CAST(timezone('UTC', CAST({c} AS TIMESTAMPTZ)) AS TIMESTAMP) AS {c}"
        if "INT" in t:
            return f"CAST({c} AS BIGINT) AS {c}"
        return c

    sel = ", ".join(norm(c) for c in cols)
    got = f"SELECT {sel} FROM read_parquet('{path}/*.parquet')"
    want = f"SELECT {sel} FROM expected"
    n_got, n_want = (con.execute(f"SELECT count(*) FROM ({q})").fetchone()[0] for q in (got, want))
    missing = con.execute(f"SELECT count(*) FROM ({want} EXCEPT ALL {got})").fetchone()[0]
    extra = con.execute(f"SELECT count(*) FROM ({got} EXCEPT ALL {want})").fetchone()[0]
    assert (n_got, missing, extra) == (n_want, 0, 0), (n_got, n_want, missing, extra)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _scalar_na(x):
    if isinstance(x, (list, tuple)) or hasattr(x, "tolist") and not hasattr(x, "tz"):
        return x
    try:
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(_scalar_na(x)) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, cols) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)
    return rows(pdf, cols)


def assert_same(sdf, expected: pd.DataFrame, rel: float = 1e-6):
    cols = list(expected.columns)
    assert set(cols) <= set(sdf.columns), (cols, sdf.columns)
    got = spark_rows(sdf, cols)
    want = rows(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
