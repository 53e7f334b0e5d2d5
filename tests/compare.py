"""Order-insensitive comparison of Spark rows with DuckDB rows."""
from __future__ import annotations

import datetime
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _coarse(x):
    if isinstance(x, float):
        return round(x, 3)
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _key(r):
    return tuple((x is None, str(type(x)), str(_coarse(x))) for x in r)


def close(a, b, tol: float = 1e-9) -> bool:
    """Equal, with floats compared to a relative and absolute tolerance."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> bool:
    return len(got) == len(want) and all(close(g, w) for g, w in zip(got, want))


def spark_rows(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def duck_views(folder: str):
    import os

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con
