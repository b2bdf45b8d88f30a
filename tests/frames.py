"""Comparison helpers: a Spark result against a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["order_history", "customer_labels", "order_feed", "label_feed", "order_drops", "site_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19] if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of(df_pandas: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df_pandas.itertuples(index=False, name=None):
        out.append(tuple(_norm(x.item() if hasattr(x, "item") else x) for x in rec))
    return out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(x) for x in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    data = res.fetchall()
    return cols, [tuple(_norm(x) for x in r) for r in data]


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    """Assert a Spark result equals a DuckDB query as a bag of rows."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ:\n spark {scols}\n duck  {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duck {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for a, b in zip(srows, drows):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            # Rounding in the last digits can reorder rows; retry keyed on non-float columns.
            return _assert_same_keyed(scols, srows, drows, rel)
    return len(srows)


def _assert_same_keyed(cols, srows, drows, rel) -> int:
    def key(r):
        return tuple(str(x) for x in r if not isinstance(x, float))

    srows = sorted(srows, key=key)
    drows = sorted(drows, key=key)
    for a, b in zip(srows, drows):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n duck  {b}\n cols {cols}"
    return len(srows)
