"""Order-insensitive comparison of query results across engines."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ("moco_raw", "dc_raw", "pgc_raw", "fairfax_raw", "pwc_raw", "offense_map", "jurisdictions",
                 "api_pages", "layer_catalog", "extract_cursors")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _row_key(r: tuple) -> tuple:
    return tuple((x is None, repr(x)) for x in r)


def assert_same_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> None:
    g, w = sorted(got, key=_row_key), sorted(want, key=_row_key)
    if g == w:
        return
    gs, ws = {}, {}
    for r in g:
        gs[r] = gs.get(r, 0) + 1
    for r in w:
        ws[r] = ws.get(r, 0) + 1
    only_g = [r for r in gs if gs[r] != ws.get(r, 0)][:limit]
    only_w = [r for r in ws if ws[r] != gs.get(r, 0)][:limit]
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nextra: {only_g}\nmissing: {only_w}")
