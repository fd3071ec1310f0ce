"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["decision_log", "holdout_log", "holdout_outcomes", "predictions", "adf_export", "orders", "customer"]


def data_root(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm_value(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in cols) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.select(*cols).collect()], cols)


def duck_rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    recs = pdf.astype(object).where(pd.notna(pdf), None).to_dict("records")
    return rows_of(recs, cols)


def assert_same(df, pdf: pd.DataFrame, cols=None) -> None:
    cols = cols or df.columns
    a, b = spark_rows(df, cols), duck_rows(pdf, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
