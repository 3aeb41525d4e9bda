"""Compare a Spark result with the rows of a SQL statement run in DuckDB."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["txn_log", "csv_drops", "score_requests", "holdout_scores"]


def duckdb_rows(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted([tuple(_norm(v) for v in r) for r in got.itertuples(index=False)], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)], key=_key)
    for rg, re_ in zip(g, e):
        for a, b in zip(rg, re_):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (rg, re_)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (rg, re_)
            else:
                assert a == b, (rg, re_)
