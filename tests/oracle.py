"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, dict) or hasattr(v, "asDict"):
        return str(v if isinstance(v, dict) else v.asDict())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") or len(text) == 10 else text
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return v
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item(), places)
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], places: int) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x, places) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df: DataFrame, places: int = 6) -> list[tuple]:
    rows = [tuple(_norm(x, places) for x in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_matches(df: DataFrame, tables_dir: str, sql: str, places: int = 6) -> None:
    expected = duck(tables_dir, sql)
    assert list(expected.columns) == df.columns, (list(expected.columns), df.columns)
    exp = [tuple(_norm(None if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x, places) for x in r)
           for r in expected.astype(object).where(pd.notna(expected), None).itertuples(index=False, name=None)]
    exp = sorted(exp, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))
    got = spark_rows(df, places)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, float(y), rel_tol=1e-9, abs_tol=2 * 10**-6):
                return False
        elif x != y:
            return False
    return True
