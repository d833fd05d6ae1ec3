"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "loan_customer_data", "account_details", "loan_investors", "loan_defaulters",
    "loan_payment", "loan_details", "loan_status_updates",
)


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 1):.1f}"))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, int):
            out.append((1, f"{v:030d}" if v >= 0 else f"-{-v:029d}"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_same(df: DataFrame, sql: str, source_dir: str, tol: float = 1e-6,
                check_names: bool = True) -> int:
    """Both sides hold the same bag of rows; floats within ``tol``."""
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    names, rows = duck_rows(sql, source_dir)
    duck = [tuple(_norm(v) for v in r) for r in rows]
    if check_names:
        assert df.columns == names, (df.columns, names)
    assert len(spark_rows) == len(duck), (len(spark_rows), len(duck))
    left = sorted(spark_rows, key=_sort_key)
    right = sorted(duck, key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
    return len(spark_rows)
