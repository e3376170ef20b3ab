"""Row comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "bike_trips", "zones", "fhv_bases",
          "kpi_loads", "hourly_loads", "zone_loads")
SQL_DIR = Path(__file__).resolve().parent.parent / "tripflow" / "plans" / "duckdb_sql"


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_value(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def diff_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool, tol: float = 1e-12) -> list[str]:
    """Human-readable differences; empty when the results agree."""
    problems = []
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row count {len(spark_rows)} != {len(sql_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(same_value(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"row {i}: {ra} != {rb}")
            if len(problems) > 5:
                break
    return problems
