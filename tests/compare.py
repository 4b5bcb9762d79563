"""Multiset comparison of a Spark result with the same statement run by DuckDB."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["tenant_configs", "base_columns", "landing_files", "ledger_rows", "run_requests"]


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _split(row):
    exact = tuple(x for x in row if not isinstance(x, float))
    approx = tuple(x for x in row if isinstance(x, float))
    return exact, approx


def _close(a, b):
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def diff(spark_rows, duck_rows_):
    """Rows only in one side; float columns compare within a small tolerance."""
    left = sorted((_split(tuple(norm(x) for x in r)) for r in spark_rows), key=repr)
    right = sorted((_split(tuple(norm(x) for x in r)) for r in duck_rows_), key=repr)
    groups = {}
    for e, a in right:
        groups.setdefault(e, []).append(a)
    only_spark = []
    for e, a in left:
        cands = groups.get(e, [])
        hit = next((i for i, b in enumerate(cands) if _close(a, b)), None)
        if hit is None:
            only_spark.append((e, a))
        else:
            cands.pop(hit)
    only_duck = [(e, a) for e, rest in groups.items() for a in rest]
    return only_spark, only_duck
