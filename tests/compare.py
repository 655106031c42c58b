"""Row-multiset comparison of a Spark result with a DuckDB reference query."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("ledger_files", "era_configs", "datasets", "lineage_writes", "run_log", "manifests",
          "store_objects", "audit_files", "checkpoints")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return repr(v)
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duckdb_rows(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return list(df.columns), [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df, base_dir, sql):
    """Return a list of differences (empty when the results agree)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(base_dir, sql)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
    s = sorted(srows, key=_key)
    d = sorted(drows, key=_key)
    if s != d:
        only_s = [r for r in s if r not in d][:5]
        only_d = [r for r in d if r not in s][:5]
        problems.append(f"rows differ: spark {len(s)} vs sql {len(d)}; only spark {only_s}; only sql {only_d}")
    return problems
