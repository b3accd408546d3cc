"""Helpers comparing Spark results with result SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb

TABLES = [
    "messages", "label_rules", "class_rules", "entity_rules", "keyword_lines", "areas", "fund_events",
    "companies", "traders", "registry_changes", "cohort", "feed_lines",
]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "quantize"):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(a, b):
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(float(u), float(v), rel_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
