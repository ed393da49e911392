"""Helpers: run reference SQL in DuckDB and compare results as multisets."""

import math
import os

import duckdb

TABLES = ("road_features", "road_files", "surface_predictions", "osm_elements",
          "prediction_files", "catalog_datasets", "country_codes")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, dict):
        return (3, tuple(sorted((str(k), str(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return (3, tuple(sorted((str(k), str(x)) for k, x in v)))
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (5, v.isoformat(sep=" "))
    if isinstance(v, bool):
        return (6, v)
    if isinstance(v, int):
        return (7, v)
    return (8, str(v))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, columns=None):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return [tuple(_norm(v) for v in r) for r in data]


def _close(a, b):
    if a == b:
        return True
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == 2 and y[0] == 2 and abs(x[1] - y[1]) <= 1e-6 * max(1.0, abs(x[1])):
            continue
        return False
    return True


def assert_same_rows(spark_df, con, sql):
    left = sorted(rows_of_spark(spark_df), key=repr)
    right = sorted(rows_of_duck(con, sql, spark_df.columns), key=repr)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
