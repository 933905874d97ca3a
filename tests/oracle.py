"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd


def duck(root, sql):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=repr)


def _same(a, b):
    """Equal, or floats that differ by no more than the last of nine decimals."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-9)


def assert_same(spark_df, root, sql):
    got = spark_df.toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    got, want = rows(got), rows(want)
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if not all(map(_same, g, w))] == []
