"""Where the test tables lie, and comparing results as bags of rows."""

import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(tables_dir, f)}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(got_rows, exp_rows):
    got, exp = bag(got_rows), bag(exp_rows)
    assert got == exp, f"only in Spark: {list((got - exp).items())[:5]}; only in SQL: {list((exp - got).items())[:5]}"
