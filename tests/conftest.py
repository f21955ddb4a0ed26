"""Shared fixtures: one local Spark session, DuckDB over the same tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillroll.schema import SIDE_FEEDS, TABLES
from tillroll.session import SCALE_SETTINGS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-test-")
    builder = (SparkSession.builder.master("local[8]").appName("tillroll-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillroll-out-")


@pytest.fixture(scope="session")
def shop01(spark):
    from tillroll.sources.tables import load_shop
    return load_shop(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def shop_odd(spark):
    from tillroll.sources.tables import load_shop
    return load_shop(spark, os.path.join(DATA_ROOT, "odd"))


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES | SIDE_FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck01():
    return duck_for(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(os.path.join(DATA_ROOT, "odd"))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, float_tol: float | None = None):
    """The Spark result and the SQL result are equal as multisets."""
    want_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == want_cols, f"columns {df.columns}, expected {want_cols}"
    got, want = rows_of(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if float_tol is None:
        diff = [(g, w) for g, w in zip(got, want) if g != w]
        assert not diff, f"first differences: {diff[:5]}"
    else:
        for g, w in zip(got, want):
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
                else:
                    assert a == b, (g, w)
