import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from murai.session import DEFAULT_CONF


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("murai-tests")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8"}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return str(data_root() / "odd")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def assert_same_as_sql(df, sql: str, tables_dir: str):
    names, rows = duck(tables_dir, sql)
    assert names == df.columns, (names, df.columns)
    expected = sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)
    got = rows_of(df)
    assert len(got) == len(expected)
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, diff[:5]
