"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("tripspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripspark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tripspark-test-")


TABLES = ("common_trips", "yellow_trips_v1", "yellow_trips_v2", "yellow_trips_v3", "green_trips_v1",
          "green_trips_v2", "green_trips_v3", "taxi_zones", "zone_vertices", "borough_members",
          "ride_hail_daily")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))

    def rows(df):
        out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
        return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                               if not isinstance(x, float) else (x is None, "num", round(x, 6))
                                               for x in r))

    for a, e in zip(rows(actual), rows(expected)):
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)
