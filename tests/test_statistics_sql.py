"""Each statistic with reference SQL must return exactly what DuckDB computes from that SQL.

Runs on the smallest data folder and on the folder of odd rows (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_frames_match, duckdb_frame
from tripspark.plans import demand, stage_jobs, travel, trip_statistics, views, zones
from tripspark.plans.sql import available, load

PLAN_MODULES = (trip_statistics, zones, stage_jobs, views, demand, travel)


def query_function(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


NAMES = [n for n in available() if query_function(n) is not None]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = query_function(name)(spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, load(name))
    assert_frames_match(actual, expected)
