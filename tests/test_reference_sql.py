"""Every report that has reference SQL returns what DuckDB computes from the same tables."""

import os

import pytest

from lifelens import jobs

from .conftest import DATA_DIR
from .reference import compare, duck, reference_sql

SQL = reference_sql()
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(DATA_DIR, f))]


@pytest.fixture(scope="module")
def connections():
    return {f: duck(os.path.join(DATA_DIR, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, connections, folder, name):
    ok, msg = compare(getattr(jobs, name)(spark, os.path.join(DATA_DIR, folder)), connections[folder], SQL[name])
    assert ok, msg
