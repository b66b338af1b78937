"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` (and ``odd``) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from trialspark.session import local_session

TRIAL_TABLES = ["participants", "lab_readouts", "case_marks", "participant_fixes", "assay_limits", "trial_sites"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trialspark-tests-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "ckpt"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each trial table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for t in TRIAL_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _clean(v):
    if isinstance(v, float) and v != v:
        return None
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.5g}")
        return (1, str(v))

    return tuple(k(v) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, tol: float = 1e-6):
    """The DataFrame and the SQL over the same tables hold the same multiset of rows and columns."""
    res = duck(folder).execute(sql)
    assert [d[0] for d in res.description] == spark_df.columns
    want = sorted((tuple(_clean(v) for v in r) for r in res.fetchall()), key=_sort_key)
    got = sorted((tuple(_clean(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (int, float)):
                assert abs(a - b) <= tol * max(1.0, abs(a), abs(b)), (g, w)
            else:
                assert a == b, (g, w)
