"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from solarfleet.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["sites", "pv_arrays", "panels", "weather_hourly", "power_payloads", "power_documents",
          "meteo_payloads", "terrain_profiles", "lidar_datasets", "lidar_tiles", "lidar_points", "run_log"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="solarfleet-tests")
    session.conf.set("solarfleet.work.dir", tempfile.mkdtemp(prefix="solarfleet-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{DATA_ROOT}/odd"


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every landed table of ``folder`` as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        sample = out[c].dropna()
        first = sample.iloc[0] if len(sample) else None
        if isinstance(first, dt.date) and not isinstance(first, dt.datetime):
            out[c] = pd.to_datetime(out[c])
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "__len__") and not isinstance(a, str):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                        abs_tol: float = 1e-9) -> None:
    """Same columns, same rows by key, values equal up to float tolerance."""
    actual, expected = _normalise(actual), _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys).reset_index(drop=True)
    e = expected.sort_values(keys).reset_index(drop=True)
    for c in actual.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            x = None if x is pd.NaT or x is pd.NA else x
            y = None if y is pd.NaT or y is pd.NA else y
            assert _same(x, y, rel, abs_tol), f"column {c} row {i}: {x!r} != {y!r}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
