"""Shared fixtures: one local Spark session, DuckDB views over the same tables, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tracks", "artists", "artist_changes", "breweries", "track_files", "genre_taxonomy")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cadenza-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cadenza-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def untied_dir(odd_dir, tmp_path_factory):
    """The odd tables without track ids of which different rows tie as the newest version, since any of these may be taken."""
    path = tmp_path_factory.mktemp("untied")
    for name in os.listdir(odd_dir):
        if name != "tracks.parquet":
            os.symlink(os.path.join(odd_dir, name), path / name)
    duckdb.connect().execute(
        f"""
        CREATE VIEW tracks AS SELECT * FROM read_parquet('{odd_dir}/tracks.parquet');
        CREATE VIEW tied AS
        SELECT id FROM (SELECT DISTINCT *, dense_rank() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, year DESC,
                                                              month DESC, day DESC) AS rank FROM tracks WHERE id IS NOT NULL)
        WHERE rank = 1 GROUP BY id HAVING count(*) > 1;
        COPY (SELECT * FROM tracks WHERE id IS NULL OR id NOT IN (FROM tied)) TO '{path}/tracks.parquet'
        """
    )
    return str(path)


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def one(x):
        if isinstance(x, float):
            x = round(x, 4)
        return (x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))

    return tuple(one(x) for x in row)


def normalised_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9):
    """The DataFrame and the SQL give the same bag of rows (column order as selected)."""
    got = normalised_rows(spark_df.collect())
    want = normalised_rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
