"""Shared fixtures: one local Spark session, scratch folders, table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path: Path) -> str:
    """A fresh folder for one test's warehouse and outputs."""
    return str(tmp_path)


def data_dir(name: str) -> str:
    """A folder of the Parquet test tables below ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    path = Path(root) / name
    if not path.exists():
        pytest.skip(f"{path} is not present")
    return str(path)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with views movies, ratings and tags over a table folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("movies", "ratings", "tags"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con
