"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from palletry.sources.schema import TABLES


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="palletry-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("palletry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str):
    """A DuckDB connection with the tables of ``folder`` registered as views under their names."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    """A DuckDB connection over the sf0.01 tables."""
    return duck_over(os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def duck_odd(data_dir):
    """A DuckDB connection over the small tables with nulls, repeated rows and repeated keys."""
    return duck_over(os.path.join(data_dir, "odd"))


def rows_of(df_rows, digits: int = 6):
    """Rows as sortable tuples, floats rounded."""
    out = []
    for r in df_rows:
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
