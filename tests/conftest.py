"""Shared fixtures for the Spark session and sample site data."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from marquee.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect_duckdb, append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "marquee-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample dataset for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def site(spark, sample_data, tmp_path_factory) -> str:
    """Path to a copy of the smallest sample dataset, with edge-case rows added to every table."""
    site_dir = tmp_path_factory.mktemp("site")
    for table, rows in EDGE_CASE_ROWS.items():
        append_rows(
            site_dir,
            table,
            pq.read_table(sample_data / "sf0.001" / f"{table.name}.parquet"),
        )
        append_rows(site_dir, table, rows)
    return str(site_dir)


@pytest.fixture(scope="session")
def duck(site) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(site)
