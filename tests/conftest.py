from __future__ import annotations

import logging
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import EDGE_CASE_ROWS
from tests.building import make_arrow_table
from trendspark.schemas import TABLES
from trendspark.session import build_session

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    # Use a zone far from UTC with a half-hour offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # The remaining settings only speed up the suite's many small jobs.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with four cores and one retry per failed task."""
    session = build_session("local[4, 2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def data_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small dataset with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in (*TABLES, "serving_model"):
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if name in EDGE_CASE_ROWS:
            table = pa.concat_tables(
                [
                    table,
                    make_arrow_table(TABLES[name], EDGE_CASE_ROWS[name]).cast(
                        table.schema
                    ),
                ]
            )
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="trendspark")
    return caplog
