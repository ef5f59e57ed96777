"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import DataFolder, get_planned_shuffles
from tippool.session import session_builder
from tippool.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a DST time zone; results must be time zone independent."""
    session = (
        session_builder("tippool-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Report approximate shuffle block sizes, as Spark does above 2,000 partitions.
        .config("spark.shuffle.minNumPartitionsToHighlyCompress", "1")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_data():
    """The folder of generated tables. Tests that need it are skipped if none is named."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(generated_data):
    return DataFolder(generated_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(generated_data):
    return DataFolder(generated_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory):
    """Return the small dataset with edge-case rows added to every table."""
    return DataFolder.write(
        tmp_path_factory.mktemp("odd"), base=small_data, **EDGE_CASE_ROWS
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def times_shuffled(monkeypatch):
    """Return a function that counts the shuffles of a column across all writes to a table."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args, **kwargs):
        shuffles.extend(
            (path, columns) for _, columns in get_planned_shuffles(writer._df)
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return lambda table, column: sum(
        table in path and column in columns for path, columns in shuffles
    )
