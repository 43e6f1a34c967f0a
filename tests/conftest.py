import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milepost.sources.stored_table import VersionedTable

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every `VersionedTable.read` call."""
    input_files = []
    original_read = VersionedTable.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    return input_files


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
