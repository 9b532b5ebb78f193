import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession shared by all tests.

    The session time zone switches to daylight saving time within the feed's date range, which must
    not affect any result.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("odd"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def flat_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("flat"), datasets.make_degenerate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "flat", "empty"])
def data_dir(request) -> str:
    """Parametrize over realistic, edge-case, degenerate (constant or null) and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
