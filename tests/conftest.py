import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_extract, write_edge_case_extract
from tests.settings import changed_settings, large_table_paths
from wardlake.session import create_session
from wardlake.storage.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # With thousands of tiny jobs, the JVM's optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_table_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "lake"), namespace_prefix=f"test_{uuid4().hex}_"
    )


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))
