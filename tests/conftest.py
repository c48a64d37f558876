import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesloom.session import build_session
from salesloom.sources.lake import Lake
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparing")

# Force large-table query plans: disable automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use different session and JVM time zones, both with DST: results must not depend on either.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Berlin"
            " -Dderby.stream.error.method=java.io.Writer.nullWriter",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return a sample with enough customers to distinguish a small lift over a baseline from noise."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over all datasets. The edge-case dataset uses large-table query plans."""
    if request.param == "odd":
        request.getfixturevalue("like_large_tables")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_large_tables(set_conf: Callable[[str, str], None]) -> None:
    for key, value in LARGE_TABLE_CONF.items():
        set_conf(key, value)


def _sample_data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not Path(root, name).is_dir():
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables {name}",
            pytrace=False,
        )
    return str(Path(root, name))
