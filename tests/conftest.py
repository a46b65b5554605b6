import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civiclake.session import SETTINGS, build_session, configure
from tests import extracts

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--extract",
        action="append",
        help="the queries' input: awkward (default), empty or a folder of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "extract" in metafunc.fixturenames:
        extract_names = metafunc.config.getoption("extract", None) or ["awkward"]
        metafunc.parametrize("extract", extract_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            # Retry each failed task once, to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # On inputs this small, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def untuned(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with this library's Spark settings temporarily unset."""
    for conf_key in SETTINGS:
        spark.conf.unset(conf_key)
    yield spark
    configure(spark)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_dir: Path) -> str:
    """Return the path of an extract large enough to evaluate estimates and models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest extract, adding malformed rows, boundary cases and skewed keys."""
    return str(
        extracts.write_edge_case_extract(
            data_dir / "sf0.001", tmp_path_factory.mktemp("awkward")
        )
    )


@pytest.fixture(scope="session")
def empty(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        extracts.write_empty_extract(
            data_dir / "sf0.001", tmp_path_factory.mktemp("empty")
        )
    )


@pytest.fixture
def extract(request: pytest.FixtureRequest, data_dir: Path) -> str:
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return str(data_dir / request.param)
