import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tertulia.session import build_session
from tertulia.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_snapshot
from tests.helpers import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        # A half-hour UTC offset with DST exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings until the test ends."""
    originals = {}

    def apply_overrides(settings: dict) -> None:
        for name, value in settings.items():
            originals.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the snapshot sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
