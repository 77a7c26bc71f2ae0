import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabcarbon.session import get_session
from cabcarbon.sources.warehouse import Warehouse
from tests.builders import (
    generate_edge_case_reissues,
    generate_edge_case_trips,
    write_dataset,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with DST, to expose results that depend on the zone."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case dataset with boundary values, nulls, ties and duplicates."""
    yellow_trips = generate_edge_case_trips(1_500, seed=1)
    output_dir = tmp_path_factory.mktemp("odd")
    return write_dataset(
        output_dir,
        yellow_trips,
        generate_edge_case_trips(500, seed=2),
        generate_edge_case_reissues(yellow_trips, seed=3),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with empty trip tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
