from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from flightmart.plans.ingest.jobs import refresh_warehouse
from flightmart.session import build_session
from flightmart.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The tests run many tiny jobs, which the optimising JIT compiler would only slow down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Allow one retry per task to mirror cluster behaviour.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def golden_warehouse(spark: SparkSession, tmp_path_factory) -> Warehouse:
    """Return a warehouse refreshed from the golden file, for read-only tests."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = samples.write_landing_files(
        tmp_path_factory.mktemp("landing"), {"all flights.csv": samples.GOLDEN_FILE}
    )
    refresh_warehouse(warehouse, landing_dir, samples.NOW)
    return warehouse
