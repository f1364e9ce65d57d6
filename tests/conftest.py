"""Fixtures: a shared Spark session and data directories, plus a fresh warehouse and landing zone per test."""

import os
from pathlib import Path

import pytest

from lotbook.session import build_session
from lotbook.sources.landing import LandingZone
from lotbook.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.stage.maxConsecutiveAttempts": "200",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the realistic, edge-case and empty input datasets."""
    return {
        "realistic": str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")),
        "awkward": samples.write_dataset(
            tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
        ),
        "empty": samples.write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing zone"


@pytest.fixture
def zone(spark, landing) -> LandingZone:
    return LandingZone(spark, str(landing))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)
