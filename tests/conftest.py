"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from postflow.session import CHECKPOINT_DIR, build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "postflow-tests",
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, awkward_tables) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, awkward_tables) -> str:
    empty_tables = {name: table.slice(0, 0) for name, table in awkward_tables.items()}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty_tables, files=1)
