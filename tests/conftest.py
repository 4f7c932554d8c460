import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from holdfast.sources import folder


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _get_data_dir("sf0.01")
