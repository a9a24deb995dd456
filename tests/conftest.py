import os
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import write_data_folder
from tripmill.session import get_session
from tripmill.sources.layers import LakePaths


@pytest.fixture(scope="session")
def spark():
    """A local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tripmill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data directory of realistic trips."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A data directory of edge cases: nulls, ties, duplicates and boundary values."""
    folder = tmp_path_factory.mktemp("awkward")
    return write_data_folder(
        folder,
        awkward.generate_trips(),
        awkward.generate_csv_files(),
        awkward.generate_rain_readings(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path) -> LakePaths:
    return LakePaths.under(str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder
