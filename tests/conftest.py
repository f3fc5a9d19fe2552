import os
from pathlib import Path

import pytest

from homeledger.session import build_session
from tests import awkward_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_market.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Parametrize over two dataset folders: a realistic one, and a small one with ties, nulls and malformed data."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)
