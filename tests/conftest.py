import os
from pathlib import Path

import pytest

from ledgerlight.session import create_local_session
from ledgerlight.sources import folders
from ledgerlight.sources.tables import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch days or months that are computed in local time.
    session = create_local_session(
        4,
        {"spark.sql.session.timeZone": "Pacific/Auckland", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = (
        made_up.make_edge_case_customers(),
        made_up.make_edge_case_updates(),
        made_up.make_edge_case_lines(),
    )
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), *tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens the test's warehouse folder with an empty database, simulating a new application."""
    return lambda **options: Warehouse(
        spark, str(tmp_path / "store"), folders.unique_name("test"), **options
    ).create()


@pytest.fixture
def warehouse(reopen):
    return reopen()
