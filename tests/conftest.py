import os

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import small_site, write_raw_tables
from undertone.session import build_session
from undertone.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use neither UTC nor the site's time zone, to expose results that depend on this setting.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of raw tables with about 500 videos and 10,000 comments."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def small_site_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("small_site"), **small_site())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def store(spark, store_dir):
    return Store(spark, store_dir)
