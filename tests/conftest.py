import os

import pytest

from halfstar.session import LOCAL_MODE_SETTINGS, get_session
from halfstar.storage.folders import Folder
from tests import odd_tables
from tests.helpers import LARGE_TABLE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "halfstar-tests",
        {
            **LOCAL_MODE_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def set_conf(spark):
    """Override session config for one test, restoring it afterwards."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    for key, value in LARGE_TABLE_CONF.items():
        set_conf(key, value)
