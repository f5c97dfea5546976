import os

import pytest

from heatline.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = local_session(
        "heatline-tests", cores="4", shuffle_partitions=8, extra_conf={"spark.sql.warehouse.dir": str(warehouse)}
    )
    session.sparkContext.setLogLevel("ERROR")
    # A zone far from UTC: no result may depend on the session zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
