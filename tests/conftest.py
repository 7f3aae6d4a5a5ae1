import os

import pytest

from velocast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="velocast-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
