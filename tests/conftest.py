import os

import pytest

from provender.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
