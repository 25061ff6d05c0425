import os
import tempfile

import pytest

from memberflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="memberflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="memberflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else None


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="memberflow-test-")
