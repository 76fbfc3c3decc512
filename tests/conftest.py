import os
import tempfile

import pytest

from rackhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rackhouse-tests-")
    session = build_session("rackhouse-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4",
                                  "spark.checkpoint.dir": f"{scratch}/checkpoint"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rackhouse-case-")
