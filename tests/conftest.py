import os
import tempfile

import pytest

from audience_engine.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="audience-test-ckpt-")
    session = build_session("local[4]", app_name="audience-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt, "spark.sql.adaptive.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="audience-test-")
