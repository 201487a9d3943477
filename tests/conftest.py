import os
import tempfile

import pytest

from shopstream.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shopstream-tests-")
    session = build_session("local[*]", 8, app_name="shopstream-tests",
                            extra={"spark.checkpoint.dir": work})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)
