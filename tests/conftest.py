import os
import tempfile

import pytest

from levyrecon.session import build_session


def data_root() -> str:
    """Folder holding the sample table sets (sf0.001, sf0.01, sf0.1, odd)."""
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="levyrecon-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="levyrecon-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder per test for tables the test writes."""
    return tempfile.mkdtemp(prefix="run-")
