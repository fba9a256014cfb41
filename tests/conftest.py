import os
import tempfile

import pytest

from cinestat.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """A table folder: sf0.001, sf0.01, sf0.1, or odd (nulls, repeats, repeated keys)."""
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="cinestat-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinestat-test-"))
    yield session
    session.stop()
