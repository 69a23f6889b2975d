import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    """A data-set folder (sf0.001, sf0.01, odd, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from duelens.session import build_session

    session = build_session(
        "local[4]",
        app="duelens-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="duelens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="duelens-test-")
