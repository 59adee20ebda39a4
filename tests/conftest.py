from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from netkeep.session import builder
    from netkeep.sources.storage import shared_root

    session = builder(
        "netkeep-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false"},
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Gives the session a folder of its own unless the configuration names a shared one.
    shared_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
