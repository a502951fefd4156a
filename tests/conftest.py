import os

import pytest

from panelcast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
