import os
import tempfile

import pytest

from sirenflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="sirenflow-tests-")
    session = build_session("local[4]", app="sirenflow-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path)
