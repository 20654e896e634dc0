import os
import tempfile

import pytest

from wakewatch.session import build_session, use_checkpoint_dir


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="wakewatch-tests", conf={"spark.sql.shuffle.partitions": "4"})
    s.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir(s, tempfile.mkdtemp(prefix="wakewatch-tests-"))
    yield s
