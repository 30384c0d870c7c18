import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return path


@pytest.fixture(scope="session")
def spark():
    from marquee.session import get_session

    session = get_session(
        "local[4]",
        app_name="marquee-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def work_root(spark):
    from marquee.sources.tables import shared_work_root

    return shared_work_root(spark, "test")
