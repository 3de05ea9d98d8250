import os
import tempfile

import pytest

from roadlake.session import get_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="roadlake-test-")
    s = get_session("local[4]", "roadlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": root,
        "spark.driver.memory": "6g",
    })
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    """The middle-sized table folder."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
