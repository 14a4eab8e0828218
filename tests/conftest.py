import os
import sys
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def tables_folder(data_root: str, name: str) -> str:
    """A table folder below the test data root; tests using one that is absent are skipped."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables in the test data folder")
    return path


@pytest.fixture(scope="session")
def spark():
    from warcweave.session import build_session

    s = build_session("local[*]", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
