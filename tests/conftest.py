"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Python workers import the package from the repository too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(ROOT), os.environ.get("PYTHONPATH", "")) if p)


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from leakaudit.session import build_session

    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leakaudit-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root().parent / "odd" if (data_root().parent / "odd").exists() else data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables")
    return str(path)
