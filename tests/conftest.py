import os
import tempfile

import pytest

from regulars.session import build_session
from tests.frames import duck, scale_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="regulars-tests-")
    session = build_session(
        "local[4]",
        "regulars-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "6g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="session")
def duck_mid(sf_mid):
    return duck(sf_mid)
