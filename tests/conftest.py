import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("lakeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeline-tests-"))
    yield session


@pytest.fixture(scope="session")
def small():
    """The smallest scale of the input tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """The scale the reference SQL comparisons run at (ORACLE_SCALE, default sf0.01)."""
    return os.path.join(data_root(), os.environ.get("ORACLE_SCALE", "sf0.01"))
