import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from termbill.sources import sinks


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("termbill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sinks.ensure_shared_dir(session, tempfile.mkdtemp(prefix="termbill-tests-"))
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared folder."""
    base = sinks.shared_dir(spark)
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="case-", dir=base)
