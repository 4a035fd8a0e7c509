import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="auditlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("auditlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    path = os.environ["TEST_DATA_DIR"]
    return path


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="auditlake-case-")


def lines_df(spark, rows):
    """A lines DataFrame (path, line_no, line) from (path, line) pairs, numbered per path."""
    counters = {}
    out = []
    for path, line in rows:
        n = counters.get(path, 0)
        counters[path] = n + 1
        out.append((path, n, line))
    return spark.createDataFrame(out, "path string, line_no int, line string")
