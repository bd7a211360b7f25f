import math
import os
import sys
import tempfile
from collections import Counter

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("skytrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    # Use the shared folder the environment names; only when none is named,
    # give the tests a scratch one of their own.
    if not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="skytrail-ck-"))
    return builder.getOrCreate()


@pytest.fixture(scope="session")
def spark():
    s = _session()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="skytrail-test-")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    """Rows as a multiset with floats compared to 10 significant digits."""
    return Counter(tuple(norm(x) for x in r) for r in rows)
