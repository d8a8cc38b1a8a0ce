import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("classifykit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.sparkContext.getCheckpointDir() or s.conf.get("spark.checkpoint.dir", None)):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ck-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def rows_equal(a, b, tol=1e-9):
    """Order-insensitive comparison of two lists of tuples with float tolerance."""
    def key(row):
        return tuple((1, "") if v is None else (0, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)

    a = sorted(a, key=key)
    b = sorted(b, key=key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not (math.isnan(x) and math.isnan(y)) and abs(float(x) - float(y)) > tol * max(1.0, abs(float(y))):
                    return False
            elif isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
                if list(x) != list(y):
                    return False
            elif x != y:
                return False
    return True
