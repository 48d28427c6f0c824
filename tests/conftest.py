import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_doubles(df: DataFrame, digits: int = 6) -> DataFrame:
    """Round every double column so that results summed in another order compare equal.

    A nudge of 1e-9 before rounding sends values that sit on a decimal tie the same way in every
    engine, whatever the order in which their sums were accumulated.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.round(F.col(f.name) + F.lit(1e-9), digits).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="speedprofile-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("speedprofile-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="speedprofile-case-")
