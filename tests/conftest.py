import os

import pytest
from pyspark.sql import SparkSession

from plumewatch.operators.skew import MIN_HOT_ROWS_SETTING
from plumewatch.settings import Settings
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone to expose time zone bugs. The JVM is tuned for small jobs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def split_hot_keys(spark):
    """Treat any key with more than an eighth of the rows as hot, however small the table."""
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: 4}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request):
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture
def few_partitions(spark):
    """Use two shuffle partitions, since each streaming partition needs a state store regardless of its row count."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def settings(few_partitions, tmp_path):
    return Settings(
        str(tmp_path),
        raw_topics="air_raw,air_raw_mobile",
        stop_when_drained=True,
        files_per_batch=1,
    )
