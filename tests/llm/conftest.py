import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True, scope="package")
def three_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
