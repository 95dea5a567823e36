import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_SCALE_SETTINGS, create_session


@pytest.fixture
def at_scale(spark) -> SparkSession:
    """Return a session that forces the large-scale code paths (shuffling, salting, slicing) even on tiny tables."""
    return create_session(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "4"}
    )
