from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from doclake.relational import joins
from tests.support import configured


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate large inputs by disabling broadcast joins and salting even low-frequency keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
