"""Spark session configuration for doclake jobs."""

from pyspark.sql import SparkSession

# These settings do not affect results. Streaming state has one entry per chunk, so it is kept on
# disk rather than on the executor heap. Capturing the Python call site of every column expression
# would take longer than running a small job. Jobs have many steps, so generated classes are cached
# and shared with each stream's session, and plans use the simple explain mode.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_ARROW_BATCH_BYTES = 3 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def session_builder(app_name: str = "doclake") -> SparkSession.Builder:
    """Return a session builder that leaves the master and resource sizing to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch of text or file content is copied several times outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, MAX_ARROW_BATCH_BYTES)
