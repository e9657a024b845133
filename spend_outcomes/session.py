"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Static settings that cannot change once the session has started.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Runtime defaults, applied only if the cluster configuration does not already set them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so keep it off-heap in RocksDB.
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``overrides`` take precedence over all defaults."""
    builder = SparkSession.builder.appName("spend-outcomes")
    if master:
        builder = builder.master(master)
    startup_conf = {**STARTUP_DEFAULTS, **(overrides or {})}
    spark = builder.config(map=startup_conf).getOrCreate()
    current_conf = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in current_conf:
            spark.conf.set(key, value)
    return spark
