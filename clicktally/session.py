"""Spark session tuning for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

# Static settings that only take effect at session startup.
STARTUP_SETTINGS = {
    # Each micro-batch runs several queries; keep their compiled code cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Keep streaming state off-heap and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

QUERY_SETTINGS = {
    # Shuffled click and count rows are about 20 bytes each, so one megabyte is enough work for several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Cached data is read only a few times before it is unpersisted, so compression is not worth the overhead.
CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the ``settings`` not already configured by the user or cluster, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    app_name: str = "clicktally", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs, with ``settings`` overriding the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    set_defaults(spark, STATE_SETTINGS | QUERY_SETTINGS)
    return spark
