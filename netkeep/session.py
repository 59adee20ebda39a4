"""Spark settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes and
# splits skewed shuffle partitions; zone-less timestamps make results
# independent of the session time zone. Checkpoint files a job writes to cut
# lineage are removed once nothing references them, and streaming state lives
# in RocksDB, off the JVM heap, so per-charge state can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def builder(app_name: str = "netkeep", master: str | None = None, conf: dict | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings (overridable)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b


# Target bytes per task for scans and post-shuffle partitions: large enough to
# amortise task overhead, small enough to sort and aggregate without spilling
# on a few-GB executor core.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Partitioning settings sized from the input volume and the cluster's cores.

    The shuffle partition count is an upper bound that adaptive execution
    coalesces down to ``target_bytes`` per partition; it never drops below a
    few waves of the available cores.
    """
    shuffle = max(3 * total_cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
    }
