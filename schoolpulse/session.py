"""Session settings the reports are designed for.

The reports rely on adaptive query execution: it measures each shuffle and then
broadcasts the small per-school results, coalesces small partitions and splits a
partition that a hot school makes too large. These settings are applied when a session
is built; an existing session keeps its own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Per-school results are broadcast only when the measured size is below this bound.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Shuffle partitions are coalesced or split towards this size, so each reduce task
    # holds about this much whatever the scale; a partition over the skew threshold is split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512MB",
    # Scan splits of large Parquet files.
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def builder_with_settings(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and a shuffle partition count) to a session builder."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
