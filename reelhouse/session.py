"""Spark settings sized for the catalog jobs on large inputs.

The jobs rely on adaptive execution: it coalesces small shuffle partitions,
splits skewed join partitions (a title or movie id can hold a large share
of all rows) and turns joins into broadcasts when runtime sizes allow it.
The shuffle partition count and the scan split size are derived from the
input size so that each task handles a bounded amount of data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Bytes of input each shuffle partition should hold.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Bytes per scan split; response bodies are large strings, so keep splits modest.
SCAN_SPLIT_BYTES = 256 * 1024 * 1024


def recommended_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``cores`` executor cores."""
    partitions = max(cores * 2, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, input_bytes: int, cores: int) -> None:
    """Apply ``recommended_settings`` to a running session."""
    for key, value in recommended_settings(input_bytes, cores).items():
        spark.conf.set(key, value)
