"""Session settings for running the claims job at scale.

The jobs never change the session they are given; these helpers are for whoever builds it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are planned around: adaptive execution re-plans joins from
# measured sizes, splits skewed shuffle partitions and merges small ones; scans and shuffles
# aim at partitions of about 256 MiB.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# With more partitions the driver would keep too many map-output sizes; partitions grow instead.
MOST_PARTITIONS = 20_000


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for an input of ``input_bytes``: about 256 MiB each, two per core at least.

    Adaptive execution later merges partitions that turn out small, so erring high is cheap.
    """
    return max(2 * cores, min(MOST_PARTITIONS, -(-input_bytes // TARGET_PARTITION_BYTES)))


def apply_scale_settings(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Apply ``SCALE_SETTINGS`` and, given the input size, size the shuffle partitions."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes, cores)))
