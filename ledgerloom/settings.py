"""Job defaults and Spark tuning settings."""

from pyspark.sql import SparkSession

# Jobs never read the system clock. These defaults apply when the caller doesn't pass an hour.
RUN_HOUR = "2024-01-31-00"
LAST_ARCHIVED_HOUR = "2024-01-30-23"
FIRST_LEDGER_MIDNIGHT = "2023-11-02-00"
TRAINING_CUTOFF_HOUR = "2024-01-15-00"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_GROUP_ROWS = "spark.ledgerloom.maxGroupRows"
LOOKUP_SHARDS = "spark.ledgerloom.lookupShards"
MAX_SCAN_BYTES = "spark.ledgerloom.maxScanBytes"
BLOOM_FILTER_BLOCKS = "spark.ledgerloom.sieveBlocks"
INPUT_PATH = "spark.ledgerloom.input.{table}"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may sort; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_planned_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, else the current default parallelism."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def get_lookup_shards(spark: SparkSession) -> int:
    """Return the number of shard directories for the next write of a point-lookup dataset."""
    return int(spark.conf.get(LOOKUP_SHARDS, None) or get_planned_parallelism(spark))


def get_max_scan_bytes(spark: SparkSession) -> int:
    """Return the table size in bytes up to which a full scan is cheaper than key lookups."""
    return int(spark.conf.get(MAX_SCAN_BYTES, "65536"))


def get_bloom_filter_blocks(spark: SparkSession) -> int:
    """Return the maximum number of 256-bit blocks in a broadcast Bloom filter (~40 keys each)."""
    return int(spark.conf.get(BLOOM_FILTER_BLOCKS, "250000"))
