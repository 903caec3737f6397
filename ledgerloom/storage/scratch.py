"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer
accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.files import TemporaryFolder
from ledgerloom.storage.formats import PARQUET

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once into a temporary table that is deleted when the application exits."""
    folder = _create_temp_folder(rows.sparkSession)
    try:
        return _write_and_reload(rows, folder, partition_by)
    finally:
        folder.remove_at_exit()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up after the block so long-running streams leak no files."""
    folder = _create_temp_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.remove()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_scratch_dir(spark))


def _write_and_reload(
    rows: DataFrame, folder: TemporaryFolder, partition_by: str | None = None
) -> DataFrame:
    rows.write.options(**PARQUET.write_options).parquet(
        folder.path, partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
