"""Run a pipeline of corpus stages, resuming an interrupted run after its last completed stage."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.queries import read_table
from ledgerloom.storage.files import Journal, Location
from ledgerloom.storage.formats import PARQUET

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "benchmark", "labels")


class StageOutput(NamedTuple):
    """A completed ``stage``: its row count, Parquet output ``folder`` and input ``source``."""

    stage: str
    rows: int
    folder: str
    source: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
    rerun: bool = False,
) -> list[StageOutput]:
    """Run named stages on ``documents``, each reading the persisted output of the previous one.

    A stage is skipped if it has already completed on the same source: the same input table files
    for the first stage, or the same upstream output for later stages. Code changes aren't detected;
    use ``rerun`` to recompute everything. Each write goes to a new directory under
    ``out_dir/<stage>``, and the latest file in the sibling ``_manifests`` points to the current one.
    """
    docs = read_table(spark, data_dir, "documents")
    fingerprints = [
        Location(spark, f"{data_dir}/{name}.parquet").stamp() for name in _INPUT_TABLES
    ]
    source, outputs = "; ".join(fingerprints), []
    for name, stage in stages:
        journal = Journal(spark, f"{out_dir}/{name}/_manifests")
        version, manifest = journal.latest()
        if rerun or manifest.get("source") != source:
            run_dir = f"{out_dir}/{name}/run-{version + 1:06d}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, data_dir).write.options(**PARQUET.write_options).parquet(
                run_dir
            )
            manifest = StageOutput(
                name, spark.read.parquet(run_dir).count(), run_dir, source
            )._asdict()
            journal.add(version + 1, manifest)
        outputs.append(StageOutput(**manifest))
        source = outputs[-1].folder
        docs = spark.read.parquet(source)
    return outputs
