"""CLI commands for the corpus jobs. Each writes its result to ``tables/<name>``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import queries
from ledgerloom.storage.warehouse import Warehouse

_JOBS = (
    queries.minhash_near_duplicates,
    queries.language_mixtures,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.embedding_near_duplicates,
    queries.packed_pieces,
    queries.lattice_likelihoods,
    queries.licence_findings,
)


def _with_output_writer(
    job: Callable[[SparkSession, str], DataFrame],
) -> Callable[..., DataFrame]:
    def command(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
        return (
            Warehouse(spark, out_dir)
            .dataset(job.__name__)
            .replace(job(spark, data_dir))
        )

    command.__doc__ = job.__doc__
    return command


COMMANDS = {job.__name__: _with_output_writer(job) for job in _JOBS}
