"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages
except the last preserve the input columns, including any extra ones. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.cli import main
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.language import fit_language_model, filter_by_language
from ledgerloom.llm.minhash import drop_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.pii import redact_pii
from ledgerloom.llm.queries import PACKING_TOKENIZER, read_table, resolve_tokenizer_path
from ledgerloom.llm.stages import run_stages
from ledgerloom.storage.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not at least half in one language.

    The model is trained on rows with a ``lang`` label and applied to unlabeled rows as well.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group and one of identical rows.

    Rows with no words or a null id are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk's ``ids`` and checksum."""
    chunks = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(
    spark: SparkSession, data_dir: str, out_dir: str, rerun: bool = False
) -> str:
    """Write each stage's output under ``out_dir`` and report its row count and directory.

    Repeating the command resumes an interrupted run. New input files or ``rerun`` force a restart.
    """
    outputs = run_stages(spark, STAGES, data_dir, out_dir, rerun)
    return "\n".join(
        f"{output.stage}: {output.rows} rows in {output.folder}" for output in outputs
    )


if __name__ == "__main__":
    main(functions={"publish": publish})
