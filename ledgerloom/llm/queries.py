"""Jobs taking (spark, data_dir) that run each operator on a full table with production settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``. Models are trained on one split of the documents, and the ``held_out`` split is
used for evaluation. Long outputs are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.embedding_duplicates import find_embedding_duplicates
from ledgerloom.llm.language import fit_language_model, identify_languages
from ledgerloom.llm.lattice import Vocabulary
from ledgerloom.llm.licences import fit_licence_model, scan_licences
from ledgerloom.llm.lm_scoring import fit_subword_model, score_documents
from ledgerloom.llm.minhash import find_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.pii import PII_KINDS, find_pii
from ledgerloom.llm.quality import fit_quality_model, score_quality
from ledgerloom.llm.toxicity import fit_toxicity_model, score_toxicity
from ledgerloom.session import apply_defaults

PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session defaults and read a corpus table."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def held_out(num_folds: int, fold: int) -> Column:
    """Flag the documents in ``fold``, assigning folds by the CRC-32 of ``doc_id`` as a string."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "languages"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark 10-grams, and summarise the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    hit_word_count = F.expr(
        "aggregate(hit_spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        hit_word_count.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (hit_word_count > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and its prediction at a threshold of 0.3.

    The only metadata feature is the log-scale length bucket, so that the model can't use language
    or source as a proxy for quality.
    """
    size_class = F.floor(F.log2(F.length("text")))
    docs = read_table(spark, data_dir, "documents").withColumn("size_class", size_class)
    is_held_out = held_out(5, 0)
    model = fit_quality_model(
        docs,
        _read_training_labels(spark, data_dir, "quality", is_held_out),
        ["size_class"],
    )
    return _with_prediction(score_quality(docs, model), is_held_out, 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its prediction at a threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", is_held_out)
    )
    return _with_prediction(score_toxicity(docs, model), is_held_out, 0.7)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group at a cosine similarity of 0.95."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's subword and word log10 probabilities, training on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(10, 0)
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(SCORING_VOCABULARY, tokenizer_dir)
    )
    model = fit_subword_model(docs.filter(~is_held_out), vocabulary)
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    train_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return train_df.select("doc_id", F.col(label_col).alias("label"))


def _with_prediction(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out, "score", predicted)
