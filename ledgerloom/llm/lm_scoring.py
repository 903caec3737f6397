"""Score documents by their marginal probability under a unigram subword model.

The subword pieces and their initial weights come from an existing vocabulary, which is never
modified. The weights are fitted to the corpus by expectation-maximisation over its distinct words.
A smoothed word-level model is also reported as a baseline.

Texts are split into words on ASCII whitespace, with A-Z lower-cased. Each text is terminated by an
end token, stored in the word counts as the empty string.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.batches import Columns, with_computed_columns, map_partition_batches
from ledgerloom.llm.lattice import Lattice, Vocabulary
from ledgerloom.llm.words import NON_SPACE, TokenisedTexts
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

SMOOTHING_COUNT = 0.1

# Prior strength: the vocabulary's initial weights are equivalent to this many observed pieces.
_PRIOR_PIECES = 10_000
_MAX_COMMON_WORD_BYTES = 32
_TEXT_BATCH_BYTES = 1 << 22
_WORD_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class SubwordModel:
    """Log-probabilities of the pieces and the end token, plus the ``word_counts`` table (``text``,
    ``count``) and its totals: ``texts``, ``tokens`` and ``distinct_tokens``."""

    vocabulary: Vocabulary
    log_weights: np.ndarray
    log_end: float
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_subword_model(
    docs: DataFrame, vocabulary: Vocabulary, rounds: int = 1
) -> SubwordModel:
    """Count the corpus words and run ``rounds`` EM iterations; 0 keeps the initial weights."""
    schema = "text string, count bigint"
    partial_counts = map_partition_batches(
        docs, _count_words, schema, batch_bytes=_TEXT_BATCH_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("text").agg(F.sum("count").alias("count"))
    )
    n_texts, n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(if(text = '', count, 0)), 0)",
        "coalesce(sum(count), 0)",
        "count(*)",
    ).first()

    log_weights = vocabulary.log_priors
    n_pieces = n_tokens - n_texts
    for _ in range(rounds):
        expected = _compute_expected_counts(
            counts.filter("text <> ''"), vocabulary, log_weights
        )
        smoothed = expected + _PRIOR_PIECES * np.exp(vocabulary.log_priors)
        log_weights = np.log(smoothed / smoothed.sum())
        n_pieces = expected.sum()
    end_prob = (n_texts + 1) / (n_pieces + n_texts + 2)
    log_weights = log_weights + math.log1p(-end_prob)
    return SubwordModel(
        vocabulary,
        log_weights,
        math.log(end_prob),
        counts,
        n_texts,
        n_tokens,
        n_distinct,
    )


def score_documents(
    docs: DataFrame, model: SubwordModel, common_words: int = 400_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text, marginalised over all segmentations.
    ``base_score`` is the log10 probability under the word counts with additive smoothing by
    ``SMOOTHING_COUNT``, and ``n_known`` is the number of tokens found in those counts. Up to
    ``common_words`` frequent words are resolved by a map-side lookup and the rest by a join. This
    limit affects performance only, not the result.

    A null or blank text is scored as just the end token. Rows with a duplicate or null id are each
    scored by their own text, and other columns are ignored.
    """
    common_scores = materialize(
        _sum_common_word_scores(docs, _build_common_word_lookup(model, common_words))
    )
    rare_words = common_scores.select("row_id", F.explode("rare").alias("text"))
    rare_scores = (
        _score_words(lookup(rare_words, model.word_counts, ["text"]), model)
        .groupBy("row_id")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum("base").alias("rare_base"),
            F.sum("marginal").alias("rare_marginal"),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_known = F.col("n_common") + F.zeroifnull("rare_known") + min(model.texts, 1)
    base = (
        F.col("base")
        + F.zeroifnull("rare_base")
        + math.log10(model.texts + SMOOTHING_COUNT)
    )
    log_normaliser = math.log10(
        model.tokens + SMOOTHING_COUNT * (model.distinct_tokens + 1)
    )
    marginal = F.col("marginal") + F.zeroifnull("rare_marginal") + model.log_end
    return common_scores.join(rare_scores, "row_id", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (base - n_tokens * log_normaliser).alias("base_score"),
        (marginal / math.log(10)).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        distinct_words, codes = TokenisedTexts(batch["text"], NON_SPACE).distinct()
        yield {"text": distinct_words, "count": np.bincount(codes)}
        yield {"text": [""], "count": [len(batch)]}


def _compute_expected_counts(
    words: DataFrame, vocabulary: Vocabulary, log_weights: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(log_weights))
        for batch in batches:
            lattice = Lattice(batch["text"], vocabulary)
            counts += lattice.expected_counts(log_weights, batch["count"].to_numpy())
        yield {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}

    schema = "piece bigint, uses double"
    partial_counts = map_partition_batches(
        words, run_e_step, schema, "count", batch_bytes=_WORD_BATCH_BYTES
    )
    piece_ids, total_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(piece_ids.to_numpy(), total_counts.to_numpy(), len(log_weights))


def _score_words(words: DataFrame, model: SubwordModel) -> DataFrame:
    """Add the ``base`` and ``marginal`` score contributions of each word (``text``, ``count``)."""
    vocabulary = model.vocabulary
    log_weights = model.log_weights

    def compute(texts: pa.Array) -> Columns:
        encoded = texts.dictionary_encode()
        marginals = Lattice(encoded.dictionary, vocabulary).log_marginals(log_weights)
        return {"marginal": marginals[encoded.indices.to_numpy()]}

    scored = with_computed_columns(
        words, compute, "marginal double", batch_bytes=_WORD_BATCH_BYTES
    )
    return scored.withColumn("base", F.log10(F.zeroifnull("count") + SMOOTHING_COUNT))


def _build_common_word_lookup(model: SubwordModel, limit: int) -> pa.Table:
    """Score the most frequent short words, taking whole frequency buckets that fit in ``limit``."""
    short_words = model.word_counts.filter(
        F.octet_length("text").between(1, _MAX_COMMON_WORD_BYTES)
    )
    rarity = -F.floor(4 * F.log2("count"))
    histogram = (
        short_words.groupBy(rarity.alias("rarity"))
        .agg(F.count("*"))
        .toArrow()
        .sort_by("rarity")
    )
    buckets, sizes = (column.to_numpy() for column in histogram.columns)
    common_words = short_words.filter(
        rarity.isin(buckets[np.cumsum(sizes) <= limit].tolist())
    )
    return _score_words(common_words, model).drop("count").toArrow().combine_chunks()


def _sum_common_word_scores(docs: DataFrame, common_lookup: pa.Table) -> DataFrame:
    """Sum the scores of each row's common words and collect its remaining words in ``rare``."""

    def compute(texts: pa.Array) -> Columns:
        words = TokenisedTexts(texts, NON_SPACE)
        strings = words.strings()
        indices = pc.index_in(strings, common_lookup["text"]).fill_null(-1).to_numpy()
        matches = Segments(words.texts.sum(indices >= 0))
        rare_words = Segments(words.texts.sizes - matches.sizes).pack(
            strings.filter(indices < 0)
        )
        indices = indices[indices >= 0]
        sums = {
            name: matches.sum(common_lookup[name].to_numpy()[indices])
            for name in ("base", "marginal")
        }
        return {
            "n_words": words.texts.sizes,
            "n_common": matches.sizes,
            "rare": rare_words,
            **sums,
        }

    schema = "n_words bigint, n_common bigint, base double, marginal double, rare array<string>"
    scored = with_computed_columns(
        docs.select("doc_id", "text"), compute, schema, batch_bytes=_TEXT_BATCH_BYTES
    )
    return scored.drop("text").withColumn("row_id", F.monotonically_increasing_id())
