"""Language identification with support for mixed-language documents.

Each language is modelled as a distribution over hashed byte n-grams, which gives every word a
likelihood in every language. A document is modelled as a mixture of a few languages. The mixture
weights are estimated by expectation-maximisation, and a language is added to the mixture only if
it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments, hash_bucket
from ledgerloom.llm.batches import Columns, with_computed_columns, map_partition_batches
from ledgerloom.llm.words import ALPHABETIC, TokenisedTexts
from ledgerloom.storage.scratch import materialized

UNDETERMINED = "und"
MAX_MODEL_LANGUAGES = 400

_NGRAM_ORDERS = (1, 3, 5)
_BUCKET_BITS = 17
# Interpolation weight of the background distribution, averaged over all languages.
_SMOOTHING = 0.02
# Overlapping n-grams overcount the same evidence by roughly this factor.
_NGRAM_OVERLAP_FACTOR = 3.0
# Floor on the likelihood ratio, so that a single word, such as a name, cannot rule out a language.
_WORD_LIKELIHOOD_FLOOR = 1e-3
_EM_STEPS = 12
# Scoring batch size, measured as text bytes times the number of languages.
_BATCH_CELLS = 5 << 20

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``log_likelihoods``, with one 512 KiB row for each of the ``languages``."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def word_likelihoods(self, words: TokenisedTexts) -> np.ndarray:
        """Return a (languages, words) likelihood matrix, relative to each word's best language."""
        distinct_words, word_ids = words.distinct()
        ngrams, buckets_by_order = _hash_ngrams(distinct_words)
        log_probs = np.stack(
            [
                ngrams.sum(sum(row[buckets] for buckets in buckets_by_order))
                for row in self.log_likelihoods
            ]
        )
        return (
            np.exp((log_probs - log_probs.max(axis=0)) / _NGRAM_OVERLAP_FACTOR)
            + _WORD_LIKELIHOOD_FLOOR
        ).take(word_ids, axis=1)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language model from the n-gram counts of every ``text`` with a non-null ``lang``.

    Counts are pre-aggregated by language and hash bucket before the shuffle. Languages with no
    words are omitted. To bound the model size, more than ``MAX_MODEL_LANGUAGES`` languages raise
    ``ValueError``.
    """
    partial_counts_df = map_partition_batches(
        docs.filter(F.isnotnull("lang")),
        _count_ngrams,
        "lang string, bucket int, grams double",
        F.col("lang").cast("string"),
        batch_bytes=1 << 21,
    )
    totals_df = partial_counts_df.groupBy("lang", "bucket").agg(
        F.sum("grams").alias("grams")
    )
    entry = F.struct("bucket", F.col("grams").cast("float").alias("grams"))
    per_language_df = totals_df.groupBy("lang").agg(F.collect_list(entry).alias("seen"))
    with materialized(per_language_df) as materialized_df:
        if materialized_df.count() > MAX_MODEL_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_MODEL_LANGUAGES} values")
        table = (
            materialized_df.select("lang", "seen.bucket", "seen.grams")
            .toArrow()
            .sort_by("lang")
        )

    language_segments, buckets = Segments.unpack(table["bucket"])
    frequencies = np.zeros(
        (len(language_segments), 1 << _BUCKET_BITS), dtype=np.float32
    )
    frequencies[language_segments.owners(), buckets] = Segments.unpack(table["grams"])[
        1
    ]
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (
        frequencies.sum(axis=0) / max(len(language_segments), 1) + 0.5**_BUCKET_BITS
    )
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * background / 2
    return LanguageModel(tuple(table["lang"].to_pylist()), np.log(smoothed))


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_languages: int = 4, penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to each row, using only its full ``text``.

    ``languages`` lists the detected languages by descending share of words, with ties broken
    alphabetically. Each additional language must improve the log-likelihood by more than
    ``penalty`` plus half the log of the word count. ``score`` is the share of the primary language
    ``lang_pred``, discounted when a language outside the mixture fits the text about as well.

    Null texts and texts with no letters are labelled ``und`` with a score of 0, as are all texts
    if the model has no languages. Duplicate rows get identical results. Existing columns with the
    same names are overwritten.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict_batch(texts: pa.Array) -> Columns:
        shares = np.zeros((len(texts), len(language_codes)))
        confidence = np.zeros(len(texts))
        if model.languages:
            rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            words = _words(texts.take(rows_with_letters))
            shares[rows_with_letters, :-1], confidence[rows_with_letters] = (
                infer_mixtures(
                    model.word_likelihoods(words), words.texts, max_languages, penalty
                )
            )
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        is_detected = sorted_shares > 0
        entries = pa.StructArray.from_arrays(
            [
                language_codes.take(order[is_detected]),
                pa.array(sorted_shares[is_detected]),
            ],
            ["lang", "share"],
        )
        return {
            "lang_pred": language_codes.take(
                np.where(is_detected[:, 0], order[:, 0], len(language_codes) - 1)
            ),
            "score": np.clip(sorted_shares[:, 0] * confidence, 0, 1),
            "languages": Segments(is_detected.sum(axis=1)).pack(entries),
        }

    return with_computed_columns(
        docs,
        predict_batch,
        _RESULT_SCHEMA,
        batch_bytes=_BATCH_CELLS // max(len(language_codes), 4),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose primary language is in ``wanted`` and scores at least ``min_score``.

    Rows are returned unchanged, and ``wanted`` defaults to all of the model's languages. Null texts
    and texts with no letters are dropped. A model with no languages cannot classify the remaining
    rows, so it keeps them all.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_wanted = F.col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return predictions_df.filter(is_wanted & (F.col("score") >= min_score)).select(
        "row.*"
    )


def infer_mixtures(
    likelihoods: np.ndarray, texts: Segments, max_languages: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture weights and the probability that its best language is included.

    ``likelihoods`` has shape (languages, words), and every text must be non-empty. Languages are
    added greedily, starting from the best single language. Only texts whose mixture gained a
    language continue to the next iteration.
    """
    monolingual_scores = texts.sum(np.log(likelihoods)).astype(np.float64)
    selected = monolingual_scores.argmax(axis=0)[None, :]
    best_scores = monolingual_scores.max(axis=0)
    active_texts = np.arange(len(texts))
    shares = np.zeros(monolingual_scores.shape)
    shares[selected, active_texts] = 1
    mixture_likelihoods = np.take_along_axis(
        likelihoods, texts.spread(selected), axis=0
    )[0]

    for _ in range(1, min(max_languages, len(likelihoods))):
        potential_gains = texts.sum(
            np.log(np.maximum(likelihoods / mixture_likelihoods, 1))
        )
        np.put_along_axis(potential_gains, selected, -1, axis=0)
        selected = np.vstack([selected, potential_gains.argmax(axis=0)])
        selected_likelihoods = np.take_along_axis(
            likelihoods, texts.spread(selected), axis=0
        )
        proportions, mixture_likelihoods = _expectation_maximisation(
            selected_likelihoods, texts
        )
        scores = texts.sum(np.log(mixture_likelihoods))
        improved = np.flatnonzero(
            scores - best_scores > penalty + np.log(texts.sizes) / 2
        )

        active_texts = active_texts[improved]
        selected = selected[:, improved]
        best_scores = scores[improved]
        shares[selected, active_texts] = proportions[:, improved]
        texts, active_words = texts.select(improved)
        likelihoods = likelihoods[:, active_words]
        mixture_likelihoods = mixture_likelihoods[active_words]

    odds = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
    return (shares / shares.sum(axis=0)).T, (odds * (shares > 0)).sum(
        axis=0
    ) / odds.sum(axis=0)


def _expectation_maximisation(
    likelihoods: np.ndarray, texts: Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted mixture weights per text and each word's likelihood under the mixture."""
    word_counts = texts.sizes.astype(np.float32)
    joint = likelihoods
    for _ in range(_EM_STEPS):
        proportions = texts.sum(joint / joint.sum(axis=0)) / word_counts + 1e-9
        joint = likelihoods * texts.spread(proportions)
    return proportions, joint.sum(axis=0)


def _words(texts: pa.Array) -> TokenisedTexts:
    return TokenisedTexts(pc.utf8_lower(texts), ALPHABETIC)


def _hash_ngrams(distinct_words: pa.Array) -> tuple[Segments, list[np.ndarray]]:
    """Hash the n-grams of each space-padded word.

    Returns the per-word n-gram segments and one array of hash buckets per n-gram order.
    """
    words = TokenisedTexts(distinct_words, ALPHABETIC)
    ngrams = Segments(words.lengths + 1)
    starts = ngrams.ranges(words.starts - 1)
    byte_windows = words.read(
        starts, ngrams.spread(words.starts + words.lengths + 1) - starts
    )
    masks = [np.uint64(256**order - 1) for order in _NGRAM_ORDERS]
    return ngrams, [hash_bucket(byte_windows | ~mask, _BUCKET_BITS) for mask in masks]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            distinct_words, word_ids = _words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).distinct()
            ngrams, buckets_by_order = _hash_ngrams(distinct_words)
            ngram_counts = ngrams.spread(np.bincount(word_ids).astype(np.float64))
            for buckets in buckets_by_order:
                totals[lang.as_py()] += np.bincount(
                    buckets, ngram_counts, 1 << _BUCKET_BITS
                )
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(lang, len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "grams": counts[nonzero_buckets],
        }
