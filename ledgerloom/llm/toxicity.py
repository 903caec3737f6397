"""Toxicity classifier: logistic regression trained with FTRL-proximal.

Each text is represented as the set of its hashed words, word stems, bigrams and skip-grams.
Features record presence rather than frequency, so an insult isn't diluted in a long text. Hashes
keep all 64 bits, because in a small hash table a long text would collide with an insult's weight by
chance. The L1 penalty makes the model sparse, and only non-zero weights are sent to the tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO,
    Segments,
    hash_bucket,
    splitmix64,
    sorted_distinct,
)
from ledgerloom.llm.batches import Columns, with_computed_columns, map_partition_batches
from ledgerloom.llm.learning import (
    SampleLimit,
    SparseRows,
    sample_labelled_documents,
    mini_batches,
    prior_logit,
    sigmoid,
)
from ledgerloom.llm.words import ALPHANUMERIC, TokenisedTexts

# Distances between paired words: 1 gives bigrams, the rest give skip-grams.
_SKIP_GRAM_DISTANCES = (1, 2, 3)
# Prefix lengths in bytes, used as stems to match a word's inflected and compound forms.
_STEM_BYTES = (4, 5, 6, 8)
# Likelihood-ratio statistics: the noise threshold, and the excess over it that gives half weight.
_SIGNIFICANCE_THRESHOLD = 8
_HALF_WEIGHT_SIGNIFICANCE = 60
_LEARNING_RATE = 6.0
_BATCH_ROWS = 16
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A ``bias``, the sorted hashes of the selected ``features``, and their ``weights``."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


class FtrlProximal:
    """Follow-the-regularised-leader optimiser for logistic regression (McMahan et al., 2013)."""

    def __init__(self, features: int, learning_rate: float, l1: float, l2: float = 0.0):
        self._rate = learning_rate
        self._l1 = l1
        self._l2 = l2
        self._pull = np.zeros(features)
        self._squares = np.zeros(features)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights. Each is exactly 0 until its gradients outweigh ``l1``."""
        z = self._pull[features]
        denominator = (1 + np.sqrt(self._squares[features])) / self._rate + self._l2
        return -np.sign(z) * np.maximum(np.abs(z) - self._l1, 0) / denominator

    def learn(self, batch: SparseRows, labels: np.ndarray, offset: float = 0.0) -> None:
        """Run one update step. Per-feature learning rates decay as squared gradients accumulate."""
        active, inverse = np.unique(batch.features, return_inverse=True)
        weights = self.weights(active)
        errors = (
            sigmoid(offset + batch.rows.sum(weights[inverse] * batch.values)) - labels
        )
        gradient = np.bincount(inverse, batch.rows.spread(errors) * batch.values)
        prev_squares = self._squares[active]
        self._squares[active] += np.square(gradient)
        sigma = (np.sqrt(self._squares[active]) - np.sqrt(prev_squares)) / self._rate
        self._pull[active] += gradient - sigma * weights


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    l1: float = 1.0,
    limit: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label`` 1 if toxic) on a sample capped by ``limit``.

    A feature must occur in at least two toxic documents to be a candidate, so the sample limit also
    bounds the model size. With no labels, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(docs.select("doc_id", "text"), labels, limit)
    targets = (
        sample.select("draw", "label").toArrow().sort_by("draw")["label"].to_numpy()
    )
    candidates = _select_candidate_features(sample)
    scales = _compute_feature_scales(
        _count_features_by_label(sample, candidates), prior_logit(targets)
    )
    selected = candidates[scales > 0]

    def featurise_batch(texts: pa.Array) -> Columns:
        segments, indices = _find_feature_indices(texts, selected)
        return {"places": segments.pack(indices.astype(np.int32))}

    featurised = with_computed_columns(
        sample, featurise_batch, "places array<int>"
    ).select("draw", "places")
    segments, indices = Segments.unpack(featurised.toArrow().sort_by("draw")["places"])
    return _train_classifier(
        selected, scales[scales > 0], segments, indices, targets, l1
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's ``text`` is toxic.

    A null or empty text is scored like a text with none of the model's features. Duplicate rows get
    equal scores, and an existing ``score`` column is replaced.
    Texts are never truncated, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> Columns:
        segments, indices = _find_feature_indices(texts, model.features)
        return {"score": sigmoid(model.bias + segments.sum(model.weights[indices]))}

    return with_computed_columns(docs, score_batch, "score double")


def _select_candidate_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the features that occur in at least two toxic texts."""

    def extract_distinct_features(texts: pa.Array) -> Columns:
        segments, features = _hash_features(texts)
        feature_sets = [
            sorted_distinct(hashes.ravel()) for hashes in segments.split(features.T)
        ]
        flattened = np.concatenate(feature_sets).view(np.int64)
        return {
            "features": Segments([len(hashes) for hashes in feature_sets]).pack(
                flattened
            )
        }

    candidates = (
        with_computed_columns(
            sample.filter("label > 0"),
            extract_distinct_features,
            "features array<bigint>",
        )
        .select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .filter("count > 1 AND feature <> 0")
    )
    return np.sort(
        candidates.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _count_features_by_label(sample: DataFrame, features: np.ndarray) -> np.ndarray:
    """Return each feature's document frequency in toxic texts (row 0) and clean texts (row 1)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        toxic, clean = np.zeros((2, len(features)))
        for batch in batches:
            segments, indices = _find_feature_indices(batch["text"], features)
            labels = segments.spread(batch["label"].to_numpy())
            toxic += np.bincount(indices, labels, len(features))
            clean += np.bincount(indices, 1 - labels, len(features))
        seen = np.flatnonzero(toxic + clean)
        yield {"place": seen, "toxic": toxic[seen], "clean": clean[seen]}

    partial_counts = map_partition_batches(
        sample, count_partition, "place bigint, toxic double, clean double", "label"
    )
    indices, *sums = (
        partial_counts.groupBy("place").sum("toxic", "clean").toArrow().columns
    )
    return np.stack(
        [
            np.bincount(indices.to_numpy(), counts.to_numpy(), len(features))
            for counts in sums
        ]
    )


def _train_classifier(
    features: np.ndarray,
    scales: np.ndarray,
    segments: Segments,
    indices: np.ndarray,
    labels: np.ndarray,
    l1: float,
) -> ToxicityModel:
    # Model the bias as an extra feature that is present in every text.
    scales = np.append(scales, 1.0)
    indices = np.insert(indices, segments.bounds[1:], len(features))
    inputs = SparseRows(Segments(segments.sizes + 1), indices, scales[indices])

    optimiser = FtrlProximal(len(scales), _LEARNING_RATE, l1)
    prior = prior_logit(labels)
    num_steps = max(5 * len(labels) // _BATCH_ROWS, 2000)
    for batch_indices in mini_batches(len(labels), _BATCH_ROWS, num_steps):
        optimiser.learn(inputs.take(batch_indices), labels[batch_indices], prior)
    weights = optimiser.weights() * scales
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(prior + weights[-1], features[nonzero], weights[nonzero])


def _compute_feature_scales(counts: np.ndarray, prior: float) -> np.ndarray:
    """Compute each feature's input value when present, based on how well it separates the classes.

    A text has thousands of features, of which few are informative. With equal values, the model
    would overfit the rest before learning those few, so each value is the absolute naive Bayes
    log-ratio, shrunk according to its likelihood-ratio statistic.
    """
    class_priors = sigmoid([[prior], [-prior]])
    expected = counts.sum(axis=0) * class_priors
    g_statistic = 2 * (counts * np.log((counts + 1e-9) / expected)).sum(axis=0)
    toxic, clean = counts + class_priors
    log_ratio = np.log(toxic / clean) - prior
    excess = np.maximum(g_statistic - _SIGNIFICANCE_THRESHOLD, 0)
    return np.abs(log_ratio) * excess / (excess + _HALF_WEIGHT_SIGNIFICANCE)


def _hash_features(texts: pa.Array) -> tuple[Segments, np.ndarray]:
    """Hash the features starting at each word, one column per word; 0 means no feature."""
    words = TokenisedTexts(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()
    remaining = words.remaining()
    prefixes = words.read(words.starts, words.lengths)
    stems = [
        (prefixes | ~np.uint64(256**size - 1)) * (words.lengths >= size)
        for size in _STEM_BYTES
    ]
    left_hashes = splitmix64(hashes)
    pairs = [
        (left_hashes + np.roll(hashes, -gap) * (GOLDEN_RATIO + np.uint64(2 * gap)))
        * (remaining > gap)
        for gap in _SKIP_GRAM_DISTANCES
    ]
    return words.texts, np.stack([hashes, *stems, *pairs])


def _find_feature_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[Segments, np.ndarray]:
    """Return the indices of each text's features in ``vocabulary``, a sorted array of hashes."""
    segments, features = _hash_features(texts)
    prefilter = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
    prefilter[hash_bucket(vocabulary, _PREFILTER_BITS)] = True
    text_indices, keys = segments.owners(), []
    for hashes in features:
        candidates = np.flatnonzero(prefilter[hash_bucket(hashes, _PREFILTER_BITS)])
        indices = (
            pc.index_in(hashes[candidates], pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        keys.append(((text_indices[candidates] << 32) | indices)[indices >= 0])
    distinct_keys = sorted_distinct(np.concatenate(keys))
    return (
        Segments(np.bincount(distinct_keys >> 32, minlength=len(texts))),
        distinct_keys & 0xFFFFFFFF,
    )
