"""Score document quality with a factorisation machine.

The features are structural text statistics, hashed words and hashed metadata. Each feature has a
linear weight and a latent vector, and pairwise interactions are the dot products of those vectors.
The interactions sum to ``((sum of vectors)² - sum of squares) / 2``, so scoring is linear in the
length of the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments, run_start_mask
from ledgerloom.llm.batches import Columns, with_computed_columns
from ledgerloom.llm.learning import (
    SampleLimit,
    SparseRows,
    sample_labelled_documents,
    mini_batches,
    prior_logit,
    sigmoid,
)
from ledgerloom.llm.words import NON_SPACE, TokenisedTexts, hash_ngrams

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
    b"\n",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
# Prevents standardisation from amplifying noise in low-variance statistics.
_MIN_FEATURE_SCALE = 0.1
_NUM_BUCKETS = 1 << 16
_BATCH_ROWS = 64


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a ``bias``, plus a ``linear`` weight and ``factors`` column per feature."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, inputs: SparseRows) -> np.ndarray:
        """Return the log-odds for each row."""
        scaled = self.factors.take(inputs.features, axis=1) * inputs.values
        entry_terms = (
            self.linear[inputs.features] * inputs.values
            - np.square(scaled).sum(axis=0) / 2
        )
        return (
            self.bias
            + inputs.rows.sum(entry_terms)
            + np.square(inputs.rows.sum(scaled)).sum(axis=0) / 2
        )

    def slopes(self, inputs: SparseRows) -> np.ndarray:
        """Return the logit's gradient with respect to each entry's weight, then its factors."""
        scaled = self.factors.take(inputs.features, axis=1) * inputs.values
        sum_of_others = inputs.rows.spread(inputs.rows.sum(scaled)) - scaled
        return np.vstack([inputs.values, sum_of_others * inputs.values])


@dataclass(frozen=True)
class QualityModel:
    """A trained ``machine``, its ``metadata`` columns and its standardisation parameters."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    sample_limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label`` 0 or 1), sampling up to ``sample_limit``.

    Each ``metadata`` column is treated as categorical, with null as its own category. If there are
    no labels, the model scores every text 0.5.
    """

    def featurise_batch(texts: pa.Array, categories: pa.Array) -> Columns:
        statistics, hashed = _extract_features(texts, categories)
        return {
            "statistics": Segments(np.full(len(texts), _NUM_STATISTICS)).pack(
                statistics.ravel()
            ),
            "features": hashed.rows.pack(hashed.features.astype(np.int32)),
            "values": hashed.rows.pack(hashed.values),
        }

    sample_df = sample_labelled_documents(
        docs.select("doc_id", "text", _hash_categories(metadata)), labels, sample_limit
    )
    schema = "statistics array<float>, features array<int>, values array<float>"
    features_df = with_computed_columns(
        sample_df, featurise_batch, schema, F.col("categories")
    )
    table = features_df.drop("text", "categories").toArrow().sort_by("draw")

    statistics = Segments.unpack(table["statistics"])[1].reshape(-1, _NUM_STATISTICS)
    mean = statistics.sum(axis=0) / max(len(table), 1)
    variance = np.square(statistics - mean).sum(axis=0) / max(len(table), 1)
    scale = np.sqrt(variance) + _MIN_FEATURE_SCALE
    hashed = SparseRows(
        *Segments.unpack(table["features"]), Segments.unpack(table["values"])[1]
    )
    inputs = _with_statistics(hashed, (statistics - mean) / scale)
    machine = train_factorisation_machine(
        inputs, table["label"].to_numpy(), _NUM_BUCKETS + _NUM_STATISTICS, rank
    )
    return QualityModel(machine, tuple(metadata), mean, scale)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1.

    Null text is treated as empty. Duplicate rows get the same score, and an existing ``score``
    column is replaced. Texts are never truncated, and an empty input returns no rows.
    """

    def score_batch(texts: pa.Array, categories: pa.Array) -> Columns:
        statistics, hashed = _extract_features(texts, categories)
        inputs = _with_statistics(hashed, (statistics - model.centre) / model.spread)
        return {"score": sigmoid(model.machine.logits(inputs))}

    return with_computed_columns(
        docs, score_batch, "score double", _hash_categories(model.metadata)
    )


def train_factorisation_machine(
    inputs: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    steps: int = 400,
    learning_rate: float = 0.15,
    weight_decay: float = 3e-3,
) -> FactorisationMachine:
    """Minimise the logistic loss with AdaGrad, which adapts the learning rate per parameter."""
    parameters = np.zeros((1 + rank, num_features), dtype=np.float32)
    seen_features = np.flatnonzero(np.bincount(inputs.features))
    parameters[1:, seen_features] = np.random.default_rng(0).normal(
        0, 0.02, (rank, len(seen_features))
    )
    accumulator = np.full_like(parameters, 1e-4)
    bias, bias_accumulator = prior_logit(labels), 1e-4

    for batch_indices in mini_batches(len(labels), _BATCH_ROWS, steps):
        batch = inputs.take(batch_indices)
        machine = FactorisationMachine(bias, *_split_parameters(parameters))
        errors = (sigmoid(machine.logits(batch)) - labels[batch_indices]) / len(
            batch_indices
        )
        active_features, inverse = np.unique(batch.features, return_inverse=True)
        entry_gradients = machine.slopes(batch) * batch.rows.spread(errors)
        gradient = np.stack(
            [np.bincount(inverse, component) for component in entry_gradients]
        )
        gradient += weight_decay * parameters[:, active_features]
        accumulator[:, active_features] += np.square(gradient)
        parameters[:, active_features] -= (
            learning_rate * gradient / np.sqrt(accumulator[:, active_features])
        )
        bias_accumulator += errors.sum() ** 2
        bias -= learning_rate * errors.sum() / np.sqrt(bias_accumulator)
    return FactorisationMachine(bias, *_split_parameters(parameters))


def _split_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return parameters[0], parameters[1:]


def _hash_categories(metadata: Sequence[str]) -> Column:
    hashes = [F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata]
    return F.array(*hashes).cast("array<bigint>").alias("categories")


def _extract_features(
    texts: pa.Array, categories: pa.Array
) -> tuple[np.ndarray, SparseRows]:
    """Return each text's statistics and its hashed term frequencies and categories."""
    words = TokenisedTexts(texts, NON_SPACE)
    hashes = words.hashes()
    remaining = words.remaining()
    num_words = np.maximum(words.texts.sizes, 1)
    term_segments, term_hashes, counts = _count_per_text(words.texts, hashes)
    trigram_segments, _, _ = _count_per_text(
        words.texts, hash_ngrams(hashes, remaining, 3)
    )
    is_adjacent_repeat = (hashes == np.roll(hashes, -1)) & (remaining > 1)
    statistics = np.column_stack(
        [
            np.sqrt(_byte_class_fractions(texts)),
            np.log1p(words.texts.sizes),
            np.log1p(words.texts.sum(words.lengths) / num_words),
            1 / np.sqrt(num_words),
            words.texts.sum(words.lengths <= 3) / num_words,
            words.texts.sum(is_adjacent_repeat) / num_words,
            term_segments.reduce(np.maximum, counts - 1) / num_words,
            (words.texts.sizes - term_segments.sizes) / num_words,
            (words.texts.sizes - trigram_segments.sizes) / num_words,
        ]
    )
    term_frequencies = (counts / term_segments.spread(num_words)).astype(np.float32)
    hashed = SparseRows(term_segments, term_hashes % _NUM_BUCKETS, term_frequencies)
    category_segments, category_hashes = Segments.unpack(categories)
    return statistics.astype(np.float32), _append_features(
        hashed, category_segments, category_hashes % _NUM_BUCKETS, 1
    )


def _with_statistics(hashed: SparseRows, standardised: np.ndarray) -> SparseRows:
    segments = Segments(np.full(len(standardised), _NUM_STATISTICS))
    values = standardised.clip(-5, 5).ravel()
    return _append_features(hashed, segments, _NUM_BUCKETS + segments.places(), values)


def _append_features(
    inputs: SparseRows,
    new_segments: Segments,
    features: np.ndarray,
    values: np.ndarray | float,
) -> SparseRows:
    row_ends = new_segments.spread(inputs.rows.bounds[1:])
    return SparseRows(
        Segments(inputs.rows.sizes + new_segments.sizes),
        np.insert(inputs.features, row_ends, features),
        np.insert(inputs.values, row_ends, values),
    )


def _count_per_text(
    texts: Segments, hashes: np.ndarray
) -> tuple[Segments, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes, truncated to 40 bits, and their counts."""
    keys = np.sort((texts.owners() << 40) | (hashes >> np.uint64(24)).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    segments = Segments(np.bincount(keys[run_starts] >> 40, minlength=len(texts)))
    return (
        segments,
        keys[run_starts] & ((1 << 40) - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    sizes = np.array([len(text) for text in encoded])
    class_ids = np.frombuffer(
        b"".join(encoded).translate(_BYTE_CLASS_TABLE), dtype=np.uint8
    )
    positions = np.flatnonzero(class_ids > 0)
    text_indices = Segments(
        np.diff(np.searchsorted(positions, np.cumsum(sizes)), prepend=0)
    ).owners()
    flat_indices = text_indices * len(_BYTE_CLASSES) + class_ids[positions] - 1
    counts = np.bincount(flat_indices, minlength=len(texts) * len(_BYTE_CLASSES))
    return counts.reshape(len(texts), -1) / np.maximum(sizes, 1)[:, None]
