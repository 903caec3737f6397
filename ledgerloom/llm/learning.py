"""Shared utilities for the text classifiers: bounded training samples and sparse feature rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments
from ledgerloom.storage.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of labelled ``rows`` and total ``text_bytes`` in a training sample."""

    rows: int = 16_000
    text_bytes: int = 48 << 20


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix of ``features`` (column indices) and their ``values``."""

    rows: Segments
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        rows, entries = self.rows.select(indices)
        return SparseRows(rows, self.features[entries], self.values[entries])


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Sample whole documents up to ``limit``, adding their ``label`` and the sort key ``draw``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and
    multiple labels for a document are averaged. Documents are deduplicated by id. ``draw`` is a
    hash of the id, so the sample does not depend on how the tables are partitioned.
    """
    label = F.col("label").cast("double")
    valid_labels_df = labels.filter(label.isin(0, 1) & F.isnotnull("doc_id"))
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first so the final top-k does not receive ``limit.rows`` rows from every partition.
    sampled_labels_df = (
        valid_labels_df.filter(
            sample_key <= 4 * limit.rows / max(valid_labels_df.count(), 1)
        )
        .groupBy("doc_id", sample_key.alias("draw"))
        .agg(F.avg(label).alias("label"))
        .orderBy("draw")
        .limit(limit.rows)
    )
    sample_df = materialize(
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("row").alias("row"))
        .select("draw", "label", "row.*")
    )
    sizes = sample_df.select(
        "draw", F.expr("coalesce(octet_length(text), 0)")
    ).toArrow()
    sample_keys, text_bytes = (
        column.to_numpy() for column in sizes.sort_by("draw").columns
    )
    keys_over_limit = sample_keys[
        np.cumsum(text_bytes, dtype=np.int64) > limit.text_bytes
    ]
    return (
        sample_df.filter(F.col("draw") < keys_over_limit[0])
        if len(keys_over_limit)
        else sample_df
    )


def mini_batches(
    num_rows: int, batch_size: int, num_steps: int
) -> Iterator[np.ndarray]:
    """Yield a mini-batch of row indices for each step, reshuffling the rows every epoch."""

    def generate_batches() -> Iterator[np.ndarray]:
        rng = np.random.default_rng(0)
        while num_rows:
            yield from np.array_split(
                rng.permutation(num_rows), -(-num_rows // batch_size)
            )

    return islice(generate_batches(), num_steps)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, dtype=np.float64) / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, with Laplace (add-one) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
