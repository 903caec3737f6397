"""An inverted file with product-quantised residuals (Jégou et al., 2011), for unit vectors."""

import math
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import Segments

_MAX_SUBSPACES = 16
_CODEBOOK_SIZE = 256
_ROWS_PER_CENTRE = 24
_LLOYD_STEPS = 6
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser: list ``centres``, one codebook per subspace and a probing ``margin``."""

    centres: np.ndarray
    codebooks: list[np.ndarray]
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, threshold: float, safety: float
    ) -> "Quantiser":
        """Train up to ``lists`` inverted lists on a shuffled sample of unit vectors.

        Two vectors in different lists lie on opposite sides of the hyperplane between the centres,
        so one of them is within half their distance of it. That margin guarantees full recall. In
        high dimensions only a small component of the distance is normal to the hyperplane, so the
        margin is reduced to ``safety`` standard deviations of that component.
        """
        sample = sample[: cls.rows_to_fit(lists)].astype(np.float32)
        centres = _k_means(sample, _select_distinct_seeds(sample, lists, threshold))
        pq_sample = sample[: _CODEBOOK_SIZE * _ROWS_PER_CENTRE]
        residuals = _split_subspaces(
            pq_sample - centres[_find_nearest_centres(pq_sample, centres)]
        )
        codebooks = [_k_means(part, part[:_CODEBOOK_SIZE]) for part in residuals]
        margin_scale = min(safety / math.sqrt(_effective_dimensions(centres)), 1)
        return cls(
            centres, codebooks, margin_scale * math.sqrt(2 - 2 * threshold) / 2 + 1e-5
        )

    @classmethod
    def exhaustive(cls, dimensions: int) -> "Quantiser":
        """Build a quantiser with one list and code at the origin, so every pair is a candidate."""
        origin = np.zeros((1, dimensions), dtype=np.float32)
        return cls(origin, _split_subspaces(origin), 0.0)

    @staticmethod
    def rows_to_fit(lists: int) -> int:
        """Return the maximum number of sample rows that ``fit`` uses."""
        return max(lists, _CODEBOOK_SIZE) * _ROWS_PER_CENTRE

    def assign(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, Segments, np.ndarray]:
        """Return each vector's nearest list and the lists to probe (all within the margin)."""
        list_ids, probe_counts, probes = [], [], []
        squared_norms = np.square(self.centres).sum(axis=1)
        for chunk in _chunk_rows(unit_vectors.astype(np.float32), len(self.centres)):
            distances = squared_norms - 2 * chunk @ self.centres.T
            nearest = distances.argmin(axis=1)
            centre_sq_distances = (
                squared_norms
                + squared_norms[nearest, None]
                - 2 * self.centres[nearest] @ self.centres.T
            )
            excess = distances - distances.min(axis=1, keepdims=True)
            within_margin = excess <= 2 * self.margin * np.sqrt(
                np.maximum(centre_sq_distances, 0)
            )
            list_ids.append(nearest)
            probe_counts.append(within_margin.sum(axis=1))
            probes.append(np.nonzero(within_margin)[1])
        return (
            np.concatenate(list_ids),
            Segments(np.concatenate(probe_counts)),
            np.concatenate(probes),
        )

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ codes (one byte per subspace) and quantisation error norm."""
        parts = _split_subspaces(
            unit_vectors.astype(np.float32) - self.centres[list_ids]
        )
        codes = [
            _find_nearest_centres(part, codebook)
            for part, codebook in zip(parts, self.codebooks)
        ]
        errors = [
            part - codebook[code]
            for part, codebook, code in zip(parts, self.codebooks, codes)
        ]
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return the (members, queries) distance matrix for the encoded members of one list.

        Distances are summed from one small lookup table per subspace, without decoding the members.
        """
        parts = _split_subspaces(queries.astype(np.float32) - self.centres[list_id])
        sq_distances = np.zeros((len(codes), len(queries)), dtype=np.float32)
        for part, codebook, code in zip(parts, self.codebooks, codes.T):
            lookup_table = (
                np.square(codebook).sum(axis=1)[:, None] - 2 * codebook @ part.T
            )
            sq_distances += (lookup_table + np.square(part).sum(axis=1))[code]
        return np.sqrt(np.maximum(sq_distances, 0))


def quantise_to_int8(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's direction as int8 components, and its quantisation error."""
    rounded = np.rint(
        unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    errors = np.linalg.norm(
        rounded / np.linalg.norm(rounded, axis=1)[:, None] - unit_vectors, axis=1
    )
    return rounded.astype(np.int8), errors.astype(np.float32)


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, min(_MAX_SUBSPACES, vectors.shape[1]), axis=1)


def _chunk_rows(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    return np.array_split(
        rows, min(len(rows) * num_columns // _MAX_MATRIX_CELLS + 1, len(rows))
    )


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centres).sum(axis=1) / 2
    chunks = _chunk_rows(points, len(centres))
    return np.concatenate(
        [(chunk @ centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    centres = seeds.copy()
    for _ in range(_LLOYD_STEPS):
        nearest = _find_nearest_centres(points, centres)
        clusters = Segments(np.bincount(nearest, minlength=len(centres)))
        sums = clusters.sum(points[np.argsort(nearest, kind="stable")].T).T
        non_empty = clusters.sizes > 0
        centres[non_empty] = sums[non_empty] / clusters.sizes[non_empty, None]
    return centres


def _select_distinct_seeds(
    sample: np.ndarray, lists: int, threshold: float
) -> np.ndarray:
    """Select seeds with no near-duplicates, so a large duplicate cluster gets only one list."""
    seeds = np.empty((lists, sample.shape[1]), dtype=np.float32)
    num_seeds = 0
    for vector in sample:
        if num_seeds == lists:
            break
        if not (seeds[:num_seeds] @ vector >= threshold).any():
            seeds[num_seeds] = vector
            num_seeds += 1
    return seeds[:num_seeds]


def _effective_dimensions(points: np.ndarray) -> float:
    """Return the effective dimensionality of the points (the participation ratio)."""
    variances = np.linalg.svd(points - points.mean(axis=0), compute_uv=False) ** 2
    return (
        float(variances.sum() ** 2 / np.square(variances).sum())
        if variances.any()
        else 1.0
    )
