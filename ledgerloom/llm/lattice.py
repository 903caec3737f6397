"""Subword lattices that marginalise over all segmentations of a word in log space.

Under a unigram model, the probability of a segmentation is the product of its piece probabilities.
Each word includes its leading space and no piece spans two words, so a text's lattice is the
concatenation of its word lattices and each distinct word only needs to be evaluated once.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.words import NON_SPACE, TokenisedTexts

_ZIPF_SHIFT = 100


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of subword pieces, with their log-probabilities from the vocabulary file.

    ``steps[i]`` is the transition into node ``i + 1``, encoded as ``parent * 256 + byte``.
    ``piece_at[i + 1]`` is the id of the piece that ends at that node, or -1 if there is none.
    """

    steps: pd.Index
    piece_at: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from log-weights.

        Missing single bytes are added with the minimum score, so any text can be segmented.
        """
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, dtype=np.int32)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        log_weights = np.array(list(scores.values()))
        return cls(
            pd.Index(list(transitions)),
            piece_at,
            log_weights - np.logaddexp.reduce(log_weights),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model that can occur in lower-cased words.

        Unigram scores are log-probabilities and are used as is. BPE scores are ranks and are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        predicates = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        special_mask = np.any([predicate(ids) for predicate in predicates], axis=0)
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_SHIFT
            )
        pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        return cls.of(
            {
                piece: score
                for piece, score, is_special in zip(
                    pieces, scores.tolist(), special_mask
                )
                if not is_special
                and piece == piece.translate(NON_SPACE)
                and b" " not in piece[1:]
            }
        )

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of every match in a byte array."""
        padded = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), dtype=np.int64)
        matches = []
        while not matches or len(starts):
            nodes = (
                self.steps.get_indexer(nodes * 256 + padded[starts + len(matches)]) + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            terminal = np.flatnonzero(self.piece_at[nodes] >= 0)
            match_starts = starts[terminal]
            matches.append(
                (
                    match_starts,
                    match_starts + len(matches) + 1,
                    self.piece_at[nodes[terminal]],
                )
            )
        return tuple(np.concatenate(column) for column in zip(*matches))


class Lattice:
    """Segmentation lattices for a batch of words, evaluated with vectorised operations.

    Lattices are split into independent spans at every position that no piece crosses, so even very
    long words rarely need many iterations.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        tokens = TokenisedTexts(words, NON_SPACE)
        num_bytes = int(tokens.lengths.sum()) + len(tokens)
        starts, ends, self._pieces = vocabulary.occurrences(tokens.data[:num_bytes])
        start_counts, end_counts = (
            np.bincount(offsets, minlength=num_bytes + 1)
            for offsets in (starts + 1, ends)
        )
        split_points = np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)
        self._words = Segments(
            np.diff(
                np.searchsorted(split_points, np.append(tokens.starts - 1, num_bytes))
            )
        )
        # A span of n bytes has n + 1 states.
        self._states = Segments(np.diff(split_points) + 1)
        self._stretch = Segments(np.diff(split_points)).owners()[starts]
        self._sources, self._targets = starts + self._stretch, ends + self._stretch

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log-probability, marginalised over all segmentations."""
        forward = self._forward(log_weights[self._pieces])
        return self._words.sum(forward[self._states.bounds[1:] - 1])

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        edge_weights = log_weights[self._pieces]
        final_states = self._states.bounds[1:] - 1
        forward = self._forward(edge_weights)
        backward = self._recur(final_states, self._targets, self._sources, edge_weights)
        edge_scores = forward[self._sources] + edge_weights + backward[self._targets]
        log_scales = np.log(self._words.spread(word_counts)) - forward[final_states]
        return np.bincount(
            self._pieces,
            np.exp(edge_scores + log_scales[self._stretch]),
            len(log_weights),
        )

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        return self._recur(
            self._states.bounds[:-1], self._sources, self._targets, edge_weights
        )

    def _recur(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        edge_weights: np.ndarray,
    ) -> np.ndarray:
        """Return, for each state, the log of the total weight of paths from its span's origin."""
        depths = np.abs(sources - origins[self._stretch])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        state_scores = np.full(self._states.bounds[-1], -np.inf)
        state_scores[origins] = 0
        # Edges at the same depth never share a target, so they can be updated together.
        for edges in Segments(np.bincount(depths)).split(order):
            incoming_scores = state_scores[sources[edges]] + edge_weights[edges]
            next_states = targets[edges]
            state_scores[next_states] = np.logaddexp(
                state_scores[next_states], incoming_scores
            )
        return state_scores
