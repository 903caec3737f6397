"""Tokenise and hash a batch of texts without creating a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.arrays import GOLDEN_RATIO, Segments, splitmix64

SPACE = ord(" ")

# Words up to this length are hashed in vectorised 8-byte chunks; longer words one at a time.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z, then maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Translation tables defining word characters. Non-ASCII characters are always word characters.
NON_SPACE = build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
ALPHABETIC = build_translation_table(rb"[\x00-\x60\x7B-\x7F]")


class TokenisedTexts:
    """The words of non-null texts, stored as ``starts`` and ``lengths`` in the buffer ``data``.

    ``texts`` segments the words by source text. Every word in ``data`` has a space on both
    sides.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self.data = np.frombuffer(joined, dtype=np.uint8)
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
        self.texts = Segments(
            np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        offsets = pa.py_buffer(Segments(self.lengths).bounds)
        content = pa.py_buffer(self.data.tobytes().translate(None, b" "))
        return pa.LargeStringArray.from_buffers(len(self), offsets, content).cast(
            pa.string()
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes of ``data`` at each start offset as a little-endian uint64."""
        windows = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,)
        )
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        seeds = self.lengths.view(np.uint64) * GOLDEN_RATIO
        hashes = splitmix64(self.read(self.starts, self.lengths) + seeds)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            bytes_left = self.lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending] ^ self.read(self.starts[pending] + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.texts.spread(self.texts.bounds[1:]) - np.arange(len(self))


def hash_ngrams(
    word_hashes: np.ndarray, remaining: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncated at the end of its text.

    The hash depends only on the words in the n-gram, not on the requested ``ngram_size``.
    """
    ngram_hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        multiplier = np.uint64(pow(int(GOLDEN_RATIO), offset, 1 << 64))
        ngram_hashes[:-offset] += (
            word_hashes[offset:] * multiplier * (remaining[:-offset] > offset)
        )
    return splitmix64(ngram_hashes)


def build_shingles(
    words: TokenisedTexts, shingle_size: int
) -> tuple[Segments, np.ndarray]:
    """Return each text's hashed shingles in order. A text shorter than a shingle counts as one."""
    word_counts = words.texts.sizes
    segments = Segments(
        np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    )
    ngram_hashes = hash_ngrams(words.hashes(), words.remaining(), shingle_size)
    return segments, ngram_hashes[segments.ranges(words.texts.bounds[:-1])]
