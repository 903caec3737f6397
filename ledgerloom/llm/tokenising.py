"""Produce the same token ids as a ``tokenizers`` file, several times faster for byte-level BPE.

Byte-level BPE never merges across the start of a whitespace run. Texts are therefore split there,
each distinct chunk in a batch is encoded once, and the ids are gathered back per text. Chunks of
one- and two-byte characters are encoded by ``tiktoken`` with the same vocabulary. Other chunks fall
back to the original tokenizer, because the libraries' Unicode tables may differ for them.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import Segments, sorted_distinct

# Pre-tokenisation regex for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_TEXTS_PER_CALL = 64
# tiktoken's regex engine can overflow the stack on a very long chunk.
_MAX_CHUNK_BYTES = 1024
# tiktoken requires at least one special token; this character never appears in its input.
_PLACEHOLDER_SPECIAL_TOKENS = {"\uffff": 2**31}


class Encoder:
    """Encodes texts using a tokenizer's JSON definition, without adding special tokens.

    It is built once and serialised to the tasks, which lazily create only the backends they need.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._ranks = (
            _decode_byte_ranks(spec["model"]["vocab"])
            if _is_plain_byte_bpe(spec)
            else {}
        )
        self._token_bytes = np.zeros(
            max(self._ranks.values(), default=0) + 1, dtype=np.int32
        )
        self._token_bytes[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]
        added_token_patterns = [
            re.escape(token["content"]) for token in spec["added_tokens"]
        ]
        self._unusual = "|".join(
            [r"[^\x00-\x{7ff}]", r"[\x00-\x20\x{85}\x{a0}]$", *added_token_patterns]
        )
        self._tokenizer = self._merger = None

    def encode(self, texts: pa.Array) -> tuple[Segments, np.ndarray]:
        """Return the per-text segments and the flattened token ids of all texts."""
        if not self._ranks:
            return Segments.unpack(self._encode_each(texts))
        text_segments, chunks = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        ids = self._encode_chunks(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            Segments(np.diff(ids.offsets.to_numpy()[text_segments.bounds])),
            ids.values.to_numpy(),
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(chunks, self._unusual).to_numpy(
            zero_copy_only=False
        )
        needs_fallback |= pc.binary_length(chunks).to_numpy() > _MAX_CHUNK_BYTES
        parts = [
            self._merge(chunks.filter(~needs_fallback)),
            self._encode_each(chunks.filter(needs_fallback)),
        ]
        indices = (
            np.where(
                needs_fallback,
                len(parts[0]) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _merge(self, chunks: pa.Array) -> pa.Array:
        """Encode the chunks as one string with tiktoken, then split the ids by byte offset.

        Chunks must not end in whitespace. A chunk that doesn't start with whitespace is prefixed
        with a newline separator, which becomes its own token and is removed afterwards.
        """
        self._merger = self._merger or tiktoken.Encoding(
            "chunks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=_PLACEHOLDER_SPECIAL_TOKENS,
        )
        delimited = pc.replace_substring_regex(
            chunks, r"^[^\t-\r \x{85}\x{a0}](?s:.*)", "\n\\0"
        )
        sizes = pc.binary_length(delimited).to_numpy()
        [joined] = pc.binary_join(
            Segments([len(delimited)]).pack(delimited.cast(pa.string())), ""
        )
        ids = self._merger.encode_to_numpy(joined.as_py(), disallowed_special=())
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), side="right"
        )
        chunk_segments = Segments(np.diff(ends, prepend=0))
        has_separator = sizes > pc.binary_length(chunks).to_numpy()
        separator_indices = chunk_segments.bounds[:-1][has_separator]
        return Segments(chunk_segments.sizes - has_separator).pack(
            np.delete(ids, separator_indices)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        if len(texts) and self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids = [
            np.array(encoding.ids, dtype=np.uint32)
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _split_into_chunks(texts: pa.Array) -> tuple[Segments, pa.Array]:
    """Split texts before each space or newline whose preceding byte can't be whitespace."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data_buffer = large_strings.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[large_strings.offset :][
        : len(large_strings) + 1
    ]
    data = np.frombuffer(data_buffer, dtype=np.uint8)[bounds[0] : bounds[-1]]
    prev_indices = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    prev_indices = prev_indices[~np.isin(data[prev_indices], _WHITESPACE_LAST_BYTES)]
    chunk_offsets = sorted_distinct(
        np.concatenate([bounds, prev_indices + (bounds[0] + 1)])
    )
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
    )
    return Segments(np.diff(np.searchsorted(chunk_offsets, bounds))), chunks


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether the tokenizer only splits on ``_SPLIT_PATTERN`` and merges bytes in id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _decode_byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Invert the byte-to-Unicode mapping, which moves non-printable bytes to U+0100 and up."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(non_printable)}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
