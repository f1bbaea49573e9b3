"""Vectorized tokenization of text batches into 64-bit word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riglake.llm.arrays import flatten_bytes, splitmix64_mix

_SPACE = ord(" ")
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if bytes([code]).isspace() else code for code in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    code if code > 127 or bytes([code]).isalnum() else _SPACE for code in range(256)
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(NamedTuple):
    """Flattened word hashes in text order, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def hash_whitespace_tokens(texts: pa.Array) -> WordHashes:
    """Split on ASCII whitespace and hash each token, lowercasing ASCII letters only."""
    return _hash_tokens(texts, _WHITESPACE_TRANSLATION)


def hash_alphanumeric_tokens(texts: pa.Array) -> WordHashes:
    """Hash each lowercased run of letters and digits, treating punctuation and whitespace as delimiters."""
    return _hash_tokens(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _PUNCTUATION_TRANSLATION,
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive words, including windows that cross text boundaries."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return splitmix64_mix(ngram_hashes)


def _hash_tokens(texts: pa.Array, translation_table: bytes) -> WordHashes:
    raw, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = b" " + raw.tobytes().translate(translation_table) + b" " * 8
    in_token = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read tokens eight bytes at a time through an overlapping uint64 view with a one-byte stride.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64_mix(
        lengths.view(np.uint64) * _HASH_MULTIPLIER
        ^ uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = splitmix64_mix(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return WordHashes(hashes, np.diff(np.searchsorted(starts, text_offsets + 1)))
