"""64-bit hashing of words, n-grams and shingle sets."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbtide.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(
    texts: pa.Array, separators: bytes = WHITESPACE, stem_bytes: int = 0
) -> RaggedArray:
    """Hash each text's words after ASCII lowercasing, truncating them to ``stem_bytes`` if set.

    ``separators`` must include the space character.
    """
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    padded_texts = to_utf8_bytes(pc.binary_join_element_wise(texts, "", " "))
    data = np.frombuffer(
        padded_texts.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    return RaggedArray(
        _hash_spans(data, starts, ends), np.searchsorted(starts, padded_texts.offsets)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunk hashes, salted by their distance from the end."""
    n_chunks = (ends - starts + 7) >> 3
    remaining_bytes = np.repeat(ends - starts, n_chunks) - 8 * concat_ranges(
        0, n_chunks
    )
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    values = uint64_view[np.repeat(ends, n_chunks) - remaining_bytes]
    values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    values += remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(values), lengths_to_offsets(n_chunks)[:-1])


def ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return each text's word n-gram hashes in order. Texts shorter than ``n`` words have none."""
    counts = np.maximum(words.lengths - n + 1, 0)
    n_windows = max(len(words.values) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(n):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[offset : offset + n_windows]
    return RaggedArray(
        mix64(hashes[concat_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return each text's distinct ``n``-word shingle hashes.

    A text with fewer than ``n`` words yields a single shingle, or none if it has no words.
    """
    words = hash_words(texts)
    pad_lengths = np.where(words.lengths > 0, np.maximum(n - words.lengths, 0), 0)
    if pad_lengths.any():
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        words = RaggedArray(padded, lengths_to_offsets(words.lengths + pad_lengths))
    return ngrams(words, n).distinct()


def variety(words: RaggedArray) -> np.ndarray:
    """Return each text's ratio of distinct to total word bigrams, or 1 if it has no bigrams."""
    bigrams = ngrams(words, 2)
    return np.maximum(bigrams.distinct().lengths, 1) / np.maximum(bigrams.lengths, 1)
