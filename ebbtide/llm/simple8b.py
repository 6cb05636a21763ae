"""Vectorized Simple-8b encoding and decoding of token ids (Anh and Moffat, 2010).

The top four bits of each 64-bit word are a selector that gives the count and bit width of the ids
packed into the other 60 bits, least significant first. Ids at or above the *escape* value are
replaced by that value and stored separately, so a rare large id does not increase the bit width
of its neighbors. Words never span blocks of ``IDS_PER_BLOCK`` ids, and per-block offsets allow
decoding to start at any block.
"""

from dataclasses import dataclass

import numpy as np

from ebbtide.llm.arrays import lengths_to_offsets

IDS_PER_BLOCK = 1024

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPES = tuple((1 << width) - 1 for width in (8, 10, 12, 15, 20))
_SAMPLE_SIZE = 4 * IDS_PER_BLOCK
_BLOCK_END = 255


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. Both offset arrays hold the start of each block plus a final end offset."""

    escape: int
    words: np.ndarray
    escaped: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    @property
    def n_bytes(self) -> int:
        return self.words.nbytes + self.escaped.nbytes

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, unpacking only the blocks that contain them."""
        n_blocks = len(self.word_offsets) - 1
        stop = n_blocks * IDS_PER_BLOCK if stop is None else stop
        start_block = min(start // IDS_PER_BLOCK, n_blocks)
        stop_block = min(-(-stop // IDS_PER_BLOCK), n_blocks)
        ids = _unpack_words(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]]
        )
        escaped = self.escaped[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        ids[ids == self.escape] = escaped
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]


def encode(ids: np.ndarray, escape: int | None = None) -> PackedIds:
    """Encode uint32 ids. ``escape`` defaults to the value that compresses the first blocks best."""
    ids = np.asarray(ids, np.uint32)
    if escape is None:
        escape = min(
            _ESCAPES, key=lambda value: encode(ids[:_SAMPLE_SIZE], value).n_bytes
        )
    codes = np.minimum(ids, escape)
    escape_indices = np.flatnonzero(ids >= escape)
    starts, selectors = _choose_selectors(codes)
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(
            SELECTOR_COUNTS[selector] if SELECTOR_BIT_WIDTHS[selector] else 0
        ):
            payload |= (
                codes[word_starts + slot].astype(np.uint64)
                << slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] |= payload
    block_bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    offsets = np.searchsorted(starts, block_bounds), np.searchsorted(
        escape_indices, block_bounds
    )
    return PackedIds(escape, words, ids[escape_indices], *offsets)


def _choose_selectors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, packing words greedily.

    The densest selector that fits is computed for all positions at once. One cursor per block then
    advances word by word, in lockstep. A sentinel width that no selector fits ends each block.
    """
    block_ends = np.minimum(
        np.arange(0, len(codes), IDS_PER_BLOCK) + IDS_PER_BLOCK, len(codes)
    )
    bit_widths = np.frexp(codes.astype(np.float32))[1].astype(np.uint8)
    max_widths = np.insert(bit_widths, block_ends, _BLOCK_END)
    n_valid_selectors = np.zeros(len(max_widths), np.uint8)
    window_size = 1
    for count, width in zip(
        reversed(SELECTOR_COUNTS), reversed(SELECTOR_BIT_WIDTHS), strict=True
    ):
        if shift := count - window_size:
            max_widths[:-shift] = np.maximum(max_widths[:-shift], max_widths[shift:])
        n_valid_selectors += max_widths <= width
        window_size = count

    steps = np.array([0, *reversed(SELECTOR_COUNTS)])
    is_start = np.zeros(len(max_widths), bool)
    cursors = np.arange(0, len(max_widths), IDS_PER_BLOCK + 1)
    while (step := steps[n_valid_selectors[cursors]]).any():
        is_start[cursors] = True
        cursors += step
    starts = np.flatnonzero(is_start & (n_valid_selectors > 0))
    return (
        starts - starts // (IDS_PER_BLOCK + 1),
        len(SELECTOR_COUNTS) - n_valid_selectors[starts],
    )


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(np.array(SELECTOR_COUNTS)[selectors])
    codes = np.zeros(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        word_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            codes[word_starts + slot] = payload >> slot * width & (1 << width) - 1
    return codes
