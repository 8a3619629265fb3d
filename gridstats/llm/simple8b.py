"""Vectorised Simple-8b word-aligned encoding (Anh and Moffat 2010) of 64-bit integers.

The top four bits of a word select how many values its other 60 bits hold. Selectors 0 and 1 encode
runs of zeros and need no payload. A nonzero payload `p` with selector 0 can therefore serve as an
escape code for one negative or oversized value, stored at index `p - 1` of a separate escape array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridstats.llm.ragged import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

PAYLOAD_BITS = 60
BLOCK_VALUES = 1024

_ESCAPE = len(COUNTS)
_STEPS = np.append(COUNTS, 1)


@dataclass(frozen=True)
class PackedIntegers:
    """Simple-8b encoded integers. Block `b` starts at value `b * block_values` and is aligned to
    word `block_offsets[b]`, so each block can be decoded independently."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray
    block_values: int

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range `[start, stop)`."""
        start_block = start // self.block_values
        stop_block = -(-stop // self.block_values)
        words = self.words[
            self.block_offsets[start_block] : self.block_offsets[stop_block]
        ]
        base_offset = start_block * self.block_values
        return unpack(words, self.escapes)[start - base_offset : stop - base_offset]


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block."""
    padding = -len(values) % block_size
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    window_max = np.pad(downcast, (0, padding)).reshape(-1, block_size)
    selectors = np.full(window_max.shape, _ESCAPE, np.uint8)
    span = 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        if count > span:
            window_max = np.maximum(
                window_max[:, : span - count], window_max[:, count - span :]
            )
            span = count
        fits = window_max < 2**width
        fits[-1:, max(fits.shape[1] - padding, 0) :] = False
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def pack(
    values: np.ndarray, block_size: int = BLOCK_VALUES, earlier_escapes: int = 0
) -> PackedIntegers:
    """Encode `values` greedily, vectorised across blocks.

    To append to an existing stream, pass the length of its escape array as `earlier_escapes`.
    """
    values = np.ascontiguousarray(values, np.int64).view(np.uint64)
    best_selectors = _densest_selectors(values, block_size)
    is_word_start = np.zeros(len(values), bool)
    positions = block_starts = np.arange(0, len(values), block_size)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + _STEPS[best_selectors[positions]]
        positions = positions[(positions % block_size > 0) & (positions < len(values))]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = np.zeros(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)[:_ESCAPE]).tolist():
        indices = np.flatnonzero(selectors == selector)
        word = np.full(len(indices), selector << PAYLOAD_BITS, np.uint64)
        offsets = starts[indices]
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            word |= values[offsets + slot] << np.uint64(slot * WIDTHS[selector])
        words[indices] = word
    escaped = np.flatnonzero(selectors == _ESCAPE)
    words[escaped] = earlier_escapes + np.arange(1, len(escaped) + 1)
    block_offsets = np.searchsorted(starts, np.append(block_starts, len(values)))
    return PackedIntegers(
        words, block_offsets, values[starts[escaped]].view(np.int64), block_size
    )


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode consecutive words into integers, one selector at a time."""
    selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    payloads = (words & np.uint64(2**PAYLOAD_BITS - 1)).view(np.int64)
    escaped = np.flatnonzero((selectors == 0) & (payloads > 0))
    selectors[escaped] = _ESCAPE
    starts = lengths_to_offsets(_STEPS[selectors])
    values = np.zeros(starts[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)[:_ESCAPE]).tolist():
        indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        payload = payloads[indices]
        offsets = starts[indices]
        for slot in range(COUNTS[selector] if width else 0):
            values[offsets + slot] = payload >> (slot * width) & (2**width - 1)
    values[starts[escaped]] = escapes[payloads[escaped] - 1]
    return values
