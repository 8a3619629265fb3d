"""Ragged arrays that store texts or id lists as flat values and offsets to avoid per-row loops."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps `members` to 1 and every other byte to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


WHITESPACE = b" \t\n\v\f\r"
NOT_WHITESPACE = byte_class(set(range(256)) - set(WHITESPACE))
LETTERS_AND_DIGITS = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, code and count of each distinct pair, sorted. Codes must be below 2**40."""
    keys = np.sort(rows.astype(np.int64) << 40 | codes)
    starts = run_starts(keys)
    return (
        keys[starts] >> 40,
        keys[starts] & (2**40 - 1),
        np.diff(starts, append=len(keys)),
    )


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists stored contiguously: list `i` is `values[offsets[i]:offsets[i + 1]]`.

    Texts are stored as lists of UTF-8 bytes.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_texts(cls, texts: pa.Array | Sequence[str | bytes | None]) -> Ragged:
        """Build a ragged byte array from string or binary values. Nulls become empty texts."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_binary())
        if not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(values or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Ragged:
        """Build a ragged array from a numeric Arrow list array. Nulls become empty lists."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each list using a 64-bit accumulator."""
        dtype = np.float64 if self.values.dtype.kind == "f" else np.int64
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter each list to the values where `mask` is true."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def with_last(self, value: int) -> Ragged:
        """Return a copy with `value` appended to each list."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Ragged:
        """Return the texts with ASCII letters lowercased."""
        return Ragged(
            np.frombuffer(self.values.tobytes().lower(), np.uint8), self.offsets
        )

    def is_in(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to the given `byte_class`."""
        return np.frombuffer(self.values.tobytes().translate(lookup_table), bool)

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index."""
        encoded = self.to_binary().dictionary_encode()
        return Ragged.from_texts(encoded.dictionary), encoded.indices.to_numpy().astype(
            np.int64
        )

    def positions_in(self, vocabulary: Ragged) -> np.ndarray:
        """Return the index of each text in `vocabulary`, or -1 if it is missing."""
        indices = pc.index_in(self.to_binary(), value_set=vocabulary.to_binary())
        return pc.fill_null(indices, -1).to_numpy().astype(np.int64)

    def cut(self, split_mask: np.ndarray) -> Words:
        """Split the texts before each byte where `split_mask` is true, preserving all bytes."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Words(
            Ragged(self.values, bounds),
            bounds[:-1],
            np.searchsorted(bounds, self.offsets),
        )

    def words(self, word_class: bytes, joining: bytes | None = None) -> Words:
        """Tokenize the texts into maximal runs of bytes in `word_class`.

        If the subset `joining` is given, the other bytes in `word_class` become single-byte words.
        """
        in_word = self.is_in(word_class)
        can_join = in_word if joining is None else self.is_in(joining)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = can_join[1:] & can_join[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        word_bytes = Ragged(self.values[in_word], lengths_to_offsets(ends - starts))
        return Words(word_bytes, starts, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text `i` has the word indices `offsets[i]:offsets[i + 1]`."""

    spelling: Ragged
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent text index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return Ragged(word_values, self.offsets).sums()
