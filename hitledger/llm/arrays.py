"""NumPy and Arrow helpers for work on a batch of texts inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths, laid end to end: row ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """A null list becomes an empty row."""
        return cls.from_lengths(lists.flatten().to_numpy(), list_lengths(lists))

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Row ``i`` counts up from ``starts[i]``."""
        shifts = starts - (np.cumsum(lengths) - lengths)
        return cls.from_lengths(
            np.repeat(shifts, lengths) + np.arange(lengths.sum()), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Other values in rows of the same lengths."""
        return Ragged(values, self.offsets)

    def where(self, wanted: np.ndarray) -> "Ragged":
        """The same rows with only the wanted values."""
        kept = np.flatnonzero(wanted)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def between(self, start: int, stop: int) -> "Ragged":
        """The rows from ``start`` up to, but without, ``stop``."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        places = Ragged.ranges(self.offsets[rows], self.lengths[rows])
        return places.holding(self.values[places.values])

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value by all values in the row of ``table`` that it numbers."""
        parts = table.to_arrow().take(self.values)
        return Ragged(
            parts.values.to_numpy(), parts.offsets.to_numpy()[self.offsets].astype(int)
        )

    def sums(self) -> np.ndarray:
        return np.bincount(self.rows, self.values, len(self))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """The strings as ``bytes`` objects in UTF-8."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Trimmed first: after white space that ends a buffer, Arrow decodes the bytes beyond it."""
    return pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))


def dictionary_encode_words(lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """The non-empty strings of each list as positions in an array of the distinct strings.

    Whatever depends only on a word can then be worked out once per batch.
    """
    encoded = lists.flatten().dictionary_encode()
    words = Ragged.from_lengths(encoded.indices.to_numpy(), list_lengths(lists))
    empty = pc.index(encoded.dictionary, "").as_py()
    return (
        words if empty < 0 else words.where(words.values != empty)
    ), encoded.dictionary
