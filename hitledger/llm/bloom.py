"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each key's count is quantised to a level (its bit length), and the pairs (key, 1) through
(key, level) are inserted into a Bloom filter. A lookup probes levels 1, 2, ... until the first
miss. It never underestimates the level, and larger overestimates are progressively less likely.

All bits of an entry are in one 64-bit word, so each probe needs a single memory access. The
filter is sharded by key, and each shard is built independently and sized for its entries.
"""

import numpy as np

from hitledger.llm.arrays import GOLDEN_RATIO_64, mix64

# These settings give a false positive rate of about 0.4%.
_BITS_PER_ENTRY = 16
_NUM_HASHES = 6
# Probe in batches, since temporary arrays use about ten times as much memory as the keys.
_KEYS_PER_PROBE = 1 << 15


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1]


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned keys into shards, so sorted keys give sorted shard ids."""
    return ((keys >> 33) * np.uint64(n_shards) >> 31).astype(np.int64)


def build_shard(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a shard's bit array, as 64-bit words, from the given keys and levels."""
    words = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        has_level = levels >= level
        keys = mix64(keys[has_level] + GOLDEN_RATIO_64)
        levels = levels[has_level]
        np.bitwise_or.at(words, _word_index(keys, np.uint64(len(words))), _bits(keys))
    return words


class FilterShards:
    """A contiguous range of a filter's ``total`` shards, starting at shard id ``first``."""

    def __init__(self, words: list[np.ndarray], first: int = 0, total: int = 1) -> None:
        self._words = np.concatenate(words)
        self._offsets = np.cumsum([0, *map(len, words)])
        self._sizes = np.diff(self._offsets).astype(np.uint64)
        self._first, self._total = first, total

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, or 0 if absent. All keys must belong to these shards."""
        batches = np.array_split(keys, len(keys) // _KEYS_PER_PROBE + 1)
        return np.concatenate([self._levels(batch) for batch in batches])

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        shards = assign_shards(keys, self._total) - self._first
        levels = np.zeros(len(keys), np.int8)
        active_indices = np.arange(len(keys))
        while len(keys):
            keys = mix64(keys + GOLDEN_RATIO_64)
            bitmasks = _bits(keys)
            words = self._words[
                self._offsets[shards] + _word_index(keys, self._sizes[shards])
            ]
            hits = np.flatnonzero(words & bitmasks == bitmasks)
            keys = keys[hits]
            shards = shards[hits]
            active_indices = active_indices[hits]
            levels[active_indices] += 1
        return levels


def _word_index(hashes: np.ndarray, shard_sizes: np.ndarray) -> np.ndarray:
    return ((hashes >> 36) * shard_sizes >> 28).astype(np.int64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    bitmasks = np.zeros_like(hashes)
    for hash_index in range(_NUM_HASHES):
        bitmasks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return bitmasks
