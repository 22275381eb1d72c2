"""Word shingling, MinHash signatures, candidate pruning and exact Jaccard verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_strings,
    mix64,
    dictionary_encode_words,
    split_on_whitespace,
)
from hitledger.llm.tasks import slice_by_size
from hitledger.llm.tiles import Pairs

# Number of MinHash values compared per pruning step. A signature stores one byte of each.
HASHES_PER_STEP = 32

_COLLISION_PROBABILITY = 1 / 256
_WORDS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and error bounds for the Jaccard join.

    ``miss_rate`` is the probability that a pair exactly at the threshold never becomes a candidate.
    A candidate is pruned when its posterior probability of reaching the threshold is below
    ``tolerance``. ``block_rows`` and ``block_shingles`` size tasks and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    tolerance: float = 1e-7
    block_rows: int = 4096
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def band_width(self) -> int:
        """Hashes per LSH band, chosen so about a third of the bands match at the threshold."""
        return max(1, round(math.log(1 / 3, min(self.threshold, 0.95))))

    @property
    def bands(self) -> int:
        band_match_prob = min(self.threshold, 0.95) ** self.band_width
        return math.ceil(math.log(self.miss_rate, 1 - band_match_prob))

    @property
    def steps(self) -> int:
        return math.ceil(self.bands * self.band_width / HASHES_PER_STEP)


def hash_shingles(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return a 64-bit hash per shingle of ``shingle_size`` lower-cased, whitespace-split words.

    A shorter text, even an empty one, yields a single shingle containing all its words.
    """
    words, unique_words = dictionary_encode_words(split_on_whitespace(texts))
    word_hashes = hash_strings(pc.utf8_lower(unique_words))[words.values]
    pad_lengths = np.maximum(shingle_size - words.lengths, 0)
    word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    padded = Ragged.from_lengths(word_hashes, words.lengths + pad_lengths)
    window_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64
            + word_hashes[offset : offset + len(window_hashes)]
        )
    starts = Ragged.ranges(padded.offsets[:-1], padded.lengths - shingle_size + 1)
    return starts.holding(mix64(window_hashes[starts.values]))


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes, processing large inputs one slice at a time."""
    for chunk in slice_by_size(texts):
        yield from hash_shingles(texts[chunk], shingle_size)


def compute_minhash(
    shingle_sets: Ragged, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature bytes and LSH bucket keys (one per band) for each non-empty set."""
    seeds = mix64(
        np.arange(1, settings.steps * HASHES_PER_STEP + 1, dtype=np.uint64)
        * GOLDEN_RATIO_64
    )
    shingles = shingle_sets.values.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, shingle_sets.offsets[:-1])
        for multiplier in seeds.astype(np.uint32) | 1
    ]
    hashes = mix64(np.stack(min_hashes, axis=1).astype(np.uint64) + seeds)
    band_hashes = hashes[:, : settings.bands * settings.band_width]
    buckets = band_hashes.reshape(len(shingle_sets), settings.bands, -1).sum(axis=2)
    return hashes.astype(np.uint8), buckets.view(np.int64)


def min_match_thresholds(settings: JoinSettings) -> list[int]:
    """Return the minimum number of matching hashes a candidate pair needs after each step.

    Under a uniform prior on the similarity, fewer matches would put the posterior probability of
    reaching the threshold below the tolerance (BayesLSH; Satuluri and Parthasarathy, 2012).
    """
    bin_edges = np.linspace(0, 1, 2001)
    similarity = (bin_edges[:-1] + bin_edges[1:]) / 2
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    min_matches = []
    for num_hashes in range(
        HASHES_PER_STEP, (settings.steps + 1) * HASHES_PER_STEP, HASHES_PER_STEP
    ):
        matches = np.arange(num_hashes + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            num_hashes - matches
        ) * np.log1p(-match_prob)
        weights = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = weights[:, bin_edges[1:] >= settings.threshold].sum(
            axis=1
        ) / weights.sum(axis=1)
        min_matches.append(int(np.argmax(posterior >= settings.tolerance)))
    return min_matches


class Signatures:
    """MinHash signatures for a batch of rows."""

    def __init__(self, column: pa.Array, min_matches: list[int]) -> None:
        hashes = np.frombuffer(
            b"".join(column.to_numpy(zero_copy_only=False)), np.uint8
        )
        self._steps = np.ascontiguousarray(
            hashes.reshape(len(column), -1, HASHES_PER_STEP).swapaxes(0, 1)
        )
        self._needed = min_matches

    def prune(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Return the pairs that may reach the threshold. Most others fail the first step."""
        matches = np.zeros(len(left), np.int16)
        for hashes, min_matches in zip(self._steps, self._needed):
            is_equal = hashes.take(left, axis=0) == hashes.take(right, axis=0)
            matches += np.bitwise_count(np.packbits(is_equal).view(np.uint32))
            is_candidate = matches >= min_matches
            if not is_candidate.all():
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate]
        return left, right


class IntersectionCounter:
    """Compute exact intersection sizes using bitsets, with one bit per repeated element."""

    def __init__(self, sets: Ragged) -> None:
        element_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(element_ids) > 1
        rows = sets.rows
        repeated_mask = is_repeated[element_ids]
        bit_indices = (np.cumsum(is_repeated) - 1)[element_ids[repeated_mask]]
        self._bits = np.zeros((len(sets), is_repeated.sum() // 64 + 1), np.uint64)
        bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        word_indices = rows[repeated_mask] * self._bits.shape[1] + bit_indices // 64
        np.bitwise_or.at(self._bits.reshape(-1), word_indices, bit_masks)
        self.sizes = np.bincount(rows[~repeated_mask], minlength=len(sets)) + _popcount(
            self._bits
        )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.empty(len(left), np.int64)
        chunk_size = _WORDS_PER_CHUNK // self._bits.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            common_bits = self._bits.take(left[chunk], axis=0) & self._bits.take(
                right[chunk], axis=0
            )
            intersection_sizes[chunk] = _popcount(common_bits)
        return intersection_sizes

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = self.between(left, right)
        return intersection_sizes / (
            self.sizes[left] + self.sizes[right] - intersection_sizes
        )


def _popcount(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int32)
