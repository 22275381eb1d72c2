"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the training texts is counted exactly under a 64-bit key. The filter then stores
a few bytes per n-gram and none of the text. A small filter is broadcast, so texts are scored
without a shuffle. For a larger filter, the keys are shuffled to its shards instead.
Both strategies produce the same scores.

Probabilities are interpolated from the highest-order n-gram down to add-one unigrams (Jelinek and
Mercer, 1980). The end-of-text token is also the context for the next text's first word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, least, lit, sequence

from hitledger.llm import bloom
from hitledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_strings,
    mix64,
    find_run_starts,
)
from hitledger.llm.corpus import text_or_empty
from hitledger.llm.stored_filter import ProbeLimits, StoredFilter
from hitledger.llm.tasks import split_batches, low_footprint_config
from hitledger.llm.vocabulary import Vocabulary, build_vocabulary, tokenize_texts

_MAX_BUFFERED_KEYS = 1 << 20
# Counts are shuffled as 32-bit integers, so larger values are split into partial counts.
_MAX_PART = 2**31 - 1


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the n-gram order, minimum stored count and interpolation weight.

    By default every n-gram is stored. A higher ``min_count`` treats rarer ones as unseen; it does
    not apply to unigrams. ``shard_keys`` is the approximate number of n-gram occurrences
    aggregated by one task.
    """

    order: int = 2
    min_count: int = 1
    context_weight: float = 0.3
    shard_keys: int = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the training vocabulary and the Bloom filter of n-gram counts."""

    settings: ModelSettings
    vocabulary: Vocabulary
    filter: StoredFilter


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on the n-grams of all rows, including duplicates. Empty input gives an empty model."""
    with low_footprint_config(docs.sparkSession):
        vocabulary = build_vocabulary(docs)
    shards = vocabulary.total * settings.order // settings.shard_keys + 1

    def build_filter_shard(partial_counts: pa.Table) -> pa.Table:
        keys, counts = (
            partial_counts[name].combine_chunks().flatten()
            for name in ("keys", "counts")
        )
        key_indices, unique_keys = pd.factorize(keys.to_numpy().view(np.uint64))
        totals = np.bincount(key_indices, counts.to_numpy())
        min_counts = np.where(unique_keys & 1, 1, settings.min_count)
        filter_words = bloom.build_shard(
            unique_keys, bloom.quantise_counts(totals // min_counts)
        )
        return pa.table(
            {"shard": partial_counts["shard"][:1], "words": [filter_words.tobytes()]}
        )

    filter_shards = (
        _preaggregate_counts(docs, vocabulary, settings.order, shards)
        .groupBy("shard")
        .applyInArrow(build_filter_shard, "shard bigint, words binary")
    )
    with low_footprint_config(docs.sparkSession):
        return LanguageModel(
            settings, vocabulary, StoredFilter.store(filter_shards, shards)
        )


def with_lm_score(
    docs: DataFrame, model: LanguageModel, limits: ProbeLimits = ProbeLimits()
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text including its end-of-text token.

    The score is finite and at most 0. A null or empty text is scored on the end-of-text token
    alone. If the filter is too large to broadcast, ``docs`` is read twice, so it should be a plain
    scan or a materialized table.
    """
    scorer = _SmoothedScorer(
        model.settings, model.vocabulary.total + model.vocabulary.distinct + 1
    )
    key_fn = partial(_ngram_keys, order=model.settings.order)
    return model.filter.with_score(docs, key_fn, scorer.scores, limits)


@dataclass(frozen=True)
class _SmoothedScorer:
    settings: ModelSettings
    unigram_total: int

    def scores(self, levels: Ragged) -> pa.Array:
        """Score each text from the quantised count levels of its ``_ngram_keys`` keys."""
        order = self.settings.order
        min_count = self.settings.min_count
        levels_by_order = levels.values.reshape(-1, order).T
        positions = Ragged.ranges(
            np.zeros(len(levels), np.int64), levels.lengths // order
        )
        counts = _dequantise_counts(levels_by_order[0], 1)
        probability = np.minimum((counts + 1) / self.unigram_total, 1)
        for n in range(2, order + 1):
            context_counts = np.where(positions.values >= n - 2, np.roll(counts, 1), 0)
            # An n-gram cannot outnumber its prefix or suffix; capping fixes many false positives.
            counts = np.minimum(
                _dequantise_counts(levels_by_order[n - 1], min_count), counts
            )
            counts = np.minimum(counts, context_counts)
            weight = np.where(
                context_counts >= min_count, self.settings.context_weight, 0
            )
            probability += weight * (
                counts / np.maximum(context_counts, 1) - probability
            )
        return pa.array(positions.holding(np.log10(probability)).sums())


def _dequantise_counts(levels: np.ndarray, min_count: int) -> np.ndarray:
    """Estimate counts as the geometric midpoint of each quantisation level's range."""
    lower_bounds = min_count * 2.0 ** np.arange(levels.max())
    return np.append(0, np.sqrt(lower_bounds * (2 * lower_bounds - 1)))[levels]


def _token_keys(tokens: pa.Array) -> np.ndarray:
    return hash_strings(tokens) | 1


def _ngram_keys(texts: pa.Array, order: int) -> Ragged:
    """Return, token by token, the keys of the n-grams of each order that end at that token.

    Only unigram keys are odd. An n-gram that would start before the text gets the key 0.
    """
    tokens, unique_tokens = tokenize_texts(texts)
    positions = Ragged.ranges(np.zeros(len(tokens), np.int64), tokens.lengths).values
    keys_by_order = [_token_keys(unique_tokens)[tokens.values]]
    for n in range(2, order + 1):
        keys = (
            mix64(np.roll(keys_by_order[-1], 1) * GOLDEN_RATIO_64 + keys_by_order[0])
            << 1
        )
        keys_by_order.append(np.where(positions >= n - 2, keys, 0))
    return Ragged(np.stack(keys_by_order, axis=1).ravel(), tokens.offsets * order)


def _preaggregate_counts(
    docs: DataFrame, vocabulary: Vocabulary, order: int, shards: int
) -> DataFrame:
    """Return partial n-gram counts as rows of ``shard``, ``keys`` and ``counts``.

    Unigrams are already aggregated in the vocabulary. Higher-order n-grams are buffered and
    aggregated map-side, so a hot key is shuffled only once per buffer flush.
    """

    def pack_unigram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _token_keys(batch["token"])
            sort_order = np.argsort(keys)
            yield _pack_counts_by_shard(
                keys[sort_order], batch["count"].to_numpy()[sort_order], shards
            )

    def count_higher_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            keys = _ngram_keys(batch["text"], order).values.reshape(-1, order)[:, 1:]
            buffer.append(keys[keys != 0])
            if sum(map(len, buffer)) >= _MAX_BUFFERED_KEYS * order:
                yield count_keys(buffer)
                buffer = []
        if buffer:
            yield count_keys(buffer)

    def count_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
        return _pack_counts_by_shard(
            *np.unique(np.concatenate(keys), return_counts=True), shards
        )

    remaining = explode(sequence("count", lit(1), lit(-_MAX_PART))).alias("left")
    partial_count = least("left", lit(_MAX_PART)).alias("count")
    tokens = vocabulary.counts.select("token", remaining).select("token", partial_count)
    texts = docs.select(text_or_empty().alias("text"))
    schema = "shard bigint, keys array<bigint>, counts array<int>"
    return texts.mapInArrow(count_higher_order, schema).union(
        tokens.mapInArrow(pack_unigram_counts, schema)
    )


def _pack_counts_by_shard(
    keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack keys and their counts into one row per shard. Keys must be in ascending order."""
    shard_ids = bloom.assign_shards(keys, shards)
    starts = find_run_starts(shard_ids)
    packed = Ragged(keys.view(np.int64), np.append(starts, len(keys)))
    columns = [
        shard_ids[starts],
        packed.to_arrow(),
        packed.holding(counts.astype("i4")).to_arrow(),
    ]
    return pa.record_batch(columns, ["shard", "keys", "counts"])
