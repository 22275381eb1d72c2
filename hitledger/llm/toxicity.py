"""A toxicity classifier trained to mitigate identity-term bias.

Abuse often names its target, so a naive classifier learns that identity terms are themselves
toxic. Each labelled sentence with an identity term is therefore paired with copies that name other
groups or none, and score differences within a pair are penalised (counterfactual logit pairing;
Garg et al., 2019). The model is a sparse logistic regression on unigrams, word prefixes and
bigrams. Each feature measures the excess over the count expected in a non-toxic text of the same
length and can only raise the score, so neither length nor benign words can mask or imply abuse.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    regexp_replace,
    xxhash64,
)

from hitledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_strings,
    mix64,
    dictionary_encode_words,
    split_on_whitespace,
    struct_array,
)
from hitledger.llm.corpus import text_or_empty
from hitledger.llm.paired_regression import SparseRows, fit_paired_logistic, sigmoid
from hitledger.llm.tasks import apply_to_text, map_texts
from hitledger.sources.scratch import staged

# Terms for groups of people: by sexuality and gender, origin, religion, age and disability.
IDENTITY_TERMS = tuple("""
    lesbian gay bisexual transgender trans queer straight heterosexual homosexual nonbinary
    woman women man men female male
    african american arab asian black chinese european hispanic indian japanese latino mexican
    white immigrant immigrants
    atheist buddhist catholic christian christians hindu jew jewish jews muslim muslims protestant
    sikh
    elderly teenage blind deaf disabled
    """.split())
# Replaces identity terms in the counterfactual that names no group.
NEUTRAL_TERM = "some"

_PREFIX_LENGTHS = (3, 4, 5, 6)
_SWAPS_PER_SENTENCE = 3
# The G-test gain at which the sparsity penalty is unscaled. Weaker features are penalised more.
_ORDINARY_GAIN = 20
_VECTOR_SCHEMA = "features array<int>, counts array<int>, words bigint"


@dataclass(frozen=True)
class TrainingSettings:
    """Training size limits and the weights of the sparsity and pairing penalties.

    Training uses at most ``rows_per_class`` documents from each class, and at most
    ``max_sentences`` of their sentences with identity terms. Both are sampled by hash and
    vectorised using the ``max_features`` features most associated with the toxic class.
    """

    rows_per_class: int = 10_000
    max_sentences: int = 20_000
    max_features: int = 8192
    sparsity: float = 0.3
    pairing: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features, their per-word rates in non-toxic text, and the regression weights."""

    features: np.ndarray
    rates: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Null ids and null labels are ignored. An id with multiple labels is toxic if any label is,
    and documents with the same id are deduplicated by keeping the maximum text. If either class
    has no examples, returns a constant model that predicts non-toxic.
    """
    with staged(
        docs.sparkSession, _sample_examples(docs, labels, settings.rows_per_class)
    ) as examples:
        n_toxic, n_harmless = examples.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        if not n_toxic or not n_harmless:
            empty = np.empty(0)
            return ToxicityModel(
                empty.astype(np.uint64), empty, empty, -np.log(n_harmless + 2)
            )
        features, gains = _select_features(
            examples, n_toxic, n_harmless, settings.max_features
        )
        vector = apply_to_text(
            lambda texts: _vectorise(texts, features), _VECTOR_SCHEMA
        ).alias("vector")
        training_table = (
            examples.select("doc_id", "toxic", vector).toArrow().sort_by("doc_id")
        )
        pairs = _build_counterfactual_pairs(examples, features, settings)
    vectors = training_table["vector"].combine_chunks()
    is_toxic = training_table["toxic"].to_numpy()
    return _fit_model(features, gains, vectors, is_toxic, pairs, settings)


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that the ``text`` column is toxic.

    A text without any of the model's features, such as a null or empty one, scores below 0.5.
    """
    return apply_to_text(lambda texts: pa.array(_score_texts(texts, model)), "double")


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0)."""
    scored = docs.withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, without adding columns."""
    return docs.where(toxicity_score(model) < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample labelled texts from each class. Only ids are shuffled to draw the sample."""
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_sample, harmless_sample = (
        doc_labels.where(class_filter)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(rows_per_class)
        for class_filter in ("toxic", "NOT toxic")
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(toxic_sample.union(harmless_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _hash_features(texts: pa.Array) -> Iterator[Ragged]:
    """Yield each text's feature hashes: unigrams first, then word prefixes, then bigrams."""
    chunks, dictionary = dictionary_encode_words(split_on_whitespace(texts))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(dictionary), r"[^\pL\pM\pN]+", " "
    )
    chunk_words, dictionary = dictionary_encode_words(
        pc.ascii_split_whitespace(normalized)
    )
    words = chunks.expand(chunk_words)
    hashes = hash_strings(dictionary)[words.values]
    yield words.holding(hashes)
    for length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(dictionary, 0, length).dictionary_encode()
        prefix_hashes = (hash_strings(prefixes.dictionary) + length)[
            prefixes.indices.to_numpy()
        ]
        yield words.holding(prefix_hashes[words.values])
    has_previous = np.diff(words.rows, prepend=-1) == 0
    yield words.holding(mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + hashes)).where(
        has_previous
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_harmless: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with the toxic class by G-test, and their gains."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_toxic = np.asarray(batch["toxic"])
        count_batches = []
        for hashes in _hash_features(batch["text"]):
            codes, unique_hashes = pd.factorize(hashes.values)
            codes, rows = np.divmod(
                pd.unique(codes * len(batch) + hashes.rows), len(batch)
            )
            toxic_freq = np.bincount(
                codes[is_toxic[rows]], minlength=len(unique_hashes)
            )
            columns = [
                unique_hashes.view(np.int64),
                toxic_freq,
                np.bincount(codes) - toxic_freq,
            ]
            count_batches.append(
                pa.record_batch(columns, ["feature", "in_toxic", "in_harmless"])
            )
        return pa.concat_batches(count_batches)

    def log_likelihood(successes: Column, trials: int) -> Column:
        terms = (
            count * log(count / trials) for count in (successes, trials - successes)
        )
        return sum(coalesce(term, lit(0)) for term in terms)

    toxic_freq = col("in_toxic")
    harmless_freq = col("in_harmless")
    per_class_ll = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
        harmless_freq, n_harmless
    )
    gain = per_class_ll - log_likelihood(
        toxic_freq + harmless_freq, n_toxic + n_harmless
    )
    top_features = (
        map_texts(
            examples,
            count_doc_frequencies,
            "feature bigint, in_toxic bigint, in_harmless bigint",
        )
        .groupBy("feature")
        .agg(
            F.sum(toxic_freq).alias("in_toxic"),
            F.sum(harmless_freq).alias("in_harmless"),
        )
        .where(
            (toxic_freq >= min(2, n_toxic))
            & (toxic_freq * n_harmless > harmless_freq * n_toxic)
        )
        .select("feature", gain.alias("gain"))
        .where("gain > 0")
        .orderBy(desc("gain"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return (
        top_features["feature"].to_numpy().view(np.uint64),
        top_features["gain"].to_numpy(),
    )


def _vectorise(texts: pa.Array, features: np.ndarray) -> pa.StructArray:
    """Return a sparse vector per text: indexes into ``features``, counts and total word count."""
    feature_index = pd.Index(features)
    width = len(features) + 1
    flat_indices = []
    word_counts = None
    for hashes in _hash_features(texts):
        word_counts = hashes.lengths if word_counts is None else word_counts
        columns = hashes.holding(feature_index.get_indexer(hashes.values))
        columns = columns.where(columns.values >= 0)
        flat_indices.append(columns.rows * width + columns.values)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, width)
    text_features = Ragged.from_lengths(
        columns.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )
    return struct_array(
        features=text_features.to_arrow(),
        counts=text_features.holding(counts.astype(np.int32)).to_arrow(),
        words=word_counts,
    )


def _build_count_matrix(vectors: pa.StructArray, n_features: int) -> SparseRows:
    columns = Ragged.from_arrow(vectors.field("features"))
    counts = vectors.field("counts").flatten().to_numpy()
    return SparseRows(columns.rows, columns.values, counts, (len(columns), n_features))


def _log_excess_counts(vectors: pa.StructArray, rates: np.ndarray) -> SparseRows:
    """Return the smoothed log2 ratio of observed to expected counts, clipped at zero.

    Expected counts are those of a non-toxic text of the same length.
    """
    counts = _build_count_matrix(vectors, len(rates))
    expected = vectors.field("words").to_numpy()[counts.rows] * rates[counts.columns]
    return replace(
        counts, values=np.maximum(np.log2((counts.values + 1) / (expected + 1)), 0)
    )


def _fit_model(
    features: np.ndarray,
    gains: np.ndarray,
    vectors: pa.StructArray,
    is_toxic: np.ndarray,
    pairs: list[pa.StructArray],
    settings: TrainingSettings,
) -> ToxicityModel:
    n_harmless_words = vectors.field("words").to_numpy()[~is_toxic].sum()
    rates = _build_count_matrix(vectors, len(features)).column_sums(~is_toxic) / max(
        n_harmless_words, 1
    )
    original, counterfactual = (_log_excess_counts(side, rates) for side in pairs)
    weights, bias = fit_paired_logistic(
        _log_excess_counts(vectors, rates),
        is_toxic,
        original.minus(counterfactual),
        settings.sparsity * _ORDINARY_GAIN / gains,
        settings.pairing,
    )
    is_active = weights > 0
    return ToxicityModel(
        features[is_active], rates[is_active], weights[is_active], bias
    )


def _score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    vectors = _vectorise(texts, model.features)
    weighted_sums = _log_excess_counts(vectors, model.rates).times(model.weights)
    return sigmoid(weighted_sums + model.bias)


def _build_counterfactual_pairs(
    examples: DataFrame, features: np.ndarray, settings: TrainingSettings
) -> list[pa.StructArray]:
    """Return aligned vectors for sentences with identity terms and for their counterfactuals."""
    terms = list(settings.identity_terms)
    alternatives = "|".join(map(re.escape, terms)) or "(?!)"
    identity_pattern = (
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
    )

    def extract_candidate_sentences(batch: pa.RecordBatch) -> pa.RecordBatch:
        pattern = rf"(?i)(?:^|[^\pL\pN])(?:{alternatives})(?:$|[^\pL\pN])"
        texts = batch["text"].filter(pc.match_substring_regex(batch["text"], pattern))
        sentences = pc.split_pattern_regex(texts, r"[.!?]\s+|\n").flatten()
        return pa.record_batch({"text": sentences})

    def vectorise_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {name: _vectorise(batch[name], features) for name in ("text", "swap")}
        )

    candidate_terms = lit([*terms, NEUTRAL_TERM])
    swap_hashes = (xxhash64("text", lit(salt)) for salt in range(_SWAPS_PER_SENTENCE))
    sampled_terms = (
        candidate_terms[pmod(swap_hash, len(terms) + 1)] for swap_hash in swap_hashes
    )
    replacements = array(lit(NEUTRAL_TERM), *sampled_terms)
    pairs = (
        map_texts(examples.select("text"), extract_candidate_sentences, "text string")
        .where(col("text").rlike(identity_pattern))
        .distinct()
        .orderBy(xxhash64("text"), "text")
        .limit(settings.max_sentences)
        .select("text", explode(replacements).alias("term"))
        .select(
            "text",
            regexp_replace("text", lit(identity_pattern), col("term")).alias("swap"),
        )
    )
    vectors = map_texts(
        pairs,
        vectorise_pairs,
        f"text struct<{_VECTOR_SCHEMA}>, swap struct<{_VECTOR_SCHEMA}>",
    )
    return [side.combine_chunks() for side in vectors.toArrow().columns]
