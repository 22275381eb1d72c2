"""Exact corpus token counts and a unigram model with add-one smoothing.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an
end-of-text token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from hitledger.llm.arrays import Ragged, as_bytes, dictionary_encode_words, struct_array
from hitledger.llm.corpus import text_or_empty
from hitledger.llm.tasks import (
    WorkerSingleton,
    apply_to_text,
    split_batches,
    low_footprint_config,
)
from hitledger.sources.scratch import materialize

# Words never contain whitespace, so this end-of-text token cannot collide with one.
END_TOKEN = "\n"

_MAX_COMMON_TOKEN_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """A table of each ``token`` and its ``count``, with the total and distinct token counts."""

    counts: DataFrame
    total: int
    distinct: int


def tokenize_texts(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's token indexes and the dictionary of distinct tokens they refer to."""
    words, dictionary = dictionary_encode_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    tokens = np.insert(words.values, words.offsets[1:], len(dictionary))
    dictionary = pa.concat_arrays([dictionary, pa.array([END_TOKEN], dictionary.type)])
    return Ragged.from_lengths(tokens, words.lengths + 1), dictionary


def build_vocabulary(docs: DataFrame) -> Vocabulary:
    """Count tokens across all rows. Null or empty text contributes only ``END_TOKEN``."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        tokens, dictionary = tokenize_texts(batch["text"])
        counts = np.bincount(tokens.values)
        return pa.table({"token": dictionary, "count": counts}).filter(counts > 0)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = pa.concat_tables(map(count_batch, split_batches([batch])))
            batch_counts = partial_counts.group_by(
                "token", use_threads=False
            ).aggregate([("count", "sum")])
            yield from batch_counts.to_batches()

    counts = materialize(
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_batches, "token string, count_sum bigint")
        .groupBy("token")
        .agg(F.sum("count_sum").alias("count"))
    )
    n_total, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    return Vocabulary(counts, n_total or 0, n_distinct)


def compute_unigram_scores(
    docs: DataFrame, vocabulary: Vocabulary, max_common: int = 1 << 22
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``unigram_score``, keeping other columns.

    The score is the sum of log10((count + 1) / (total + distinct + 1)) over all tokens, and a
    token is known if its count is nonzero. Null or empty text is scored on ``END_TOKEN`` only.

    Tokens with a relative frequency of at least 1 / ``max_common`` use a broadcast lookup table.
    There are at most ``max_common`` of them, and they are the hot keys that would skew a join.
    Other tokens are joined against the full vocabulary, so counts are exact at any scale.
    """
    common_counts = vocabulary.counts.where(
        (col("count") >= vocabulary.total / max_common)
        & (octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    )
    lookup = WorkerSingleton(docs.sparkSession, _CommonTokens, common_counts.toArrow())
    return_schema = "n_tokens bigint, log_counts double, rare array<string>"
    partially_scored = docs.select(
        struct("*").dropFields("text").alias("row"),
        apply_to_text(lambda texts: lookup.get().tally(texts), return_schema).alias(
            "tally"
        ),
    ).select("row", "tally.*", monotonically_increasing_id().alias("number"))
    with low_footprint_config(docs.sparkSession):
        doc_stats = materialize(partially_scored)
    rare_stats = (
        doc_stats.select("number", explode("rare").alias("token"))
        .join(vocabulary.counts, "token")
        .groupBy("number")
        .agg(count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("more"))
    )
    log_total = math.log10(vocabulary.total + vocabulary.distinct + 1)
    score_columns = {
        "n_tokens": col("n_tokens"),
        "n_known": expr("n_common + coalesce(known, 0)"),
        "unigram_score": expr("log_counts + coalesce(more, 0)")
        - col("n_tokens") * log_total,
    }
    passthrough_columns = {
        name: col("row")[name] for name in docs.drop("text", *score_columns).columns
    }
    return (
        doc_stats.withColumn("n_common", col("n_tokens") - size("rare"))
        .join(rare_stats, "number", "left")
        .select(
            *(
                column.alias(name)
                for name, column in (passthrough_columns | score_columns).items()
            )
        )
    )


class _CommonTokens:
    def __init__(self, counts: pa.Table) -> None:
        self._tokens = pd.Index(
            as_bytes(counts["token"].combine_chunks()), dtype=object
        )
        # The trailing zero handles lookup misses, which have index -1.
        self._log_counts = np.append(np.log10(counts["count"].to_numpy() + 1), 0)

    def tally(self, texts: pa.Array) -> pa.Array:
        tokens, dictionary = tokenize_texts(texts)
        indices = self._tokens.get_indexer(as_bytes(dictionary))[tokens.values]
        rare_tokens = tokens.where(indices < 0)
        return struct_array(
            n_tokens=tokens.lengths,
            log_counts=tokens.holding(self._log_counts[indices]).sums(),
            rare=rare_tokens.holding(dictionary.take(rare_tokens.values)).to_arrow(),
        )
