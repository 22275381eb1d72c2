"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams, of one to three characters, in descending
frequency. A document is assigned the language whose profile has the smallest out-of-place distance
to its own. Texts are lower-cased first, and each run of non-letters is replaced with a space.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from hitledger.llm.arrays import find_run_starts, struct_array
from hitledger.llm.tasks import WorkerSingleton, apply_to_text, split_batches

UNDETERMINED = "und"
PROFILE_SIZE = 1000

# An n-gram is encoded as a single integer by bit-packing its code points.
_CODE_POINT_BITS = 21
_NUM_CODE_POINTS = 0x110000

Profiles = dict[str, list[str]]


def train_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = 500
) -> Profiles:
    """Return the ``size`` most frequent n-grams for each ``lang``, across all its documents.

    Frequency ties are broken by length and then by code points. Rows with a null ``lang`` or no
    letters are ignored; duplicate rows are counted each time. Raises ``ValueError`` if there are
    more than ``max_languages`` languages, which bounds the size of the result.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        for batch in split_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                ngrams, counts = _count_ngrams(" ".join(texts), letter_table)
                columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "ngram", "count"])

    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "ngram"))
    profiles = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_by_language, "lang string, ngram bigint, count bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
        .where(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "ngram")))["ngram"])
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    return {lang: [_spell(ngram) for ngram in ngrams] for lang, ngrams in profiles}


def with_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest profile, and its ``score``.

    An n-gram's penalty is its rank difference, or ``size`` if the language's profile lacks it.
    The score ranges from 1 for identical profiles to 0 for disjoint ones. Ties are broken by
    language name. Null texts and texts without letters get ``und`` and a score of 0, as does
    every text if there are no profiles.
    """
    matcher = WorkerSingleton(docs.sparkSession, _ProfileMatcher, profiles, size)

    def predict_language(texts: pa.Array) -> pa.Array:
        languages, scores = zip(*map(matcher.get().nearest, texts.to_pylist()))
        return struct_array(lang=list(languages), score=list(scores))

    prediction = apply_to_text(predict_language, "lang string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


class _ProfileMatcher:
    def __init__(self, profiles: Profiles, size: int) -> None:
        self._size = size
        self._letters = _build_letter_table()
        self._languages = sorted(profiles)
        encoded_profiles = [
            [_encode_ngram(ngram) for ngram in profiles[lang][:size]]
            for lang in self._languages
        ]
        self._known = pd.Index(list(set().union(*encoded_profiles)), dtype=np.int64)
        # The extra last row is the fallback for n-grams that are in no profile.
        self._ranks = np.full(
            (len(self._known) + 1, len(encoded_profiles)), 2 * size, np.int32
        )
        for column, ngrams in enumerate(encoded_profiles):
            self._ranks[self._known.get_indexer(ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, self._letters)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        ranks = self._ranks[self._known.get_indexer(profile)].T
        distances = np.minimum(np.abs(ranks - np.arange(len(profile))), self._size).sum(
            axis=1
        )
        best = distances.argmin()
        return self._languages[best], 1 - float(distances[best]) / (
            len(profile) * self._size
        )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, ord(" "))


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct encoded n-grams in ascending order, and their counts."""
    code_points = letter_table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    is_space = code_points == ord(" ")
    code_points = code_points[
        np.concatenate([[True], ~(is_space[1:] & is_space[:-1])])
    ].astype(np.int64)
    # Pad with a second trailing space so every letter starts a trigram. Shorter n-grams are then
    # trigram prefixes, so only the trigrams need sorting.
    code_points = np.append(code_points, ord(" "))
    trigrams = (
        code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
    ) << _CODE_POINT_BITS | code_points[2:]
    by_length = [np.unique(trigrams, return_counts=True)]
    for _ in range(2):
        ngrams, counts = by_length[0]
        starts = find_run_starts(ngrams >> _CODE_POINT_BITS)
        by_length.insert(
            0, (ngrams[starts] >> _CODE_POINT_BITS, np.add.reduceat(counts, starts))
        )
    return tuple(map(np.concatenate, zip(*by_length)))


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * position
        for position, char in enumerate(reversed(ngram))
    )


def _spell(ngram: int) -> str:
    prefix, code_point = divmod(ngram, 1 << _CODE_POINT_BITS)
    return (_spell(prefix) if prefix else "") + chr(code_point)
