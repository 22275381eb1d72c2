"""Detect and redact credentials using regex rules and randomness tests.

Every run of 16 or more characters from the encoding alphabets is tested by ``randomness``.
Shorter strings carry too little evidence and are detected only when assigned to a sensitive name.
A corpus contains many long words and identifiers, so false positives at a fixed significance
level would grow with its size. The Benjamini-Hochberg procedure controls the false discovery rate
instead. It runs over the whole corpus, stratified by encoding and length bucket: short strings
carry less evidence and must not share a cutoff with long ones. Texts are never shuffled.
"""

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hitledger.llm import randomness
from hitledger.llm.tasks import apply_to_text


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret: a regex and a minimum length for one match group."""

    kind: str
    pattern: str
    group: int
    least_length: int


# Assignments to sensitive names, access key ids and long hexadecimal strings.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", group=0, least_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}", group=0, least_length=32),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(rule.kind for rule in SECRET_RULES), RANDOM_KIND)
FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "[REDACTED]"

_MIN_CANDIDATE_LENGTH = 16
_CANDIDATE_PATTERN = rf"([A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_LENGTH},}})={{0,2}}"
_CANDIDATE_PART_PATTERN = rf"[A-Za-z0-9]{{{_MIN_CANDIDATE_LENGTH},}}"
_ANY_SECRET_PATTERN = "|".join(
    [_CANDIDATE_PATTERN, *(f"(?:{rule.pattern})" for rule in SECRET_RULES)]
)
# A string with ``p_random`` below this threshold is too non-uniform to be classified as random.
_NON_RANDOM_P_VALUE = 1e-5
# Evidence is -log10(p-value), quantised to integer steps to keep its histogram small.
_STEPS_PER_DECADE = 8
_MIN_P_VALUE = 1e-30
# Words below this length are common. Bucket them separately so they do not mask longer keys.
_SHORT_LENGTH_THRESHOLD = 20
_MAX_LENGTH_BUCKET = 8

_SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"
_CANDIDATES_SCHEMA = (
    "array<struct<start:bigint,end:bigint,stratum:string,evidence:int>>"
)


def with_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``secrets``, an array of spans with ``kind``, ``start`` and an exclusive ``end``.

    Offsets are in code points, and spans are sorted by start, then in ``SECRET_KINDS`` order. Each
    rule yields its leftmost non-overlapping matches; spans of different kinds may overlap. Null
    or empty text has no spans. The cutoffs for ``random`` depend on all of ``docs``, so calling
    this function eagerly scans it once.
    """
    cutoffs = _compute_fdr_cutoffs(docs, false_discovery_rate)
    spans = _apply_with_prefilter(
        _ANY_SECRET_PATTERN,
        lambda text: _find_secret_spans(text, cutoffs),
        _SPANS_SCHEMA,
        otherwise=[],
    )
    return docs.withColumn("secrets", spans)


def with_redacted_text(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Add ``redacted``, the text with each group of overlapping secrets replaced by a placeholder.

    Secrets are detected as in ``with_secrets``. The column is null for texts without secrets.
    """
    cutoffs = _compute_fdr_cutoffs(docs, false_discovery_rate)

    def redact(text: str) -> str | None:
        segments, cursor = [], 0
        for _, start, end in _find_secret_spans(text, cutoffs):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*segments, text[cursor:]]) if segments else None

    return docs.withColumn(
        "redacted", _apply_with_prefilter(_ANY_SECRET_PATTERN, redact, "string")
    )


def _apply_with_prefilter(
    pattern: str, func: Callable, return_type: str, otherwise=None
) -> Column:
    """Apply ``func`` only to texts matching ``pattern``, using a fast linear scan as a prefilter."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [otherwise] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            results[row] = func(texts[row].as_py())
        return pa.array(results, arrow_type)

    return apply_to_text(apply, return_type)


def _find_secret_spans(
    text: str, cutoffs: dict[str, int]
) -> list[tuple[str, int, int]]:
    random_spans = [
        (RANDOM_KIND, start, end)
        for start, end, stratum, evidence in _score_candidates(text)
        if evidence >= cutoffs.get(stratum, math.inf)
    ]
    return sorted([*_match_rules(text), *random_spans], key=lambda span: span[1])


def _match_rules(text: str) -> Iterator[tuple[str, int, int]]:
    for rule in SECRET_RULES:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if len(match[rule.group]) >= rule.least_length:
                yield rule.kind, *match.span()


def _score_candidates(text: str) -> Iterator[tuple[int, int, str, int]]:
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        if token_score := _score_token(match[1]):
            yield *match.span(), *token_score
        # Also test the parts: a prefix or surrounding path can make a key look like ordinary text.
        if not match[1].isalnum():
            for part in re.finditer(_CANDIDATE_PART_PATTERN, match[1]):
                if token_score := _score_token(part[0]):
                    yield match.start() + part.start(), match.start() + part.end(), *token_score


def _score_token(token: str) -> tuple[str, int] | None:
    """Return the token's stratum and the evidence that it is not ordinary text."""
    result = randomness.run_randomness_tests(token)
    if result is None:
        return None
    p_value = result.p_ordinary if result.p_random >= _NON_RANDOM_P_VALUE else 1
    evidence = math.floor(-_STEPS_PER_DECADE * math.log10(max(p_value, _MIN_P_VALUE)))
    return f"{result.encoding}/{_length_bucket(len(token))}", evidence


def _length_bucket(length: int) -> int:
    return (
        0
        if length < _SHORT_LENGTH_THRESHOLD
        else min(length.bit_length(), _MAX_LENGTH_BUCKET)
    )


def _compute_fdr_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Compute the Benjamini-Hochberg cutoff for each stratum with at least one discovery."""
    candidates = _apply_with_prefilter(
        _CANDIDATE_PATTERN,
        lambda text: list(_score_candidates(text)),
        _CANDIDATES_SCHEMA,
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("evidence")))
    critical_value = (
        false_discovery_rate * cumulative_count / F.sum("count").over(stratum_window)
    )
    return dict(
        docs.select(inline(candidates))
        .groupBy("stratum", "evidence")
        .count()
        .withColumn(
            "passes", F.pow(10, -col("evidence") / _STEPS_PER_DECADE) <= critical_value
        )
        .where("passes")
        .groupBy("stratum")
        .agg(F.min("evidence"))
        .collect()
    )
