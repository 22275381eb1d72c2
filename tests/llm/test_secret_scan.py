"""Secret scanning tests. All credentials are fake; most come from a seeded random generator."""

import base64
import hashlib
import random
from string import ascii_letters, digits

import numpy as np
import pytest

from hitledger.llm import queries, randomness
from hitledger.llm.secret_scan import with_redacted_text, with_secrets
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    run_sql,
    write_corpus,
)

NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getUserProfileByIdFromCache2024",
    "usr/local/share/applications/icons",
    "the_quick_brown_fox_jumps_over_13_dogs",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "31415926535897932384626433832795",
    "-" * 40,
    "x1" * 30,
    base64.b64encode(generate_text(1, 200).encode())
    .decode()
    .replace("/", "")
    .replace("+", ""),
]


def random_string(alphabet, length, seed):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def detected_secrets(spark, texts, kind):
    rows = with_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    return {
        row.text[s.start : s.end] for row in rows for s in row.secrets if s.kind == kind
    }


def test_query_matches_reference_sql(spark, corpus_dir):
    counts_df = queries.secret_scan(spark, corpus_dir).drop("base_sha256", "spans")
    assert_same_rows(to_rows(counts_df), run_sql(queries.SECRET_COUNTS_SQL, corpus_dir))


def test_known_patterns_report_spans_in_code_points(spark, tmp_path):
    expected = {
        '😀é PassWord\' : "aaaaaaaa" ': "assign:3:24",
        "api_key=short apikey=1234567": "",
        "token: token: aaaaaaaa": "",
        "ſecret=aaaaaaaa toKen=aaaaaaaa": "",
        "AKIA" + "A" * 11 + " xAKIA" + "A" * 12: "access:17:33",
        "a" * 31 + " " + "a" * 32 + "G": "hex:32:64",
        "secret=AKIA" + "0" * 32: "assign:0:43,access:7:43,hex:11:43",
    }
    data_dir = write_corpus(tmp_path, list(enumerate(expected)))
    result = queries.secret_scan(spark, data_dir).orderBy("doc_id").collect()
    assert [row.spans for row in result] == list(expected.values())
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in result
    )


def test_detects_random_keys_across_encodings_without_false_positives(spark):
    alphabets = [alphabet for _, _, alphabet in randomness.ENCODINGS]
    keys = {
        random_string(alphabet, 32 + seed, seed)
        for alphabet in alphabets
        for seed in range(20)
    }
    long_words = [generate_text(seed, 12).replace(" ", "") for seed in range(2000)]
    texts = [f"see {word} here" for word in [*keys, *NON_SECRETS, *long_words]]
    detected = detected_secrets(spark, texts, "random")
    assert len(detected & keys) >= 0.95 * len(keys)
    assert all(any(text in key for key in keys) for text in detected)


def test_detects_key_inside_path(spark):
    key = random_string(ascii_letters + digits, 40, 1)
    path = f"services/notifications/incoming/messages/{key}/deliveries/pending"
    assert key in detected_secrets(spark, [path], "random")


def test_short_key_is_not_flagged_among_many_non_secrets_of_similar_length(spark):
    short_key, long_key = (
        random_string(ascii_letters + digits, length, 3) for length in (22, 48)
    )
    identifiers = [f"getUserAccountNumber{i}" for i in range(5000)]
    assert detected_secrets(spark, [short_key, long_key], "random") == {
        short_key,
        long_key,
    }
    assert detected_secrets(
        spark, [short_key, long_key, " ".join(identifiers)], "random"
    ) == {long_key}


def test_detects_and_redacts_keys_of_16_to_19_characters(spark):
    # Fake keys, both standalone and inside a path.
    keys = [
        random_string(ascii_letters + digits, length, 1) for length in range(16, 20)
    ]
    assert detected_secrets(spark, keys, "random") == set(keys)
    templates = [
        "see {} here",
        "services/notifications/incoming/messages/{}/deliveries/pending",
    ]
    texts = [template.format(key) for template in templates for key in keys]
    result = with_redacted_text(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert {row.redacted for row in result} == {
        template.format("[REDACTED]") for template in templates
    }


def test_identifiers_of_16_to_19_characters_are_not_flagged_and_do_not_mask_longer_key(
    spark,
):
    # Fake key.
    key = random_string(ascii_letters + digits, 22, 3)
    identifiers = [f"getAccountNames{i}" for i in range(5000)]
    assert detected_secrets(spark, [key, " ".join(identifiers)], "random") == {key}


def test_randomness_statistics_detect_non_random_patterns():
    ascending = np.arange(64) // 4
    alternating = np.tile([0, 15, 1, 14], 16)
    assert randomness.chi_squared_uniformity(ascending, 16) == (0, 15)
    assert randomness.chi_squared_uniformity(alternating, 16)[0] > 100
    assert (
        randomness.runs_z_score(ascending, 16)
        < -7
        < 7
        < randomness.runs_z_score(alternating, 16)
    )
    assert randomness.serial_correlation_z_score(alternating) < -7
    assert randomness.serial_correlation_z_score(ascending) > 7


@pytest.mark.parametrize(("freedom", "shift"), [(6, 0), (6, 20), (17, 64)])
def test_chi_squared_cdf_matches_simulation(freedom, shift):
    sample = np.random.default_rng(0).noncentral_chisquare(freedom, shift, 200_000)
    for probability in (0.01, 0.5, 0.99):
        actual = randomness.chi_squared_cdf(
            np.quantile(sample, probability), freedom, shift
        )
        assert actual == pytest.approx(probability, abs=0.004)


def test_redaction_merges_overlapping_spans_and_skips_clean_texts(spark):
    clean_rows = edge_case_rows()[:-1]
    secret_text = (
        f"é token={random_string('0123456789abcdef', 40, 1)} and AKIA{'B' * 16}!"
    )
    result = with_redacted_text(
        make_documents_df(
            spark, [*clean_rows, (50, generate_text(1, 20_000) + " " + secret_text)]
        )
    )
    expected = [(doc_id, None) for doc_id, _ in clean_rows]
    expected.append((50, generate_text(1, 20_000) + " é [REDACTED] and [REDACTED]!"))
    assert_same_rows(to_rows(result.select("doc_id", "redacted")), expected)
