from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr

from hitledger.llm import queries
from hitledger.llm.corpus import read_documents
from hitledger.llm.language_id import train_profiles, with_language
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_corpus,
)

TRAINING_ROWS = [
    (1, generate_text(1, 300), "aa"),
    (2, generate_text(2, 200), "aa"),
    (3, generate_text(3, 300, "ßö hü qz yx"), "bb"),
    (4, generate_text(4, 50, "zzz"), None),
    (5, None, "cc"),
    (6, "123", "dd"),
]


def reference_profile(texts, size):
    words = "".join(c if c.isalpha() else " " for c in " ".join(texts).lower()).split()
    padded = " " + "".join(f"{word} " for word in words) + " "
    counts = Counter(
        padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, profiles, size):
    doc_profile = reference_profile([text or ""], size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(g) - rank) if g in profile else size
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (len(doc_profile) * size)


def test_profiles_rank_most_frequent_ngrams_per_language(spark):
    profiles = train_profiles(
        make_documents_df(spark, TRAINING_ROWS).coalesce(1), size=40
    )
    assert profiles == {
        lang: reference_profile(
            [text for _, text, label in TRAINING_ROWS if label == lang], 40
        )
        for lang in ("aa", "bb")
    }


def test_predictions_use_out_of_place_distance(spark):
    profiles = train_profiles(make_documents_df(spark, TRAINING_ROWS), size=60)
    rows = [*edge_case_rows(), (20, generate_text(9, 5, "ßö hü qz yx")), (21, "ЖЖЖ")]
    result = with_language(make_documents_df(spark, rows), profiles, size=60)
    expected = [
        (doc_id, *reference_prediction(text, profiles, 60)) for doc_id, text in rows
    ]
    assert_same_rows(to_rows(result.select("doc_id", "lang_pred", "score")), expected)


def test_long_text_is_not_truncated_and_ties_break_alphabetically(spark):
    profiles = train_profiles(make_documents_df(spark, TRAINING_ROWS))
    docs = make_documents_df(
        spark,
        [(1, generate_text(1, 2000) + " " + generate_text(2, 40_000, "ßö hü qz yx"))],
    )
    assert with_language(docs, profiles, size=50).first().lang_pred == "bb"
    assert (
        with_language(docs, dict.fromkeys("yx", profiles["aa"])).first().lang_pred
        == "x"
    )


def test_handles_empty_corpus_and_empty_profiles(spark, tmp_path):
    assert queries.language_id(spark, write_corpus(tmp_path, [])).isEmpty()
    prediction = with_language(make_documents_df(spark, [(1, "words")]), {}).first()
    assert (prediction.lang_pred, prediction.score) == ("und", 0)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_profiles(make_documents_df(spark, TRAINING_ROWS), max_languages=1)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    result = queries.language_id(spark, sample_dir).where("held_out")
    labelled_df = result.join(read_documents(spark, sample_dir), "doc_id")
    assert labelled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
