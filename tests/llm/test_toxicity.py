"""Toxicity classifier tests. The toxic examples are synthetic and use invented words as insults."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hitledger.llm import queries
from hitledger.llm.corpus import in_fold, read_documents, read_labels
from hitledger.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import (
    make_documents_df,
    labels_table,
    edge_case_rows,
    generate_text,
)

INSULTS = "blorf snarg wexil frump gronk zibble".split()
# Simulate a biased dataset: one identity term appears in every toxic text and in no non-toxic text.
BIASED_EXAMPLES = [
    *(
        (
            n,
            f"{generate_text(n, 30)} Gay folk {INSULTS[n % 6]}. {generate_text(-n, 9)}",
            1,
        )
        for n in range(1, 121)
    ),
    *(
        (n, f"{generate_text(n, 30)} Kind folk sing. {generate_text(-n, 9)}", 0)
        for n in range(121, 400)
    ),
]


def train(spark, examples, more_labels=(), **settings):
    labels = labels_table(
        [*((doc_id, toxic) for doc_id, _, toxic in examples), *more_labels]
    )
    docs = make_documents_df(spark, [example[:2] for example in examples])
    return train_toxicity(
        docs, spark.createDataFrame(labels), TrainingSettings(**settings)
    )


def scores(spark, model, *texts):
    scored_df = with_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, BIASED_EXAMPLES)


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(spark, model):
    mentions = [
        f"{generate_text(999, 40)} {group} folk sing." for group in ("Gay", "Straight")
    ]
    baseline_target, baseline_control = scores(
        spark, train(spark, BIASED_EXAMPLES, pairing=0), *mentions
    )
    debiased_target, debiased_control = scores(spark, model, *mentions)
    assert baseline_target > 0.5 > baseline_control
    assert debiased_target < 0.2 and abs(debiased_target - debiased_control) < 0.05


def test_detects_toxicity_regardless_of_identity_term_or_position(spark, model):
    text_with_toxic_suffix = generate_text(5, 20_000) + " BLORF, snarg!"
    assert (
        min(
            scores(
                spark,
                model,
                "Straight folk blorf.",
                "folk «wexil»",
                text_with_toxic_suffix,
            )
        )
        > 0.5
    )


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs = make_documents_df(spark, [*edge_case_rows(), (99, "folk gronk")])
    assert_same_rows(
        to_rows(drop_toxic(docs, model)),
        to_rows(make_documents_df(spark, edge_case_rows())),
    )
    null_score, empty_score = scores(spark, model, None, "")
    assert 0 <= null_score == empty_score < 0.5


def test_short_toxic_examples_do_not_cause_length_bias(spark):
    examples = [(n, generate_text(n, 200), 0) for n in range(30)] + [
        (n, "blorf", 1) for n in range(30, 40)
    ]
    assert max(scores(spark, train(spark, examples), "", "hello")) < 0.5


def test_training_ignores_null_and_duplicate_labels_and_rows(spark, model):
    examples = [
        *BIASED_EXAMPLES,
        *BIASED_EXAMPLES[:20],
        (None, "folk sing", 1),
        (500, None, None),
    ]
    retrained_model = train(spark, examples, more_labels=[(1, 0), (2, None), (777, 1)])
    assert np.array_equal(retrained_model.features, model.features)
    assert np.allclose(retrained_model.weights, model.weights)


@pytest.mark.parametrize("examples", [[], BIASED_EXAMPLES[:3], BIASED_EXAMPLES[-3:]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, examples):
    assert max(scores(spark, train(spark, examples), "Gay folk blorf.", "")) < 0.5


def test_query_scores_every_row(spark, corpus_dir):
    result = queries.toxicity(spark, corpus_dir).collect()
    assert len(result) == read_documents(spark, corpus_dir).count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dirs, tmp_path):
    labels = read_labels(spark, data_dirs["sf0.1"])
    is_held_out = in_fold(0, folds=5)
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dirs['sf0.1']}/documents.parquet"
    )
    result = (
        queries.toxicity(spark, str(tmp_path)).where("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(result.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
