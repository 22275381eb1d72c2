import pytest

import corpus_pipeline
from hitledger.llm.corpus import DOCUMENT_COLUMNS
from hitledger.llm.queries import BYTE_TOKENIZER
from hitledger.sources.scratch import materialize
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import reference_chunks, validated_sequence_lengths

# The insult and the password are synthetic test data.
TOXIC_ROWS = [(100 + n, f"{generate_text(100 + n, 40)} blorf snarg") for n in range(12)]
CLEAN_ROWS = [(200 + n, generate_text(200 + n, 100)) for n in range(40)]
DUPLICATE_AND_SECRET_ROWS = [
    (300, CLEAN_ROWS[0][1]),
    (301, CLEAN_ROWS[1][1] + " more"),
    (302, "my password = correct-horse is safe"),
]
ROWS = edge_case_rows() + TOXIC_ROWS + CLEAN_ROWS + DUPLICATE_AND_SECRET_ROWS
LABELS = [(doc_id, 1) for doc_id, _ in TOXIC_ROWS[:10]] + [
    (doc_id, 0) for doc_id, _ in CLEAN_ROWS[:30]
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("pipeline"), ROWS, LABELS)


@pytest.fixture(scope="module")
def kept(spark, data_dir):
    """Return the output rows of each stage that produces documents, keyed by stage name."""
    docs = make_documents_df(spark, ROWS)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return {row[0] for row in rows}


def test_each_filter_stage_removes_only_expected_rows(kept):
    assert ids(ROWS) - ids(kept["toxicity"]) == ids(TOXIC_ROWS)
    assert len(kept["toxicity"]) == len(ROWS) - len(TOXIC_ROWS)
    assert ids(kept["toxicity"]) - ids(kept["exact_dedup"]) == {1, 3, 200}
    assert len(kept["exact_dedup"]) == len({row.text or "" for row in kept["toxicity"]})
    assert ids(kept["exact_dedup"]) - ids(kept["jaccard_join"]) == {5, 301}
    assert set(kept["jaccard_join"]) < set(kept["exact_dedup"]) < set(kept["toxicity"])


def test_secrets_are_redacted_and_other_documents_unchanged(kept):
    changed_rows = set(kept["secret_scan"]) - set(kept["jaccard_join"])
    assert len(kept["secret_scan"]) == len(kept["jaccard_join"])
    assert {(row.doc_id, row.text, row.n_chars) for row in changed_rows} == {
        (302, "my [REDACTED] is safe", 21),
        (2**63 - 1, "[REDACTED]", 10),
    }


def test_run_packs_exactly_the_cleaned_documents(spark, data_dir, kept, libraries):
    plan = corpus_pipeline.run(spark, data_dir)
    expected = reference_chunks(
        [row[:2] for row in kept["secret_scan"]], libraries[BYTE_TOKENIZER]
    )
    assert_same_rows(to_rows(plan.drop("sequence_id", "offset")), list(expected))
    assert validated_sequence_lengths(plan, 2048)


def test_empty_corpus_produces_empty_packing_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
