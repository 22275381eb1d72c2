import math
import re
import tracemalloc
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_distinct,
    expr,
    length,
    lit,
    repeat,
    spark_partition_id,
)

from hitledger.llm import bloom, language_model, queries, stored_filter
from hitledger.llm.language_model import (
    ModelSettings,
    train_language_model,
    with_lm_score,
)
from hitledger.llm.stored_filter import ProbeLimits, StoredFilter
from hitledger.llm.tasks import SLICE_BYTES
from hitledger.llm.vocabulary import (
    Vocabulary,
    build_vocabulary,
    compute_unigram_scores,
)
from hitledger.settings import overridden
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
    write_corpus,
)

END_TOKEN = None
TRAINING_ROWS = [
    (n, f"The cat sat on the mat. {generate_text(n % 25, 30)}") for n in range(60)
] + [(60, None)]
TRIGRAM_SETTINGS = ModelSettings(order=3, shard_keys=2000)


def tokens(text):
    return [
        word.encode().lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ] + [END_TOKEN]


def reference_unigram_scores(training_rows, rows):
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokens(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 1) / total) for c in freqs
        )


def ngrams(text, size):
    padded = [END_TOKEN, *tokens(text)]
    return [
        tuple(padded[end - size : end]) if end >= size else ()
        for end in range(2, len(padded) + 1)
    ]


def reference_score(text, counts, settings):
    def quantised_count(ngram):
        min_count = settings.min_count if len(ngram) > 1 else 1
        if not ngram or counts[ngram] < min_count:
            return 0
        lower_bound = min_count << (counts[ngram] // min_count).bit_length() - 1
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    score = 0
    for unigram, *higher_order in zip(
        *(ngrams(text, size + 1) for size in range(settings.order))
    ):
        probability = (quantised_count(unigram) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for ngram in higher_order:
            if (context_count := quantised_count(ngram[:-1])) >= settings.min_count:
                probability += settings.context_weight * (
                    quantised_count(ngram) / context_count - probability
                )
        score += math.log10(probability)
    return score


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, TRAINING_ROWS), TRIGRAM_SETTINGS
    )


def test_query_returns_exact_unigram_stats_and_finite_model_score(spark, corpus_dir):
    rows = read_corpus_rows(corpus_dir)
    training_rows = [
        row for row in rows if row[0] is None or zlib.crc32(b"%d" % row[0]) % 7 != 2
    ]
    result = queries.lm_scoring(spark, corpus_dir).toArrow()
    unigram_stats = result.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(
        to_rows(unigram_stats), list(reference_unigram_scores(training_rows, rows))
    )
    assert result["held_out"].to_pylist().count(False) == len(training_rows)
    assert set(result["train_tokens"].to_pylist()) <= {
        sum(len(tokens(t)) for _, t in training_rows)
    }
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_rare_tokens_excluded_from_broadcast_have_exact_counts(spark):
    vocabulary = build_vocabulary(make_documents_df(spark, TRAINING_ROWS))
    result = compute_unigram_scores(
        make_documents_df(spark, edge_case_rows()), vocabulary, max_common=50
    )
    actual = to_rows(result.select("doc_id", "n_tokens", "n_known", "unigram_score"))
    assert_same_rows(
        actual, list(reference_unigram_scores(TRAINING_ROWS, edge_case_rows()))
    )


def test_scores_approximate_quantised_count_reference(spark, model):
    counts = Counter(
        g for _, text in TRAINING_ROWS for size in (1, 2, 3) for g in ngrams(text, size)
    )
    rows = [*TRAINING_ROWS[:10], *edge_case_rows()[:-2]]
    for row in with_lm_score(make_documents_df(spark, rows), model).collect():
        assert row.score == pytest.approx(
            reference_score(row.text, counts, TRIGRAM_SETTINGS), rel=0.03
        )


@pytest.mark.parametrize(
    "limits",
    [ProbeLimits(0), ProbeLimits(0, rack_bytes=1, block_bytes=2000)],
    ids=["one rack and block", "many racks, lanes and blocks"],
)
def test_shuffle_scoring_matches_broadcast_scoring(spark, model, limits):
    docs = make_documents_df(spark, [*TRAINING_ROWS, *edge_case_rows()])
    broadcast_result = with_lm_score(docs, model)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        shuffle_result = with_lm_score(docs, model, limits)
    assert (
        model.filter.shards > 1 and shuffle_result.columns == broadcast_result.columns
    )
    assert_same_rows(to_rows(shuffle_result), to_rows(broadcast_result))


@pytest.mark.parametrize(
    ("threshold", "broadcasts"),
    [("10MB", 1), ("64k", 1), ("1k", 0), ("1000b", 0), ("-1", 0)],
)
def test_filter_broadcast_respects_auto_broadcast_join_threshold(
    spark, model, threshold, broadcasts
):
    docs = make_documents_df(spark, [*TRAINING_ROWS, *edge_case_rows()])
    sc = spark.sparkContext
    expected = Counter(to_rows(with_lm_score(docs, model)))
    with (
        overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
        mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy,
    ):
        assert Counter(to_rows(with_lm_score(docs, model))) == expected
    assert broadcast_spy.call_count == broadcasts


def test_shuffle_scoring_handles_rack_split_across_arrow_batches(spark, model):
    docs = make_documents_df(spark, TRAINING_ROWS)
    single_row_batch_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with overridden(spark, single_row_batch_conf):
        shuffle_result = with_lm_score(docs, model, ProbeLimits(0, block_bytes=2000))
    assert Counter(to_rows(shuffle_result)) == Counter(
        to_rows(with_lm_score(docs, model))
    )


def test_unigram_scoring_splits_large_partition_into_small_batches(spark, model):
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    text = concat(repeat(lit("x" * 999 + " "), 100), col("id").cast("string"))
    docs = spark.range(300, numPartitions=1).select(text.alias("text"))
    original_conf = spark.conf.getAll
    result = compute_unigram_scores(
        docs.withColumn("batch", batch_bytes("text")), model.vocabulary
    )
    rows = result.collect()
    assert [row.n_tokens for row in rows] == [102] * 300
    assert max(row.batch for row in rows) < 5 * SLICE_BYTES
    assert spark.conf.getAll == original_conf


def test_ngram_lookups_are_deduplicated_per_block(spark, model):
    requested_keys = []
    original_answers = StoredFilter._answers

    def answers_spy(self, requests_df, *args):
        requested_keys.extend(
            key for row in requests_df.collect() for key in row["keys"]
        )
        return original_answers(self, requests_df, *args)

    docs = make_documents_df(spark, [(n, "the cat " * 500) for n in range(300)])
    with mock.patch.object(StoredFilter, "_answers", answers_spy):
        assert with_lm_score(docs, model, ProbeLimits(0)).count() == 300
    assert 0 < len(requested_keys) == len(set(requested_keys)) < 15


def test_shuffle_scoring_shuffles_filter_once_and_never_shuffles_texts(spark, model):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().simpleString())
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        with_lm_score(
            make_documents_df(spark, TRAINING_ROWS),
            model,
            ProbeLimits(0, block_bytes=2000),
        )
    # One exchange co-locates lookup requests with the filter shards; the other returns the results.
    assert sum(plan.count("Exchange") for plan in plans) == 2


def test_shuffle_scoring_handles_edge_cases_in_skewed_and_empty_partitions(
    spark, model
):
    docs = make_documents_df(spark, [*TRAINING_ROWS, *edge_case_rows()]).repartition(
        9, length("text") % 3
    )
    shuffle_result = with_lm_score(docs, model, ProbeLimits(0, block_bytes=20_000))
    assert Counter(to_rows(shuffle_result)) == Counter(
        to_rows(with_lm_score(docs, model))
    )


def test_blocks_are_balanced_and_span_few_partitions_on_skewed_input(spark):
    text = expr("repeat('x', if(id < 1000, 2000, 100))").alias("text")
    assigned_df, n_blocks = stored_filter._assign_blocks(
        spark.range(0, 8000, 1, 4).select(text), 400_000
    )
    blocks = assigned_df.withColumn("partition", spark_partition_id()).groupBy("block")
    block_stats = blocks.agg(
        F.sum(length("row.text")), count_distinct("partition")
    ).collect()
    assert max(size for _, size, _ in block_stats) < 500_000
    assert sum(n_partitions for _, _, n_partitions in block_stats) < n_blocks + 4


def test_shuffle_scoring_handles_empty_input(spark, model):
    assert with_lm_score(make_documents_df(spark, []), model, ProbeLimits(0)).isEmpty()


def collect_emitted_counts(docs, vocabulary):
    rows = language_model._preaggregate_counts(
        docs, vocabulary, order=2, shards=3
    ).collect()
    return [pair for row in rows for pair in zip(row["keys"], row["counts"])]


def test_training_emits_each_unigram_once_across_partitions(spark):
    docs = make_documents_df(spark, TRAINING_ROWS).repartition(4)
    vocabulary = build_vocabulary(docs)
    unigram_counts = [
        count for key, count in collect_emitted_counts(docs, vocabulary) if key & 1
    ]
    assert (len(unigram_counts), sum(unigram_counts)) == (
        vocabulary.distinct,
        vocabulary.total,
    )


def test_token_counts_beyond_32_bits_do_not_overflow(spark):
    counts = [1, 2**31 - 1, 2**31, 2**32 - 2, 10**11]
    counts_df = spark.createDataFrame(
        [(str(n), n) for n in counts], "token string, count bigint"
    )
    totals = Counter()
    for key, count in collect_emitted_counts(
        make_documents_df(spark, []), Vocabulary(counts_df, sum(counts), 5)
    ):
        totals[key] += count
    assert sorted(totals.values()) == counts


@pytest.mark.parametrize("order", [1, 2, 3])
def test_filter_trained_on_edge_cases_matches_filter_from_exact_counts(spark, order):
    texts = pa.array([text or "" for _, text in edge_case_rows()])
    keys = language_model._ngram_keys(texts, order).values
    keys, counts = np.unique(keys[keys != 0], return_counts=True)
    trained_model = train_language_model(
        make_documents_df(spark, edge_case_rows()), ModelSettings(order)
    )
    [shard] = trained_model.filter.table.collect()
    assert (
        shard.words == bloom.build_shard(keys, bloom.quantise_counts(counts)).tobytes()
    )


def test_fluent_text_scores_higher_than_scrambled_text(spark, model):
    docs = make_documents_df(
        spark, [(1, "the cat sat on the mat."), (2, "mat. the on sat cat the")]
    )
    fluent, scrambled = with_lm_score(docs, model).orderBy("doc_id").collect()
    assert fluent.score > scrambled.score + 3


def test_query_trains_on_singleton_bigrams_and_contexts(spark, tmp_path):
    rows = [(2, "the cat sat"), (3, "the dog ran")]
    counts = Counter(
        g for _, text in rows for size in (1, 2) for g in ngrams(text, size)
    )
    result = (
        queries.lm_scoring(spark, write_corpus(tmp_path, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.held_out for row in result)
    expected = [
        reference_score(text, counts, ModelSettings(min_count=1)) for _, text in rows
    ]
    assert [row.score for row in result] == pytest.approx(expected)


@pytest.mark.parametrize(
    "limits", [ProbeLimits(), ProbeLimits(-1)], ids=["broadcast", "exchange"]
)
def test_model_trained_on_empty_corpus_scores_zero(spark, limits):
    empty_model = train_language_model(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, "any words")])
    assert with_lm_score(docs, empty_model, limits).first().score == 0


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    levels = bloom.quantise_counts(rng.zipf(1.7, len(keys)) - 1)
    words = bloom.build_shard(keys, levels)
    estimates = bloom.FilterShards([words]).probe(keys)
    assert (estimates >= levels).all() and (estimates > levels).mean() < 0.01


def test_probe_peak_memory_is_below_key_array_size():
    keys = np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64)
    shards = bloom.FilterShards([bloom.build_shard(keys, np.ones(len(keys), int))])
    tracemalloc.start()
    try:
        assert shards.probe(keys).all()
        assert tracemalloc.get_traced_memory()[1] < keys.nbytes
    finally:
        tracemalloc.stop()


def test_argsort_orders_keys_that_differ_only_in_low_bits():
    rng = np.random.default_rng(0)
    base_keys = rng.choice(rng.integers(0, 2**64, 20, np.uint64), 5000)
    keys = base_keys ^ rng.integers(0, 100, len(base_keys), np.uint64)
    assert (stored_filter._argsort_keys(keys) == np.argsort(keys, kind="stable")).all()
