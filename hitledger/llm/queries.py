"""Predefined queries over the ``documents`` and ``labels`` tables in a data directory.

Each query takes ``(spark, data_dir)``. Where all or part of a result can be expressed in SQL, a
constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    size,
    transform,
)

from hitledger.llm import bpe, packing
from hitledger.llm.corpus import in_fold, read_documents, read_labels, text_sha256
from hitledger.llm.exact_dedup import find_exact_duplicates
from hitledger.llm.jaccard_join import cluster_near_duplicates
from hitledger.llm.language_id import train_profiles, with_language
from hitledger.llm.language_model import train_language_model, with_lm_score
from hitledger.llm.secret_scan import RANDOM_KIND, SECRET_RULES, with_secrets
from hitledger.llm.tokenizer import resolve_tokenizer_path
from hitledger.llm.toxicity import train_toxicity, with_toxicity
from hitledger.llm.vocabulary import compute_unigram_scores

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, folds=4))
    profiles = train_profiles(docs.where("NOT held_out"))
    return with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.select("doc_id", "class_id", "n_links")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    held_out = in_fold(0, folds=5)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_toxicity(docs, read_labels(spark, data_dir).where(~held_out))
    return with_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def bpe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        text_sha256(array_join(col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        text_sha256("decoded").alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based matches."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    rule_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in SECRET_RULES
        ),
        text_sha256(format_spans(rule_spans)).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               coalesce(text, ''),
               '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)',
               2
           ),
           lambda value: length(value) >= 8
       )) AS n_assign,
       len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{12,}')) AS n_access,
       len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{32,}')) AS n_hex
FROM documents
"""


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of seven folds from training."""
    held_out = in_fold(2, folds=7).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text")
    model = train_language_model(docs.where("NOT held_out"))
    return compute_unigram_scores(with_lm_score(docs, model), model.vocabulary).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in sequences of 2,048 tokens."""
    return build_packing_plan(read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with their CRC-32."""
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.with_placement(
        chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )
