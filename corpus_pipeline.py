"""Build a plan of packed training sequences from raw documents.

The pipeline removes toxic documents, exact duplicates and near duplicates, in that order, then
redacts secrets and tokenises and packs the text. Each stage takes ``(spark, docs, data_dir)``, and
all but the last return the ``documents`` schema; extra input columns are dropped. Null text is
treated as empty but stays null, other nulls pass through, repeated rows count as duplicates, and
empty input produces empty output.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from hitledger.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from hitledger.llm.exact_dedup import drop_exact_duplicates
from hitledger.llm.jaccard_join import drop_near_duplicates
from hitledger.llm.queries import build_packing_plan
from hitledger.llm.secret_scan import with_redacted_text
from hitledger.llm.toxicity import drop_toxic, train_toxicity
from hitledger.sources.scratch import Workspace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``data_dir``."""
    model = train_toxicity(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ``doc_id``."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. No documents are dropped."""
    updated_columns = {
        "text": coalesce("redacted", "text"),
        "n_chars": coalesce(length("redacted"), "n_chars"),
    }
    return (
        with_redacted_text(docs).withColumns(updated_columns).select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and offset in that sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``input_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage. Each checkpoint is deleted once the next one is written.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, input_dir)
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.supersede(stage(spark, docs, input_dir))
        return materialize(final_stage(spark, docs, input_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packing plan")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
