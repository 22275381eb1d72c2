"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = """
    score predicted lang_pred key row group node ids kept keep_id class_id text_sha256 count
    n_tokens secrets redacted fingerprint toxic number place copies size item tokens length offset
""".split()

Row = tuple[int | None, str | None]


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri so mu ka lo pe vi du"
) -> str:
    """Generate random pseudo-words with sentence and line breaks."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    separators = rng.choices([" ", ". ", ".\n"], [30, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def edge_case_rows() -> list[Row]:
    """Return nulls, blanks, special characters, long texts, and duplicate texts, rows and IDs."""
    typical_text = generate_text(1, 80)
    return [
        (1, typical_text),
        (1, typical_text),
        (2, typical_text),
        (2, generate_text(2, 40)),
        (None, typical_text),
        (None, generate_text(3, 30)),
        (None, None),
        (3, None),
        (4, ""),
        (5, " \t\n\r\x0b\x0c "),
        (6, "x"),
        (7, "12345 !!! \x00"),
        (8, "Ünï cöde é ΣΑΣ İ 日本語 😀  \x1c end\r\n\r\nit's <|endoftext|> done"),
        (-9, generate_text(4, 30_000)),
        (2**63 - 1, "ab" * 20_000),
    ]


def documents_table(rows: list[tuple]) -> pa.Table:
    """Build a table from ``(doc_id, text[, lang])`` tuples, filling in the other columns."""
    full_rows = [
        (
            doc_id,
            text,
            lang[0] if lang else None,
            "web",
            None if text is None else len(text),
        )
        for doc_id, text, *lang in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def labels_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows], LABELS_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes all ``CLASHING_COLUMNS``."""
    clashing_columns = dict.fromkeys(CLASHING_COLUMNS, lit("clash"))
    return spark.createDataFrame(documents_table(rows)).withColumns(clashing_columns)


def write_corpus(folder: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    pq.write_table(documents_table(rows), folder / "documents.parquet")
    pq.write_table(labels_table(labels), folder / "labels.parquet")
    return str(folder)


def read_corpus_rows(data_dir: str) -> list[Row]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()
