"""Builders for small test corpora. All texts and addresses are synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key copies count slice spans score kept words hashes host path length offset ids
    start size item group node""".split()


def random_words(count: int, seed: object) -> list[str]:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: Iterable[str | None], first: int = 0) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first)]


EDGE_CASE_DOCUMENTS = [
    make_document(9001, None),
    make_document(9002, ""),
    make_document(9003, " \t\n\x0b\x0c\r"),
    make_document(9004, random_text(60_000, "long")),
    make_document(9005, "x" * 20_000),
    make_document(
        9006, "Ünï\u0301code 😀 ΟΔΟΣ\u00a0no\x1cbreak\u2028\x00 <|endoftext|> # !"
    ),
    *[make_document(9007, random_text(30, "repeated row"))] * 2,
    make_document(9008, random_text(30, "same id")),
    make_document(9008, random_text(30, "same id, other text")),
    make_document(9009, random_text(30, "no group"), None, None),
    make_document(-5, random_text(30, "negative id")),
    make_document(None, random_text(30, "no id")),
    (None,) * len(DOCUMENT_SCHEMA),
]


def make_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_corpus_df(spark, rows, DOCUMENT_SCHEMA)


def make_pages_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_corpus_df(spark, rows, PAGE_SCHEMA)


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the extra column values that ``make_corpus_df`` adds."""
    return [(*row, *(f"extra {name}" for name in CONFLICTING_COLUMNS)) for row in rows]


def read_parquet_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]
