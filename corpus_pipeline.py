"""From raw documents to packed training sequences, in five stages.

Each stage reads the full output of the previous stage, and its result is materialized as Parquet
in the shared directory. All but the last preserve their input columns, regardless of name. Every
stage accepts a null id, language or source, processes texts without truncation, and returns no
rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.decontamination import remove_contaminated
from tripmill.llm.near_duplicates import JaccardJoin
from tripmill.llm.personal_data import mask_personal_data
from tripmill.llm.quality import keep_good_documents
from tripmill.llm.queries import packing_plan, read_table
from tripmill.session import get_session
from tripmill.sources.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source.

    Null and empty texts are dropped. Values exactly at a threshold pass, and duplicate rows are
    kept or dropped together.
    """
    return keep_good_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 80%.
    Duplicate rows and ties for the smallest id yield one row. All null and empty texts are kept.
    """
    return JaccardJoin(docs).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type.

    No rows are dropped, and null and empty texts are unchanged.
    """
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining texts to a sequence of at most 2,048 tokens.

    A null or empty text becomes a single end-of-text token. Duplicate rows are each packed.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data).write.parquet(arguments.output)
