"""Predefined corpus jobs, each taking a Spark session and a data directory.

Each job reads ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` or
``labels.parquet``, applies one operator to the full table, and returns results for every row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import (
    decontamination,
    main_text,
    packing,
    personal_data,
    quality,
    token_shards,
    toxicity,
    url_filter,
    warc,
)
from tripmill.llm.near_duplicates import JaccardJoin
from tripmill.sources.workspace import new_work_folder

SHARD_END_ID = 2
PACKING_END_ID = 0
ARCHIVE_SEGMENT_BYTES = 16 * 2**10

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as token shards, then read back each one's offset, length and checksum."""
    folder = new_work_folder(spark, "token-shards")
    documents = read_table(spark, data_dir, "documents")
    token_shards.write_token_shards(documents, folder, end_id=SHARD_END_ID)
    stored_documents = token_shards.read_documents(spark, folder)
    return stored_documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as segmented WARC archives, then read back each payload's size and digest."""
    folder = new_work_folder(spark, "web-archives")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(pages, folder, segment_bytes=ARCHIVE_SEGMENT_BYTES)
    return warc.read_archives(spark, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "status",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using content paths chosen by per-host consensus."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes for its language and source."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page's URL against the crawl policy. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    index = url_filter.build_rule_index(rules)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), index)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return counts for the seed types along with all spans."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return personal_data.summarise_spans(detections)


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = packing.chunk_documents(documents, end_id=PACKING_END_ID)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per chunk."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (Jaccard >= 0.85 on 4-word shingles)."""
    documents = read_table(spark, data_dir, "documents")
    return JaccardJoin(documents, shingle_words=4, threshold=0.85).groups()


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% held-out test split."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(documents, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("offending").alias("n_offending_sentences"),
    )
