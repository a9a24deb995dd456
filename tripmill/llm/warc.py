"""Reading and writing WARC web archives, including reassembly of segmented records.

A large response is stored as a first segment plus continuation records, which may be spread across
files in any order. The reader groups them by the first segment's record id, sorts them by segment
number and validates the declared total length. The HTTP message is decoded only after reassembly,
since a segment boundary can fall at any byte.
"""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import warc_format
from tripmill.llm.expressions import null_to_empty
from tripmill.llm.tasks import (
    SLICE_BYTES,
    Batches,
    create_output_folder,
    map_batches,
    open_file,
    publishing,
    slice_text_batches,
)
from tripmill.operators.joins import join_group_figures
from tripmill.sources.workspace import materialize_as_parquet

UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

# Maps each record column to its WARC header field. The page ids are extension fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to": "refers-to-page-id",
    "declared_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_NUMERIC_FIELDS = ("page_id", "refers_to", "segment", "total_length")
_METADATA_COLUMNS = (
    "file",
    "record_id",
    "record_type",
    "url",
    "page_id",
    "refers_to",
    "declared_digest",
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    segment_bytes: int = 2**20,
    chunk_bytes: int = 2**13,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per page to gzipped archives in a new folder, one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` is written as a response and the rest as revisit records that refer to it. Rows tied
    for the lowest id are all responses, and null ids sort last. Null HTML becomes an empty payload,
    a null URL becomes ``UNKNOWN_URL``, and spaces and control characters in URLs are
    percent-encoded. Responses over ``segment_bytes`` are segmented. Empty input writes no archives.

    Returns each archive's ``file`` and ``n_pages``.
    """
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    canonical_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url"))
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            canonical_page["page_id"].alias("original_id"),
            canonical_page["url"].alias("original_url"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original_id")
    )
    annotated = join_group_figures(
        captures, originals, ["sha1"], size="copies", how="left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(
        create_output_folder(pages.sparkSession, folder),
        date,
        segment_bytes,
        chunk_bytes,
    )
    annotated = annotated.withColumn("is_revisit", is_revisit)
    return materialize_as_parquet(
        map_batches(annotated, writer.write, "file string, n_pages long"), "archives"
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    segment_bytes: int
    chunk_bytes: int

    def write(self, batches: Batches) -> Batches:
        pages = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches, "payload")
        )
        first_page = next(pages, None)
        if first_page is None:
            return
        path = f"{self.folder}/pages-{TaskContext.get().partitionId():06}.warc.gz"
        n_pages = 0
        with publishing(path) as archive:
            for page in chain([first_page], pages):
                for record in (
                    self._revisit(page) if page["is_revisit"] else self._response(page)
                ):
                    archive.write(gzip.compress(record, compresslevel=3, mtime=0))
                n_pages += 1
        yield pa.record_batch({"file": [path], "n_pages": [n_pages]})

    def _fields(self, record_type: str, page: dict) -> dict[str, object]:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_header_url(page["url"]),
        }
        if record_type != "continuation":
            fields["WARC-Payload-Digest"] = (
                f"sha1:{base64.b32encode(page['sha1']).decode()}"
            )
            fields["Content-Type"] = "application/http;msgtype=response"
            fields["Page-ID"] = page["page_id"]
        return fields

    def _revisit(self, page: dict) -> Iterator[bytes]:
        fields = self._fields("revisit", page) | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _escape_header_url(page["original_url"]),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": page["original_id"],
        }
        yield warc_format.format_record(
            fields, _format_http_header("Content-Length", len(page["payload"]))
        )

    def _response(self, page: dict) -> Iterator[bytes]:
        body = warc_format.encode_chunks(page["payload"], self.chunk_bytes)
        block = _format_http_header("Transfer-Encoding", "chunked") + body
        size = self.segment_bytes
        origin_fields = self._fields("response", page)
        origin_fields["WARC-Segment-Number"] = 1 if len(block) > size else None
        yield warc_format.format_record(origin_fields, block[:size])
        for segment_number, start in enumerate(range(size, len(block), size), 2):
            fields = self._fields("continuation", page) | {
                "WARC-Segment-Origin-ID": origin_fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + size >= len(block) else None
                ),
            }
            yield warc_format.format_record(fields, block[start : start + size])


def _escape_header_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _format_http_header(framing_field: str, value: object) -> bytes:
    fields = {"Content-Type": "text/html; charset=utf-8", framing_field: value}
    return warc_format.format_header("HTTP/1.1 200 OK", fields)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of plain or gzipped archives.

    Each row has ``file``, ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to``,
    ``n_segments``, ``payload``, ``payload_bytes`` and ``payload_digest``. A revisit has no payload,
    but reports the size and digest of the original.

    Corrupt data is reported in ``status`` rather than failing the job or being silently ignored.
    The status is ok, or one of missing_segments, conflicting_segments, wrong_length, bad_chunks or
    wrong_digest with a null payload. A file that cannot be parsed to the end yields the valid
    records read so far, followed by a row with the status damaged_file.
    """
    records = reassemble_segments(read_records(spark, folder))
    should_include = F.col("record_type").isin("response", "revisit") | (
        F.col("status") != "ok"
    )
    metadata_schema = records.drop("declared_digest", "block", "status").schema
    payload_type = pa.struct(
        {
            "status": pa.string(),
            "payload": pa.binary(),
            "payload_bytes": pa.int64(),
            "payload_digest": pa.string(),
        }
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, "block"):
            messages = batch.select(
                ["status", "record_type", "declared_digest", "block"]
            )
            payloads = pa.array(
                [_decode_payload(**message) for message in messages.to_pylist()],
                payload_type,
            )
            columns = [
                *batch.select(metadata_schema.names).columns,
                *payloads.flatten(),
            ]
            yield pa.record_batch(
                columns, [*metadata_schema.names, *payload_type.names]
            )

    payload_ddl = (
        "status string, payload binary, payload_bytes long, payload_digest string"
    )
    return map_batches(
        records.filter(should_include),
        decode_batches,
        f"{metadata_schema.toNullable().toDDL()}, {payload_ddl}",
    )


def _decode_payload(
    status: str, record_type: str, declared_digest: str | None, block: bytes
) -> tuple:
    if status != "ok":
        return status, None, None, None
    digest_match = re.fullmatch("SHA1:([A-Z2-7]{32})", (declared_digest or "").upper())
    expected_digest = digest_match and digest_match[1]
    fields, payload = warc_format.split_http(block)
    if record_type == "revisit":
        length_match = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        return status, None, length_match and int(length_match[0]), expected_digest
    if "chunked" in fields.get("transfer-encoding", "").lower():
        payload = warc_format.decode_chunks(payload)
    if payload is None:
        return "bad_chunks", None, None, None
    digest = warc_format.base32_sha1(payload)
    if expected_digest not in (None, digest):
        return "wrong_digest", None, None, None
    return status, payload, len(payload), digest


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw records without reassembling segments. Files are streamed, never fully loaded."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    string_columns = ["file", "status", *_HEADER_FIELDS]
    schema = pa.schema(
        {**dict.fromkeys(string_columns, pa.string()), "block": pa.binary()}
    )

    def scan_files(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for rows in _batch_records(_read_file_records(path)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema_ddl = ", ".join(
        [*(f"{name} string" for name in string_columns), "block binary"]
    )
    records = map_batches(reader.load(folder).select("path"), scan_files, schema_ddl)
    return records.withColumns(
        {name: F.col(name).try_cast("long") for name in _NUMERIC_FIELDS}
    )


def _read_file_records(path: str) -> Iterator[dict]:
    with open_file(path) as raw:
        archive = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
        try:
            for fields, block in warc_format.parse_records(archive):
                columns = {
                    column: fields.get(name) for column, name in _HEADER_FIELDS.items()
                }
                yield {"file": path, "status": "ok", "block": block, **columns}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"file": path, "status": "damaged_file", "block": b""}


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["block"]) + 2**10
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge ``read_records`` rows into logical records, each with a full ``block`` and ``status``.

    Only segmented records are shuffled. Segments are deduplicated, so repeated copies cannot make
    a group larger than its record.
    """
    unsegmented = records.filter(F.isnull("segment")).withColumn("n_segments", F.lit(1))
    segment = F.struct("segment", "total_length", "block")
    groups = (
        records.filter(F.col("segment").isNotNull())
        .groupBy(F.coalesce("origin_id", "record_id"))
        .agg(
            F.min_by(F.struct(*_METADATA_COLUMNS), F.struct("segment", "file")).alias(
                "heading"
            ),
            F.sort_array(F.collect_set(segment)).alias("parts"),
        )
        .withColumn("parts", F.array_distinct("parts"))
    )
    segment_numbers = F.array_distinct("parts.segment")
    last_segment = F.element_at("parts", -1)
    is_contiguous = (segment_numbers[0] == 1) & (
        last_segment["segment"] == F.size(segment_numbers)
    )
    status = (
        F.when(F.size(segment_numbers) < F.size("parts"), "conflicting_segments")
        .when(
            ~is_contiguous | last_segment["total_length"].isNull(), "missing_segments"
        )
        .when(last_segment["total_length"] != F.length("block"), "wrong_length")
        .otherwise("ok")
    )
    reassembled = groups.withColumn(
        "block", _concat_binary(F.col("parts.block"))
    ).select(
        "heading.*",
        F.size(segment_numbers).alias("n_segments"),
        "block",
        status.alias("status"),
    )
    return unsegmented.select(*reassembled.columns).union(reassembled)


def _concat_binary(blocks: Column) -> Column:
    """Concatenate an array of binary values. String casts keep all bytes, even invalid UTF-8."""
    return F.array_join(blocks.cast("array<string>"), "").cast("binary")
