"""Tests for WARC archives: round trips, and synthetic out-of-order or corrupt segments."""

import base64
import gzip
import hashlib
import random

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_pages_df, random_text, read_parquet_rows
from tripmill.llm import queries, warc_format
from tripmill.llm.warc import read_archives, write_archives

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
HTTP_RESPONSE = (
    HTTP_HEADERS
    + b"4;note=x\r\nWiki\r\nA\r\n\xff\xfe\r\n0\r\n\r\nz\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"Wiki\xff\xfe\r\n0\r\n\r\nz"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_query_returns_size_and_digest_of_each_payload(spark, sample_dir):
    payloads = {
        page_id: html.encode()
        for page_id, _, html in read_parquet_rows(sample_dir, "pages")
    }
    rows = queries.web_archive_round_trip(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (page_id, len(payload), digest(payload))
        for page_id, payload in payloads.items()
    )
    assert {row.status for row in rows} == {"ok"} and max(
        row.n_segments for row in rows
    ) > 1


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 40
    long_html = random_text(30_000, "long")
    pages = [
        (3, "http://a/3", adversarial_html),
        (1, "http://a/ 1\r\nWARC-Type: forged", adversarial_html),
        (None, "http://a/none", adversarial_html),
        (4, None, None),
        (5, "http://a/5", ""),
        *[(6, "http://a/6", long_html)] * 2,
    ]
    output_dir = str(tmp_path / "web archives")
    write_archives(
        make_pages_df(spark, pages), output_dir, segment_bytes=301, chunk_bytes=17
    )
    records_df = read_archives(spark, output_dir)
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )

    def make_expected_row(page_id, url, html, refers_to=None) -> tuple:
        record_type, payload = (
            ("revisit", None) if refers_to else ("response", html.encode())
        )
        return (
            page_id,
            url,
            record_type,
            refers_to,
            payload,
            len(html.encode()),
            digest(html.encode()),
        )

    assert_same_rows(
        collect_rows(records_df.select(*columns)),
        [
            make_expected_row(
                1, "http://a/%201%0D%0AWARC-Type:%20forged", adversarial_html
            ),
            make_expected_row(3, "http://a/3", adversarial_html, refers_to=1),
            make_expected_row(None, "http://a/none", adversarial_html, refers_to=1),
            make_expected_row(4, "about:blank", ""),
            make_expected_row(5, "http://a/5", "", refers_to=4),
            *[make_expected_row(6, "http://a/6", long_html)] * 2,
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")]
    )
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    records_df = read_archives(spark, f"{tmp_path}/out")
    assert dict(collect_rows(records_df.select("page_id", "refers_to"))) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def make_warc_record(block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", *headers, f"content-length:  {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_warc_segments(
    record_id: str, message: bytes = HTTP_RESPONSE, *headers: str, surplus: int = 0
) -> list[bytes]:
    continuation_headers = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID:\r\n\t<{record_id}>",
    )
    total_length_header = f"WARC-Segment-Total-Length: {len(message) + surplus}"
    first_headers = (
        "WARC-Type: response",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Segment-Number: 1",
    )
    return [
        make_warc_record(message[:9], *first_headers, *headers),
        *(
            make_warc_record(
                message[n + 7 : n + 8],
                *continuation_headers,
                f"WARC-Segment-Number: {n}",
            )
            for n in range(2, 12)
        ),
        make_warc_record(
            message[19:],
            *continuation_headers,
            "WARC-Segment-Number: 12",
            total_length_header,
        ),
    ]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    gap_segments = make_warc_segments("gap")
    records = [
        *make_warc_segments("sound") * 2,
        *make_warc_segments("headless")[1:],
        *make_warc_segments("endless")[:-1],
        *gap_segments[:4],
        *gap_segments[5:],
        *make_warc_segments("short", surplus=1),
        *make_warc_segments("twofold"),
        *make_warc_segments("twofold", HTTP_RESPONSE.replace(b"Wiki", b"Woki")),
        *make_warc_segments("unframed", HTTP_HEADERS + b"plain text"),
        *make_warc_segments(
            "altered", HTTP_RESPONSE, f"WARC-Payload-Digest: sha1:{digest(b'other')}"
        ),
        make_warc_record(
            b"GET / HTTP/1.1\r\n\r\n", "WARC-Type: request", "WARC-Record-ID: <request>"
        ),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    complete_record = make_warc_record(
        HTTP_RESPONSE, "WARC-Type: response", "WARC-Record-ID: <before the cut>"
    )
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(complete_record) + gzip.compress(complete_record)[:40]
    )

    records_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "status", "payload"
    )
    assert_same_rows(
        collect_rows(records_df),
        [
            ("<sound>", "ok", PAYLOAD),
            ("<before the cut>", "ok", PAYLOAD),
            (None, "damaged_file", None),
            (None, "missing_segments", None),
            ("<endless>", "missing_segments", None),
            ("<gap>", "missing_segments", None),
            ("<short>", "wrong_length", None),
            ("<twofold>", "conflicting_segments", None),
            ("<unframed>", "bad_chunks", None),
            ("<altered>", "wrong_digest", None),
        ],
    )


def test_invalid_lengths_and_oversized_or_truncated_headers_mark_file_damaged(
    spark, tmp_path
):
    valid_record = make_warc_record(
        HTTP_RESPONSE, "WARC-Type: response", "WARC-Record-ID: <sound>"
    )
    corrupt_records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % 10**15,
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % 10**30,
        make_warc_record(
            b"",
            "WARC-Type: response",
            "Note: " + "x" * 2 * warc_format.MAX_HEADER_BYTES,
        ),
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0",
    ]
    for index, corrupt_record in enumerate(corrupt_records):
        (tmp_path / f"{index}.warc.gz").write_bytes(
            gzip.compress(valid_record + corrupt_record, 1)
        )
    records_df = read_archives(spark, str(tmp_path)).select("status", "payload")
    assert_same_rows(
        collect_rows(records_df),
        [("ok", PAYLOAD), ("damaged_file", None)] * len(corrupt_records),
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nabc", b"3\r\nabcd\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"F" * 30 + b"\r\n"],
)
def test_malformed_chunked_encoding_is_rejected(body):
    assert warc_format.decode_chunks(body) is None


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), f"{tmp_path}/out").isEmpty()
    assert read_archives(spark, f"{tmp_path}/out").isEmpty()
