"""Tests for WARC archives: round trips, revisit records, chunking and corrupt files. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

from siftwell.llm import jobs, warc
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import assert_same_rows, make_df

LONG = "é" + generate_text(1, 50_000)
PAGES = [
    (1, "http://example.org/a", "<p>same</p>"),
    (5, "http://example.org/b c\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "http://example.org/c", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.org/long", LONG),
    (6, "http://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "http://example.org/twice", "twice"),
    (7, "http://example.org/twice", "twice"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_page_archives(spark, pages, output_dir, **options):
    df = make_df(spark, jobs.SCHEMAS["pages"], pages)
    df = df.withColumns(
        {
            name: lit(0)
            for name in (*CONFLICTING_COLUMNS, "payload", "sha1", "record_id", "head")
        }
    )
    return warc.write_archives(
        warc.build_page_chunks(df, jobs.CAPTURED_AT, **options), str(output_dir)
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    return write_page_archives(
        spark, PAGES, tmp_path_factory.mktemp("warc") / "with space", chunk_bytes=1000
    )


def record(payload, length=None):
    length = len(payload) if length is None else length
    return (
        b"WARC/1.0\r\nwarc-record-id: <a>\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (length, payload)
    )


def test_duplicate_payloads_become_revisits_of_highest_page_id(archives):
    refers_to = {1: 5, None: 5, 2: 3}
    expected = []
    for page_id, _, html in set(PAGES):
        payload = (html or "").encode()
        record_type = "revisit" if page_id in refers_to else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest(payload),
                record_type,
                refers_to.get(page_id),
                True,
            )
        )
    assert_same_rows(warc.build_page_inventory(warc.read_chunks(archives)), expected)


def test_chunks_contain_payload_and_running_digest(archives):
    chunks = warc.read_chunks(archives, chunk_bytes=4096).where(
        warc.extract_header("WARC-Page-ID") == "4"
    )
    payload = b""
    for index, chunk in enumerate(chunks.orderBy("chunk_no").collect()):
        payload += chunk.data
        assert (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far) == (
            index,
            len(payload),
            digest(payload),
        )
        assert len(chunk.data) <= 4096 and chunk.is_last == (payload == LONG.encode())
    assert payload == LONG.encode()


def test_chunks_round_trip_to_standard_warc_files(archives, tmp_path):
    warc.write_archives(warc.read_chunks(archives, chunk_bytes=777), str(tmp_path))
    assert all(path.name.endswith(".warc.gz") for path in tmp_path.iterdir())
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    lines = Counter(content.split(b"\r\n"))
    assert (
        lines[b"WARC-Type: response"],
        lines[b"WARC-Type: revisit"],
        lines[b"WARC-Type: forged"],
    ) == (5, 3, 0)
    assert lines[LONG.encode()] == lines[b"<p>same</p>"] == 1


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, at_scale
):
    inventory = warc.build_page_inventory(
        warc.read_chunks(
            write_page_archives(spark, PAGES[:5], tmp_path, min_revisit_bytes=1)
        )
    )
    assert {row.page_id: row.refers_to for row in inventory.collect()} == {
        1: 5,
        None: 5,
        5: None,
        2: None,
        3: None,
    }


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.build_page_inventory(
            warc.read_chunks(write_page_archives(spark, [], tmp_path))
        ).collect()
        == []
    )


def test_reads_large_record_with_bounded_memory():
    stream = io.BufferedReader(io.BytesIO(record(bytes(2**25))))
    tracemalloc.start()
    n_chunks = sum(1 for _ in warc.read_records(stream, 2**16))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_chunks == 2**9 and peak_bytes < 2**20


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [record(b"abc")[:-6], record(b"abc", 2), record(b"abc") + b"junk", b"WARC/1.1\r\n"],
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(ValueError):
        list(warc.read_records(io.BufferedReader(io.BytesIO(content)), 2))


def test_rejects_oversized_http_header():
    block = b"HTTP/1.1 200 OK\r\nFiller: " + b"x" * 2**20 + b"\r\n\r\nbody"
    warc_header = f"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    with pytest.raises(ValueError, match="is longer than"):
        list(
            warc.read_records(
                io.BufferedReader(io.BytesIO(warc_header + block + b"\r\n\r\n")), 1000
            )
        )


def test_write_rejects_record_with_missing_chunk():
    chunks = [
        {"record_id": "a", "chunk_no": n, "is_last": n == 2, "head": b"", "data": b""}
        for n in (0, 2)
    ]
    with pytest.raises(ValueError, match="lacks its chunk 1"):
        warc.write_records(chunks, io.BytesIO())


def test_job_matches_reference_sql(spark, small_data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{small_data_dir}/pages.parquet'")
    expected = connection.sql(jobs.load_expected_sql("archived_pages")).fetchall()
    assert_same_rows(jobs.archived_pages(spark, small_data_dir), expected)
