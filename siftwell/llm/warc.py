"""Read and write web archives (WARC 1.1, ISO 28500) as a table of payload chunks.

A record consists of the rows that share a `record_id`, ordered by `chunk_no`. Each row holds the record's raw WARC and
HTTP headers in `head`, a slice of the payload in `data`, and an `is_last` flag. Reads and writes are streamed chunk by
chunk, so task memory usage is independent of record and archive size.

Tasks open archives with `pyarrow.fs`, which supports shared mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import itertools
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO, NamedTuple

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from siftwell.llm.tasks import Batches, Columns, map_batches, rows_of
from siftwell.operators.joins import join_small_side, skew_safe_join
from siftwell.sources.files import Folder
from siftwell.sources.scratch import materialize

CHUNK_BYTES = 2**16

_MAX_HEAD_BYTES = 2**20
_BATCH_BYTES = 2**24
_GZIP_LEVEL = 3
_RECORD_END = b"\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Standard profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CHUNK_SCHEMA = """record_id string, chunk_no bigint, is_last boolean, head binary, data binary, bytes_so_far bigint,
    digest_so_far string"""


class Chunk(NamedTuple):
    """A payload chunk read from an archive. The byte count and base32 SHA-1 are cumulative through this chunk."""

    record_id: str
    chunk_no: int
    is_last: bool
    head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime.datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table from (`page_id`, `url`, `html`) rows. The payload is the UTF-8 HTML, or empty if null.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID (nulls rank
    lowest) becomes the response, and the rest become revisits of it with no payload. A null URL becomes `about:blank`,
    and whitespace in URLs is percent-encoded. Rows that match on all three columns map to the same record.
    """
    payloads = pages.selectExpr("page_id", "url", "binary(nvl(html, '')) AS payload")
    captures = payloads.withColumn("sha1", F.sha1("payload"))
    captures = captures.withColumn(
        "record_id", _record_id(to_json(struct("page_id", "url", "sha1")))
    )

    dedup_candidates = captures.where(F.length("payload") >= min_revisit_bytes)
    revisits = _find_revisits(
        materialize(dedup_candidates.select("sha1", "page_id", "record_id"))
    )
    records = join_small_side(
        captures, revisits, ["record_id"], spread_by=["record_id"], how="left"
    )
    records = records.withColumn("payload", expr("if(refers_to IS NULL, payload, X'')"))

    last_chunk_no = expr(f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}")
    with_headers = records.select(
        "record_id",
        _build_record_head(captured_at).alias("head"),
        "payload",
        last_chunk_no.alias("last"),
    )
    return with_headers.withColumn(
        "chunk_no", expr("explode(sequence(0, last))")
    ).selectExpr(
        "record_id",
        "chunk_no",
        "chunk_no = last AS is_last",
        "head",
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data",
    )


def write_archives(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write a chunk table to new `.warc.gz` files and return each file's `path` and `n_records`.

    Each record is a separate gzip member, and duplicate chunks are written once. A task writes to a hidden temporary
    file and renames it on completion. Retries produce the same records and final name, so losing an executor never
    publishes a partial or duplicate file.
    """
    prefix = f"{Folder(chunks.sparkSession, output_dir).full_path()}/{uuid.uuid4().hex}"

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = rows_of(batches)
        if (first_row := next(rows, None)) is None:
            return
        uri = f"{prefix}-{TaskContext.get().partitionId():05}.warc.gz"
        fs, path = _resolve_filesystem(uri)
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        fs.create_dir(parent)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            n_records = write_records(itertools.chain([first_row], rows), stream)
        fs.move(temp_path, path)
        yield {"path": [uri], "n_records": [n_records]}

    partitioned = chunks.select(
        "record_id", "chunk_no", "is_last", "head", "data"
    ).repartition("record_id")
    sorted_chunks = partitioned.sortWithinPartitions("record_id", "chunk_no")
    return materialize(
        map_batches(sorted_chunks, write_partition, "path string, n_records bigint")
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives listed in the `path` column into a table with the columns of `Chunk`.

    Each archive is read in its own task. A malformed or truncated archive raises an error that includes its path.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for row in rows_of(batches):
            fs, path = _resolve_filesystem(row["path"])
            try:
                with io.BufferedReader(fs.open_input_stream(path), 2**20) as stream:
                    for batch in itertools.batched(
                        read_records(stream, chunk_bytes),
                        _BATCH_BYTES // chunk_bytes + 1,
                    ):
                        yield dict(zip(Chunk._fields, zip(*batch)))
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {row['path']}: {error}") from error

    paths = archives.select("path").where(col("path").isNotNull())
    return map_batches(
        paths.repartition(max(paths.count(), 1)), read_partition, _CHUNK_SCHEMA
    )


def build_page_inventory(chunks: DataFrame) -> DataFrame:
    """Build an inventory of archived pages from the output of `read_chunks`.

    Returns each record's `page_id`, computed `payload_bytes` and `payload_digest`, `record_type`, `refers_to` (the
    referenced page) and `intact` (whether the computed digest matches the header). A revisit inherits the size and
    digest of its response; both are null if the response is missing from the archives.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            extract_header("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            extract_header("WARC-Type").alias("record_type"),
            extract_header("WARC-Refers-To").alias("response_id"),
            extract_header("WARC-Payload-Digest").alias("declared"),
        )
    )
    responses = records.where("record_type = 'response'").withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    payload_columns = ("payload_bytes", "payload_digest")
    payloads = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_columns
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    resolved = skew_safe_join(
        revisits, payloads, ["response_id"], spread_by=["record_id"], how="left"
    )
    is_intact = expr("declared <=> concat('sha1:', payload_digest) AS intact")
    columns = ["page_id", *payload_columns, "record_type", "refers_to", is_intact]
    return responses.select(columns).union(resolved.select(columns))


def extract_header(name: str) -> Column:
    """Extract the first value of the named header from the `head` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract(col("head").cast("string"), _header_pattern(name), 1), lit("")
    )


def write_records(chunks: Iterable[dict[str, Any]], stream: BinaryIO) -> int:
    """Gzip chunks to the stream and return the record count. Input must be sorted by `record_id` and `chunk_no`."""
    n_records = 0
    for record_id, record_chunks in itertools.groupby(
        chunks, lambda chunk: chunk["record_id"]
    ):
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=31)
        next_chunk_no = 0
        is_complete = False
        for chunk in record_chunks:
            if chunk["chunk_no"] == next_chunk_no:
                stream.write(
                    compressor.compress(
                        chunk["data"]
                        if next_chunk_no
                        else chunk["head"] + chunk["data"]
                    )
                )
                next_chunk_no = next_chunk_no + 1
                is_complete = chunk["is_last"]
        if not is_complete:
            raise ValueError(f"the record {record_id} lacks its chunk {next_chunk_no}")
        stream.write(compressor.compress(_RECORD_END) + compressor.flush())
        n_records += 1
    return n_records


def read_records(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of an uncompressed archive. An empty payload yields a single empty chunk."""
    while stream.peek(1):
        head = _read_head(stream, _MAX_HEAD_BYTES)
        length, record_id, content_type = (
            _parse_header(head, name)
            for name in ("Content-Length", "WARC-Record-ID", "Content-Type")
        )
        if not (head.startswith(b"WARC/") and length.isdigit()):
            raise ValueError(f"no record begins with {head[:40]!r}")
        is_http = content_type.startswith("application/http")
        http_head = (
            _read_head(stream, min(int(length), _MAX_HEAD_BYTES)) if is_http else b""
        )

        payload_size = int(length) - len(http_head)
        end = 0
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_size)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(f"the record {record_id} is cut off")
            digest.update(data)
            base32_digest = base64.b32encode(digest.digest()).decode()
            yield Chunk(
                record_id,
                chunk_no,
                end == payload_size,
                head + http_head,
                data,
                end,
                base32_digest,
            )
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"the record {record_id} does not end where its length says"
            )


def _read_head(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read headers through the first blank line, up to `max_bytes`. Raise ValueError if they are oversized."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            return bytes(head)
    if len(head) >= _MAX_HEAD_BYTES:
        raise ValueError(
            f"the head that begins with {bytes(head[:40])!r} is longer than {_MAX_HEAD_BYTES} bytes"
        )
    return bytes(head)


def _parse_header(head: bytes, name: str) -> str:
    match = re.search(_header_pattern(name), head.decode(errors="replace"))
    return match[1].rstrip() if match else ""


def _header_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Find duplicate payloads and return each revisit's `record_id` with the response that it `refers_to`."""
    canonical_id = F.max(struct("page_id", "record_id"))["record_id"]
    groups = digests.groupBy("sha1").agg(
        canonical_id.alias("refers_to"), count("*").alias("n_pages")
    )
    responses = materialize(groups.where("n_pages > 1").drop("n_pages"))
    duplicates = skew_safe_join(digests, responses, ["sha1"], spread_by=["record_id"])
    return materialize(
        duplicates.where("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )


def _build_record_head(captured_at: datetime.datetime) -> Column:
    is_revisit = col("refers_to").isNotNull()
    url = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(urllib.parse.quote(character)))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("payload") + len(_HTTP_HEAD),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), lit(_HTTP_HEAD)).cast(
        "binary"
    )


def _record_id(name: Column) -> Column:
    """Generate a deterministic name-based UUID, so a page's record ID is stable across recomputation and retries."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


def _resolve_filesystem(path_or_uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to a PyArrow filesystem and path."""
    uri = (
        f"file:{path_or_uri}"
        if path_or_uri.startswith("/")
        else re.sub("^s3a:", "s3:", path_or_uri)
    )
    return FileSystem.from_uri(urllib.parse.quote(uri, safe=":/@"))
