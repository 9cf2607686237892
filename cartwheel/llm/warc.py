"""Read and write WARC 1.1 archives as a DataFrame of chunks.

A record is a sequence of rows that share a `record_id`, numbered by `chunk_no` from 0. Each row
holds a bounded chunk of the payload in `data`; the first also has the WARC `headers` and the
`http_head`. The reader and writer stream chunks and update the digest incrementally, so neither
has to hold a whole record in memory.

Tasks access archives through Arrow file systems: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    greatest,
    least,
    lit,
    map_filter,
    map_from_arrays,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartwheel.llm.staging import staged
from cartwheel.llm.text import limit_arrow_batch_size
from cartwheel.operators.combine import broadcast_if_small
from cartwheel.session import get_shuffle_partitions

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 1000

# Extension headers for a record's page id and, for revisit records, the original page's id.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Broadcast up to this many duplicated digests (about 150 bytes per row); otherwise shuffle join.
_MAX_BROADCAST_ORIGINALS = 200_000
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20

_READ_CHUNKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
    }
)


class CorruptRecordError(ValueError):
    """A record is malformed, truncated, or does not match its declared length or digest."""


def page_chunks(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` to a chunked record, ignoring other columns.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes
    a response record, and the others become revisit records with no payload. Null html becomes an
    empty payload, a null url becomes `about:blank`, and a null id is omitted from the headers and
    ranks lowest. Duplicate rows produce duplicate records, and rows tied for the highest id are all
    responses.
    """
    payload = coalesce("html", lit("")).cast("binary")
    records = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumns({"size": octet_length("payload"), "digest": sha1("payload")})
        .withColumn("record_id", _record_id("page_id", "url", "digest"))
    )
    duplicates = (
        records.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    originals = broadcast_if_small(
        staged(duplicates, "originals"), _MAX_BROADCAST_ORIGINALS
    )
    is_revisit = col("copies").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    http_head = format_string(_HTTP_HEAD, "size").cast("binary")
    headers = _build_headers(
        is_revisit, octet_length(http_head) + stored_bytes, captured_at
    )

    starts = sequence(lit(1), greatest(stored_bytes, lit(1)), lit(chunk_bytes))
    length = least(stored_bytes, lit(chunk_bytes))
    chunks = transform(starts, lambda start: substr("payload", start, length))
    is_first = col("chunk_no") == 0
    return (
        records.join(originals, "digest", "left")
        .select("*", posexplode(chunks).alias("chunk_no", "data"))
        .select(
            "record_id",
            "chunk_no",
            when(is_first, headers).alias("headers"),
            when(is_first, http_head).alias("http_head"),
            "data",
        )
    )


def write_archives(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write one archive per partition and return each archive's `path`, `records` and `bytes`.

    A record's chunks must be consecutive within one partition, as produced by `page_chunks` and
    `read_archives`; otherwise the job fails with `CorruptRecordError`. Each record is a separate
    gzip member. Archives are written to a temporary path and renamed once complete, and a retried
    task overwrites its own archive. Other files in `output_dir` are left untouched, and empty
    partitions produce no archive.
    """
    limit_arrow_batch_size()
    job_id = uuid4().hex[:12]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _group_by_record(batches)
        if (first := next(records, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}-{job_id}.warc.gz"
        fs, root = _resolve_filesystem(output_dir)
        fs.create_dir(root)
        temp_path = f"{root}/_{name}.{uuid4().hex}"
        with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as archive:
            count = sum(
                _write_record(archive, record) for record in chain([first], records)
            )
            size = archive.tell()
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{name}"], "records": [count], "bytes": [size]}
        )

    df = chunks.select("record_id", "chunk_no", "headers", "http_head", "data")
    return staged(
        df.mapInArrow(write_partition, "path string, records long, bytes long"),
        "archives",
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives listed in `path` into chunks, one archive per task.

    Each chunk has its archive's `path`, its `record_no` in that archive, and the payload's running
    `bytes_so_far` and `sha1_so_far`. The final chunk (`is_last`) repeats the headers, so it serves
    as a record summary. A record with no payload has one empty chunk. A corrupt archive fails the
    job with `CorruptRecordError`.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_archive(path, chunk_bytes):
                rows.append(row)
                size += len(row["data"]) + 1024
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)

    paths = archives.select("path").dropna()
    num_tasks = max(
        1, min(paths.count(), 16 * get_shuffle_partitions(archives.sparkSession))
    )
    return paths.repartitionByRange(num_tasks, "path").mapInArrow(
        read, from_arrow_schema(_READ_CHUNKS_SCHEMA)
    )


def _record_id(*cols: str) -> Column:
    """Build a deterministic name-based UUID, so retried tasks produce the same record ids."""
    digest = md5(to_json(struct(*cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_headers(is_revisit: Column, block_bytes: Column, captured_at: str) -> Column:
    url = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(quote(character)))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        PAGE_ID: col("page_id"),
        REFERS_TO_PAGE_ID: when(is_revisit, col("original.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": block_bytes,
    }
    values = array(*[value.cast("string") for value in fields.values()])
    return map_filter(
        map_from_arrays(lit(list(fields)), values), lambda _, v: v.isNotNull()
    )


def _group_by_record(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    record_count = 0

    def get_record_number(chunk: dict) -> int:
        nonlocal record_count
        record_count += chunk["chunk_no"] == 0
        return record_count

    rows = (
        batch.slice(i, 64).to_pylist()
        for batch in batches
        for i in range(0, len(batch), 64)
    )
    return (
        chunks for _, chunks in groupby(chain.from_iterable(rows), get_record_number)
    )


def _write_record(archive: BinaryIO, chunks: Iterator[dict]) -> int:
    first = next(chunks)
    headers = dict(first["headers"] or ())
    http_head = first["http_head"] or b""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    validator = _PayloadValidator(headers, len(http_head))
    with gzip.GzipFile("", "wb", compresslevel=3, fileobj=archive, mtime=0) as member:
        member.write(f"WARC/1.1\r\n{fields}\r\n".encode() + http_head)
        for chunk_no, chunk in enumerate(chain([first], chunks)):
            if (chunk["record_id"], chunk["chunk_no"]) != (
                first["record_id"],
                chunk_no,
            ):
                raise CorruptRecordError(
                    f"the chunks of {first['record_id']} are not in order"
                )
            member.write(validator.add(chunk["data"] or b""))
        validator.verify()
        member.write(b"\r\n\r\n")
    return 1


def _read_archive(path: str, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_stream(fs_path), 1 << 18) as archive:
        record_no = 0
        try:
            while archive.peek(1):
                location = {"path": path, "record_no": record_no}
                yield from (
                    location | chunk for chunk in _read_record(archive, chunk_bytes)
                )
                record_no += 1
        except CorruptRecordError as error:
            raise CorruptRecordError(f"{path}, record {record_no}: {error}") from None


def _read_record(archive: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    header_text = _read_header(archive, _MAX_HEADER_BYTES).decode(errors="replace")
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").strip().split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("it does not start with a version line")
    headers = {
        name: value.strip(" \t") for name, _, value in (x.partition(":") for x in lines)
    }
    validator = _PayloadValidator(headers, 0)
    http_head = b""
    if validator.field("Content-Type").startswith("application/http"):
        http_head = _read_header(archive, min(validator.missing, _MAX_HEADER_BYTES))
        validator.missing -= len(http_head)

    metadata = {"headers": list(headers.items()), "http_head": http_head}
    last_chunk_no = max(validator.missing - 1, 0) // chunk_bytes
    for chunk_no in range(last_chunk_no + 1):
        expected_bytes = min(validator.missing, chunk_bytes)
        data = validator.add(archive.read(expected_bytes))
        if chunk_no == last_chunk_no or len(data) < expected_bytes:
            validator.verify()
        yield (metadata if chunk_no in (0, last_chunk_no) else {}) | {
            "record_id": validator.field("WARC-Record-ID"),
            "chunk_no": chunk_no,
            "is_last": chunk_no == last_chunk_no,
            "data": data,
            "bytes_so_far": validator.size,
            "sha1_so_far": validator.digest.hexdigest(),
        }
    if archive.read(4) != b"\r\n\r\n":
        raise CorruptRecordError("it does not end where its length says")


def _read_header(archive: io.BufferedReader, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `limit` bytes."""
    lines = []
    while line := archive.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


class _PayloadValidator:
    """Tracks a payload's running size and digest and validates them against its headers."""

    def __init__(self, headers: dict[str, str], http_head_bytes: int):
        self._fields = {name.lower(): value for name, value in headers.items()}
        if not self.field("Content-Length").isdecimal():
            raise CorruptRecordError("it has no Content-Length")
        self.missing = int(self.field("Content-Length")) - http_head_bytes
        self.size, self.digest = 0, hashlib.sha1()

    def field(self, name: str) -> str:
        return self._fields.get(name.lower(), "")

    def add(self, data: bytes) -> bytes:
        self.digest.update(data)
        self.size += len(data)
        self.missing -= len(data)
        return data

    def verify(self) -> None:
        if self.missing:
            raise CorruptRecordError(f"its length is off by {self.missing} bytes")
        algorithm, _, expected_digest = (
            self.field("WARC-Payload-Digest").lower().partition(":")
        )
        is_partial = self.field("WARC-Truncated") or self.field("WARC-Segment-Number")
        if (
            algorithm == "sha1"
            and self.field("WARC-Type") != "revisit"
            and not is_partial
        ):
            base32_digest = base64.b32encode(self.digest.digest()).decode().lower()
            if expected_digest not in (self.digest.hexdigest(), base32_digest):
                raise CorruptRecordError(
                    "its payload does not have the declared digest"
                )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Spark-style absolute path or URI to an Arrow file system and path."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
