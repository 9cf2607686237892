"""Test WARC round trips. All pages and corrupt archives are synthetic."""

import base64
import gzip
import tracemalloc
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cartwheel.llm import queries, warc
from cartwheel.sources.tables import small_table
from tests.llm.corpus import prose, read_stored_rows, with_conflicting_columns
from tests.support import rows


def create_pages_df(spark, records):
    return with_conflicting_columns(
        small_table(spark, records, "page_id bigint, url string, html string")
    )


def create_file_listing_df(spark, path, content):
    path.write_bytes(content)
    return small_table(spark, [(str(path),)], "path string")


def make_resource_record(payload, digest=None):
    digest = digest or base64.b32encode(sha1(payload).digest())
    record_headers = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\n"
    payload_headers = b"WARC-Payload-Digest: sha1:%s\r\ncontent-length: %d\r\n\r\n" % (
        digest,
        len(payload),
    )
    return record_headers + payload_headers + payload + b"\r\n\r\n"


def test_round_trip_preserves_page_sizes_and_digests(spark, usual):
    payloads = [
        (page["page_id"], page["html"].encode())
        for page in read_stored_rows(usual, "pages")
    ]
    expected = sorted(
        (page_id, len(data), sha1(data).hexdigest()) for page_id, data in payloads
    )
    assert [row[:3] for row in rows(queries.warc_round_trip(spark, usual))] == expected


def test_round_trip_handles_revisit_records_and_edge_cases(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    records = [
        (None, "u", large_html),
        (1, "u", large_html),
        (2, None, large_html),
        (2, None, large_html),
    ]
    records += [
        (3, "a b\r\nWARC-Type: revisit", small_html),
        (4, "u", small_html),
        (5, "u", None),
        (6, "", ""),
    ]
    create_pages_df(spark, records).write.parquet(str(tmp_path / "pages.parquet"))
    actual = rows(queries.warc_round_trip(spark, str(tmp_path)))
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in records]
    assert [row[:3] for row in actual] == [
        (page_id, len(data), sha1(data).hexdigest()) for page_id, data in payloads
    ]
    assert [row[3:5] for row in actual] == [("revisit", 2)] * 2 + [
        ("response", None)
    ] * 6


def test_large_payload_round_trips_in_chunks_with_running_digests(spark, tmp_path):
    payload = (prose(0, 100_000, "cc") + "\r\n\r\nWARC/1.1\r\n\0").encode()
    chunks_df = warc.page_chunks(
        create_pages_df(spark, [(1, "u", payload.decode())]), chunk_bytes=10_001
    )
    assert max(len(data) for (data,) in rows(chunks_df, "data")) == 10_001
    archives_df = warc.write_archives(chunks_df, f"file://{tmp_path}/first copy")
    copied_archives_df = warc.write_archives(
        warc.read_archives(archives_df), str(tmp_path / "second")
    )

    reassembled = b""
    read_chunks_df = warc.read_archives(copied_archives_df, chunk_bytes=70_000)
    for _, data, size, digest in rows(
        read_chunks_df, "chunk_no", "data", "bytes_so_far", "sha1_so_far"
    ):
        reassembled += data
        assert len(data) <= 70_000 and (size, digest) == (
            len(reassembled),
            sha1(reassembled).hexdigest(),
        )
    assert reassembled == payload

    ((path, record_count, size),) = rows(copied_archives_df)
    header, _, block = gzip.decompress(Path(path).read_bytes()).partition(b"\r\n\r\n")
    assert (record_count, size) == (1, Path(path).stat().st_size)
    assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
        b"Length: %d" % (len(block) - 4)
    )
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(payload + b"\r\n\r\n")


def test_reader_streams_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "big.warc.gz").write_bytes(
        gzip.compress(make_resource_record(bytes(50_000_000)), 1)
    )
    tracemalloc.start()
    chunks = warc._read_archive(str(tmp_path / "big.warc.gz"), warc.CHUNK_BYTES)
    total_bytes = sum(len(chunk["data"]) for chunk in chunks)
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == 50_000_000 and peak_memory < 2_000_000


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    archives_df = create_file_listing_df(
        spark,
        tmp_path / "a.warc",
        make_resource_record(b"one") + make_resource_record(b""),
    )
    actual = rows(warc.read_archives(archives_df), "record_no", "record_id", "data")
    assert actual == [(0, "<urn:x:1>", b"one"), (1, "<urn:x:1>", b"")]


@pytest.mark.parametrize(
    "damaged, fault",
    [
        (make_resource_record(b"payload")[:-6], "length"),
        (make_resource_record(b"x", b"0" * 40), "digest"),
        (b"x", "version"),
    ],
)
def test_corruption_error_includes_file_and_record_number(
    spark, tmp_path, damaged, fault
):
    with pytest.raises(PythonException, match=f"a.warc, record 1: .*{fault}"):
        warc.read_archives(
            create_file_listing_df(
                spark, tmp_path / "a.warc", make_resource_record(b"") + damaged
            )
        ).collect()


def test_missing_chunk_or_empty_input_publishes_no_archive(spark, tmp_path):
    chunks_df = warc.page_chunks(
        create_pages_df(spark, [(1, "u", "abcdef")]), chunk_bytes=2
    )
    with pytest.raises(Exception, match="not in order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path))
    empty_archives_df = warc.write_archives(
        warc.page_chunks(create_pages_df(spark, [])), str(tmp_path)
    )
    assert warc.read_archives(empty_archives_df).isEmpty() and not list(
        tmp_path.glob("*.warc.gz")
    )
