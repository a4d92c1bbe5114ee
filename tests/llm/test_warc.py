"""Tests for writing WARC archives and reading them by byte range. All pages and corrupt data are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from postflow.llm import queries, warc
from postflow.llm.warc_members import (
    GZIP_MAGIC,
    MAX_BUFFERED_BYTES,
    MemberReader,
    compress_record,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
CONFLICTING_COLUMNS = (
    "payload fingerprint original row size sha1 bucket first copies".split()
)
URLS = [
    None,
    "",
    "https://example.org/a b\r\nWARC-Type: x",
    "https://example.org/é?q=%20",
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def edge_case_pages():
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        random.Random(0).randbytes(1_500_000).hex(),
    ] * 2
    rows = [(100 - i, URLS[i % len(URLS)], text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        rows[3],
        (None, None, "One"),
        (None, None, "no id"),
        (-5, None, "one"),
    ]


def expected_records(rows, min_revisit_bytes=0):
    page_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if payload in page_id_by_payload and len(payload) >= min_revisit_bytes:
            yield *metadata, "revisit", page_id_by_payload[payload]
        else:
            page_id_by_payload[payload] = page_id
            yield *metadata, "response", None


def make_warc_record(block, level=6):
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_members_by_range(data, split_bytes):
    readers = (
        (MemberReader(pa.BufferReader(data)), start)
        for start in range(0, len(data), split_bytes)
    )
    return [
        member
        for reader, start in readers
        for member in reader.owned(start, start + split_bytes)
    ]


def test_archived_pages_matches_reference_on_sample_data(spark, medium_data):
    rows = queries.table(spark, medium_data, "pages").collect()
    assert_rows_equal(
        queries.archived_pages(spark, medium_data), list(expected_records(rows))
    )


@pytest.mark.parametrize("rows", [edge_case_pages(), []], ids=["odd", "empty"])
def test_archived_pages_matches_reference_on_edge_cases(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows_equal(
        queries.archived_pages(spark, str(tmp_path)), list(expected_records(rows))
    )


def test_archives_round_trip_with_small_splits_and_are_valid_gzip(spark, tmp_path):
    rows = edge_case_pages()
    archive_dir = tmp_path / "a b%20é"
    manifest = warc.write_archives(
        make_pages_df(spark, rows), str(archive_dir), min_revisit_bytes=4
    ).collect()
    assert sum(entry.records for entry in manifest) == len(rows)
    for entry in manifest:
        data = (archive_dir / entry.file).read_bytes()
        assert len(data) == entry.bytes
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")

    records_df = warc.read_archives(spark, str(archive_dir), split_bytes=20_000)
    pages_df = records_df.filter(F.col("record_type") != "warcinfo")
    metadata_df = pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_rows_equal(metadata_df, list(expected_records(rows, min_revisit_bytes=4)))
    assert_rows_equal(
        warc.resolve_revisits(records_df).drop("url"),
        [(row[0], (row[2] or "").encode()) for row in rows],
    )
    assert set(to_multiset(pages_df.select("record_type", "status", "is_intact"))) == {
        ("response", 200, True),
        ("revisit", 200, None),
    }
    assert max(to_multiset(records_df.select("record_id")).values()) == 1
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, rows), str(archive_dir))


def test_each_record_is_read_exactly_once_for_any_split_size():
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        make_warc_record(b"inner") * 2,
        b"last",
    ]
    data = b"".join(make_warc_record(block, level=0) for block in blocks)
    for size in range(1, len(data) + 1):
        assert [
            member.records[0].block for member in read_members_by_range(data, size)
        ] == blocks


@pytest.mark.parametrize("size", [997, 30_000, 65_535, 200_001])
def test_split_reads_match_sequential_read_with_nested_archive_and_corruption(size):
    rng = random.Random(size)

    def make_valid_records(count):
        return [
            make_warc_record(rng.randbytes(rng.randrange(3000))) for _ in range(count)
        ]

    nested = make_warc_record(b"".join(make_valid_records(200)), level=0)
    truncated = make_warc_record(rng.randbytes(900))[:-20]
    bad_checksum = make_warc_record(b"checksum")[:-6] + bytes(6)
    corrupt = [b"leading junk", truncated, bad_checksum, GZIP_MAGIC]
    parts = [
        corrupt[0],
        *make_valid_records(60),
        nested,
        *make_valid_records(3),
        corrupt[1],
        *make_valid_records(60),
        corrupt[2],
        *make_valid_records(2),
        corrupt[3],
    ]
    data = b"".join(parts)
    members = read_members_by_range(data, size)
    assert [data[member.start : member.end] for member in members] == parts
    assert [
        data[member.start : member.end] for member in members if not member.records
    ] == corrupt


def test_multi_record_gzip_member_is_streamed_with_bounded_memory():
    block = random.Random(0).randbytes(100_000)
    count = 8 * MAX_BUFFERED_BYTES // 100_000
    large_member = gzip.compress(gzip.decompress(make_warc_record(block)) * count, 0)
    data = make_warc_record(b"before") + large_member + make_warc_record(b"after")
    tracemalloc.start()
    try:
        members = MemberReader(pa.BufferReader(data)).owned(0, len(data))
        sizes = [[len(record.block) for record in member.records] for member in members]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [[6], [len(block)] * count, [5]]
    assert peak_bytes < 2 * MAX_BUFFERED_BYTES

    bad_checksum = large_member[:-8] + bytes(8)
    assert read_members_by_range(bad_checksum, len(large_member) // 3) == [
        (0, len(large_member), [])
    ]


@pytest.mark.parametrize(
    "length", ["1", "3", "9" * 30, "9" * 5000, "-2", ""], ids=lambda text: text[:31]
)
def test_invalid_content_length_is_treated_as_corruption(length):
    corrupt = gzip.compress(
        f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {length}\r\n\r\nok\r\n\r\n".encode()
    )
    members = read_members_by_range(corrupt + make_warc_record(b"after"), 50)
    assert [[record.block for record in member.records] for member in members] == [
        [],
        [b"after"],
    ]


def test_reads_third_party_records_and_raises_on_corruption_only_in_strict_mode(
    spark, tmp_path
):
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Target-URI:\r\n https://example.org/\r\n"
        b"WARC-Payload-Digest: sha1:WRONG\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(third_party_record * 2) + b"junk" + make_warc_record(b"after")
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=50, strict=False)
    assert_rows_equal(
        records_df.select("record_type", "url", "payload", "is_intact"),
        [("metadata", "https://example.org/", b"ok", False)] * 2
        + [("damaged", None, None, None), ("resource", None, b"after", None)],
    )
    with pytest.raises(PythonException, match="damaged from byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    rows = [(page_id, None, f"<p>{page_id % 40}</p>") for page_id in range(100)]
    pages_df = (
        spark.createDataFrame(rows, PAGE_SCHEMA)
        .coalesce(2)
        .mapInArrow(fail_once, PAGE_SCHEMA)
    )
    archive_dir = Path(tmp_path / "archive")
    warc.write_archives(pages_df, str(archive_dir))
    restored_df = warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))
    assert_rows_equal(
        restored_df,
        [(page_id, warc.DEFAULT_URL, html.encode()) for page_id, _, html in rows],
    )
