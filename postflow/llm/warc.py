"""Read and write web pages in parallel as WARC archives (ISO 28500) with one gzip member per record.

Tasks open files through Arrow, so the directory must be on a file system accessible to both Spark and
Arrow: a shared disk, HDFS or an object store. Mount points are resolved by Spark first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from postflow.llm.joins import transform_candidate_rows
from postflow.llm.warc_members import (
    BLANK_LINE,
    READ_BYTES,
    MemberReader,
    WarcRecord,
    compress_record,
    serialize_header,
    parse_header_fields,
)
from postflow.plans.materialize import materialize, collect_aggregates
from postflow.sources.storage import Location

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_URL = "about:blank"
WARC_SUFFIX = ".warc.gz"

SPLIT_BYTES = 32 << 20

RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to long, refers_to_record string, status int, content_type string, "
    "payload binary, payload_bytes long, payload_digest string, is_intact boolean"
)
MANIFEST_SCHEMA = "file string, records long, bytes long"


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        _percent_encode(re.sub("^s3[an]:", "s3:", uri))
    )


def _percent_encode(uri: str | None) -> str:
    return quote(uri or DEFAULT_URL, safe=string.punctuation)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


@dataclass(frozen=True)
class _WarcPartitionWriter:
    """Writes one partition to a WARC file whose name is stable across task attempts."""

    folder: str
    date: str
    level: int
    archive_id: uuid.UUID = field(default_factory=uuid.uuid4)

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}{WARC_SUFFIX}"
        fs, output_dir = _resolve_filesystem(self.folder)
        temp_path = f"{output_dir}/_{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BYTES
        ) as file:
            bytes_written = file.write(self._introduction(filename))
            for record_count, row in enumerate(chain([first_row], rows), 1):
                bytes_written += file.write(
                    self._record(row, f"{filename}#{record_count}")
                )
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch(
            {"file": [filename], "records": [record_count], "bytes": [bytes_written]}
        )

    def _fields(self, record_type: str, record_key: str | bytes) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._id(record_key),
            "WARC-Date": self.date,
        }

    def _id(self, record_key: str | bytes) -> str:
        return f"<{uuid.uuid5(self.archive_id, record_key).urn}>"

    def _introduction(self, filename: str) -> bytes:
        fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        block = b"software: postflow\r\nformat: WARC File Format 1.1\r\n"
        return compress_record(
            self._fields("warcinfo", filename) | fields, block, self.level
        )

    def _record(self, row: dict, position_key: str) -> bytes:
        """Serialize a row as a compressed response or revisit record.

        A response's ID is derived from its payload fingerprint, if any, so revisits can compute the same ID.
        """
        if (original := row["original"]) is None:
            payload = row["payload"]
            digest = hashlib.sha1(payload).digest()
            size = len(payload)
            fields = self._fields(RESPONSE, row["fingerprint"] or position_key)
        else:
            payload = b""
            digest = row["sha1"]
            size = row["size"]
            fields = self._fields(REVISIT, position_key) | {
                "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._id(row["fingerprint"]),
                "WARC-Refers-To-Target-URI": _percent_encode(original["url"]),
                "WARC-Refers-To-Date": self.date,
                "Refers-To-Page-ID": original["page_id"],
            }
        fields |= {
            "WARC-Target-URI": _percent_encode(row["url"]),
            "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
            "Page-ID": row["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = serialize_header(
            "HTTP/1.1 200 OK",
            {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
        )
        return compress_record(fields, http_header + payload, self.level)


def _build_warc_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per WARC record. Revisits are derived from digests to avoid shuffling their payloads."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # SHA-1 has known collisions, so deduplicate on SHA-256.
    fingerprint = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        fingerprint.alias("fingerprint"),
    )
    eligible_pages = hashed_pages.where("fingerprint IS NOT NULL")
    small_pages = hashed_pages.where("fingerprint IS NULL")
    sort_keys = [F.isnull("page_id").alias("has_no_id"), "page_id", "url"]

    page_digests = eligible_pages.withColumns(
        {
            "sha1": F.unhex(F.sha1("payload")),
            "size": F.length("payload"),
            "row": F.monotonically_increasing_id(),
        }
    )
    page_digests = materialize(page_digests.drop("payload"), "page-digests")
    originals = page_digests.groupBy("fingerprint").agg(
        F.min(F.struct(*sort_keys, "row")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = materialize(
        originals.where("copies > 1").drop("copies"), "revisited-pages"
    )
    revisits = (
        page_digests.join(originals, "fingerprint")
        .where("row != original.row")
        .drop("row")
    )

    def deduplicate_by_fingerprint(candidates: DataFrame) -> DataFrame:
        first_pages = candidates.groupBy("fingerprint").agg(
            F.min(F.struct(*sort_keys, "payload")).alias("first")
        )
        return first_pages.select(
            "first.page_id", "first.url", "first.payload", "fingerprint"
        )

    responses = transform_candidate_rows(
        eligible_pages,
        F.col("fingerprint"),
        originals.select("fingerprint"),
        deduplicate_by_fingerprint,
    )
    if min_revisit_bytes > 0:
        responses = responses.union(small_pages)
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url``, ``html`` row to a new directory and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id``
    becomes the response, and the rest, including exact duplicate rows, become revisits without a
    payload. Null IDs sort last, and ties are broken by ``url``. ``html`` may be string or binary, and
    null is treated as empty. URL characters that are invalid in a header are percent-encoded, and a
    missing URL becomes ``about:blank``. Other columns are ignored. Empty input produces a directory
    with no archives.

    Files become visible only when fully written, and a retried task overwrites its own file. The
    returned ``_manifest`` table is committed last, so it marks the directory as complete.
    """
    spark = pages.sparkSession
    output_dir = Location(pages.sparkSession, path)
    if output_dir.exists():
        raise FileExistsError(f"{path} already exists")
    records = _build_warc_records(pages, min_revisit_bytes)
    output_dir.make_folder()
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    limit_arrow_batch_size(spark)
    manifest = records.mapInArrow(
        _WarcPartitionWriter(output_dir.resolved_uri(), warc_date, compression_level),
        MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{output_dir}/_manifest/files")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_dir}/_manifest/files")


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text is not None
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None


def _parse_record(record: WarcRecord) -> dict:
    fields, payload = record
    content_headers, status_match = fields, None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        content_headers = parse_header_fields(http_header)
        status_match = re.match(rb"HTTP/\S+ ([0-9]{3})", http_header)
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = declared_digest if algorithm == "SHA1" else None
    if fields["warc-type"] == REVISIT:
        payload = None
        size = _parse_long(content_headers.get("content-length"))
        digest = declared_digest
        is_intact = None
    else:
        sha1 = hashlib.sha1(payload).digest()
        size, digest = len(payload), _base32(sha1)
        is_intact = (
            declared_digest in (digest, sha1.hex().upper()) if declared_digest else None
        )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "status": status_match and int(status_match[1]),
        "content_type": content_headers.get("content-type"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "is_intact": is_intact,
    }


def _read_split(uri: str, start: int, end: int, strict: bool) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        for member in MemberReader(file).owned(start, end):
            location = {
                "file": uri,
                "offset": member.start,
                "length": member.end - member.start,
            }
            if member.records:
                yield from (
                    location | _parse_record(record) for record in member.records
                )
            elif strict:
                raise ValueError(
                    f"{uri} is damaged from byte {member.start} until {member.end}"
                )
            else:
                yield location | {"record_type": DAMAGED}


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or under ``path``, returning one ``RECORD_SCHEMA`` row per record.

    Each task reads the records whose gzip members start in its split of about ``split_bytes``, without
    needing an index. A file compressed as a whole is a single member, so one task reads it. Only its
    largest record must fit in memory, and no record is emitted until the checksum has been verified.

    ``payload`` is the raw content after any HTTP header. ``payload_digest`` is its Base32 SHA-1, and
    ``is_intact`` indicates whether that matches the declared digest. Revisits have no payload and
    report their declared size and digest. Corrupt byte ranges raise an error if ``strict`` is true.
    Otherwise, each produces a row of type ``damaged`` and reading continues.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{WARC_SUFFIX}", recursiveFileLookup=True
    )
    files = reader.load(Location(spark, path).resolved().path).where("length > 0")
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits = files.select(
        F.col("_metadata.file_path").alias("uri"),
        F.explode(split_starts).alias("start"),
    )
    num_tasks = (collect_aggregates(files, size=F.sum("length")).size or 0) // max(
        split_bytes, READ_BYTES
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_split(
                split["uri"], split["start"], split["start"] + split_bytes, strict
            ):
                rows.append(row)
                buffered_bytes += row["length"] + len(row.get("payload") or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``payload`` for every response and revisit from ``read_archives``.

    Each revisit gets the payload of the response it references, or null if that response is not in
    ``records``. Spark handles skew by splitting the revisits of a very common payload across tasks.
    """
    pages = records.select(
        "page_id", "url", "payload", "record_type", "record_id", "refers_to_record"
    )
    pages = materialize(
        pages.where(F.col("record_type").isin(RESPONSE, REVISIT)), "archived-pages"
    )
    responses, revisits = (
        pages.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    payloads = responses.select(F.col("record_id").alias("refers_to_record"), "payload")
    referenced_payloads = payloads.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    referenced_payloads = materialize(
        referenced_payloads.dropDuplicates(["refers_to_record"]), "revisited-payloads"
    )
    resolved_revisits = revisits.drop("payload").join(
        referenced_payloads, "refers_to_record", "left"
    )
    return responses.unionByName(resolved_revisits).select("page_id", "url", "payload")
