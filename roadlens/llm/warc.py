"""Deduplicated web archives (WARC 1.1): each payload is stored once, and duplicates become revisit records.

Archives are standard ``.warc.gz`` files with one gzip member per record. I/O uses Spark's built-in file
sources, so any storage that Spark supports will work and a failed task leaves no partial file.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlens.llm.frames import materialize, iter_text_slices
from roadlens.operators.joins import lookup_join
from roadlens.operators.rows import last_per_key
from roadlens.sources.folders import Folder

RECORD_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, record_id STRING, refers_to_record STRING, "
    "captured_at STRING, payload_digest STRING, payload_bytes BIGINT, payload BINARY"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_CHUNK_BYTES = 2**20
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


def mark_revisits(captures: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``original``, the capture that a duplicate refers to (null for other rows).

    ``captures`` must have ``page_id``, ``url`` and a binary ``payload``. Among identical payloads of at
    least ``min_payload_bytes``, the one with the largest ``page_id`` is the original. Only headers are
    shuffled by digest, with map-side aggregation first. A null payload is treated as empty and a null
    id ranks lowest; rows that tie for the largest id are all originals.
    """
    captures = captures.select(
        "page_id", "url", coalesce("payload", lit(b"")).alias("payload")
    )
    captures = captures.withColumn("digest", unhex(sha1("payload")))
    headers = materialize(
        captures.filter(F.length("payload") >= min_payload_bytes).drop("payload")
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    revisits = materialize(
        lookup_join(headers.drop("url"), originals, ["digest"])
        .filter(~col("page_id").eqNullSafe(col("original.page_id")))
        .select(
            col("page_id").alias("revisit_id"),
            col("digest").alias("revisit_digest"),
            "original",
        )
        .distinct()
    )
    join_condition = col("page_id").eqNullSafe(col("revisit_id")) & (
        col("digest") == col("revisit_digest")
    )
    return captures.join(revisits, join_condition, "left").select(
        "page_id", "url", "payload", "digest", "original"
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    archive_bytes: int = 2**25,
    compression_level: int = 3,
) -> None:
    """Write each capture as a response or revisit record (see ``mark_revisits``) to a new directory at ``path``.

    Every record gets new WARC and HTTP headers, dated ``captured_at`` (now by default), and a deterministic
    id derived from its content. A null URL becomes ``UNKNOWN_URL``; whitespace and control characters in
    a URL are percent-encoded. Files roll over at approximately ``archive_bytes``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_text_slices(batch["payload"])
            for row in batch[part].to_pylist()
        )
        members = (
            zlib.compress(
                _serialize_record(date, content_type, **row),
                compression_level,
                wbits=31,
            )
            for row in rows
        )
        for member_batch in _batch_by_size((member, len(member)) for member in members):
            yield pa.record_batch(
                {"chunk": [_strip_trailing_zero(b"".join(member_batch))]}
            )

    # Spark has no binary file writer, but its text writer copies bytes unchanged and only appends a line
    # separator. A NUL separator restores the trailing zero byte stripped from each chunk of gzip members.
    chunks = mark_revisits(captures, min_payload_bytes).mapInArrow(
        compress, "chunk BINARY"
    )
    writer = chunks.select(col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, archive_bytes // _CHUNK_BYTES)).text(
        path, "none", lineSep="\0"
    )
    output_dir = Folder(captures.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the gzipped or uncompressed archives at ``path`` into one ``RECORD_SCHEMA`` row per response or revisit.

    Each task processes one file at a time and decompresses it record by record. Revisits have a null payload
    until ``resolve_revisits`` is applied. A corrupt record or a SHA-1 payload digest mismatch fails the job.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (
            content.as_buffer() for batch in batches for content in batch["content"]
        )
        rows = (
            row
            for content in buffers
            for row in _iter_rows(_open_decompressed(content))
        )
        for row_batch in _batch_by_size(
            (row, 500 + (row["payload_bytes"] or 0)) for row in rows
        ):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse, schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on digest to fill in ``refers_to`` (the response's page id) and ``payload_bytes``.

    ``payload`` is also restored if ``records`` has that column. If several responses match, the one with
    the largest page id is used; unmatched revisits keep nulls.
    """
    records = materialize(records.drop("refers_to", "original"))
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        "payload_digest", struct("page_id", *payload_cols).alias("original")
    )
    originals = last_per_key(originals, ["payload_digest"], ["original.page_id"])
    revisits = (
        lookup_join(
            records.filter("record_type = 'revisit'"),
            originals,
            ["payload_digest"],
            "left",
        )
        .withColumns({name: col("original")[name] for name in payload_cols})
        .withColumn("refers_to", col("original.page_id"))
        .drop("original")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _serialize_record(
    date: str,
    content_type: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: dict,
) -> bytes:
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_encode_base32(digest)}",
        "WARC-Block-Digest": f"sha1:{_encode_base32(hashlib.sha1(block).digest())}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(
    date: str, digest: bytes, page_id: int | None, url: str | None
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest.hex()}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or UNKNOWN_URL)


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte from concatenated gzip members.

    A member ends with the most significant byte of its uncompressed size. If the last member is large
    enough for that byte to be non-zero, an empty member is appended first.
    """
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _batch_by_size(sized_items: Iterable[tuple[object, int]]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= _CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _open_decompressed(content: pa.Buffer) -> BinaryIO:
    stream = pa.BufferReader(content)
    is_compressed = content[:2].to_pybytes() == _GZIP_MAGIC
    return io.BufferedReader(
        pa.CompressedInputStream(stream, "gzip") if is_compressed else stream, 2**16
    )


def _iter_rows(stream: BinaryIO) -> Iterator[dict]:
    for fields, block in _iter_records(stream):
        record_type = fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        digest_header = fields.get("warc-payload-digest", "")
        digest = digest_header.removeprefix("sha1:").upper() or None
        payload = None
        if record_type == "response":
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(_BLANK_LINE)[2] if is_http else block
            actual_digest = hashlib.sha1(payload).digest()
            if digest_header.startswith("sha1:") and digest not in (
                _encode_base32(actual_digest),
                actual_digest.hex().upper(),
            ):
                raise ValueError(
                    f"The payload of record {fields.get('warc-record-id')} does not match its digest"
                )
            digest = digest or _encode_base32(actual_digest)
        yield {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "record_type": record_type,
            "record_id": fields.get("warc-record-id"),
            "refers_to_record": fields.get("warc-refers-to"),
            "captured_at": fields.get("warc-date"),
            "payload_digest": digest,
            "payload_bytes": None if payload is None else len(payload),
            "payload": payload,
        }


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}"
            )
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        block = stream.read(max(0, length))
        if len(block) != length:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        yield fields, block
