"""Convert legacy ARC files to WARC 1.1 with payload deduplication, and read WARC files.

ARC has no identifiers, record types or digests, so they are synthesised:

- The identifier is a name-based UUID of the ARC file's location and the record's offset in it.
- A file description becomes ``warcinfo``, an HTTP capture ``response``, and the rest ``resource``.
- A response with a duplicate payload becomes a ``revisit`` that keeps only its HTTP headers.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from tripstrata.llm import arc
from tripstrata.llm.archive_files import (
    compress_record,
    read_archives,
    read_up_to,
    write_gzip_members,
)
from tripstrata.llm.tasks import map_slices
from tripstrata.operators.joins import broadcast_if_small, salted_join
from tripstrata.sources.scratch import Scratch, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"

_CONVERTED_SCHEMA = (
    "file string, offset bigint, damage string, record_id string, record_type string, "
    "info_id string, url string, ip string, date string, content_type string, "
    "payload_digest string, http_head binary, payload binary"
)
_WARC_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, http_head binary, payload binary"
)
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
) -> DataFrame:
    """Convert all ARC files under ``source`` to ``.warc.gz`` files in a new ``target`` directory.

    Among responses with identical payloads of at least ``min_revisit_bytes``, the first by
    ``precedence`` stays a response and the rest become revisit records. ``precedence`` is an
    expression over ``date``, ``url`` and ``http_head``; nulls sort last, and ties are broken by
    file and offset. Empty payloads get no special handling. Returns the ``file``, ``offset`` and
    ``damage`` of every corrupt segment.
    """
    records = read_archives(
        spark, source, arc.ARC_FILE_GLOB, _convert_arc_records, _CONVERTED_SCHEMA
    )
    with Scratch() as scratch:
        index = scratch.store(
            records.withColumn("precedence", struct(isnull(precedence), precedence))
            .withColumn("size", F.length("payload"))
            .drop("http_head", "payload", "info_id", "ip", "content_type")
        )
        revisits = _find_revisits(
            index.filter(f"record_type = 'response' AND size >= {min_revisit_bytes}")
        )
        joined = records.filter("damage IS NULL").join(
            broadcast_if_small(revisits), "record_id", "left"
        )
        fields = struct(*joined.drop("file", "offset", "damage", "payload").columns)
        members = map_slices(
            joined.select(fields, "payload"), _compress_records, "member binary"
        )
        write_gzip_members(members, target, ".warc.gz")
        return materialize(
            index.filter("damage IS NOT NULL").select("file", "offset", "damage")
        )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files under a directory.

    Returns ``file``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``,
    ``payload_digest`` (SHA-1 in base32), ``http_head`` and ``payload``. A revisit has an empty
    payload and the digest of the original payload. A truncated record or a digest mismatch fails
    the read.
    """
    return read_archives(
        spark, directory, "*.{warc,warc.gz}", _parse_warc_records, _WARC_RECORD_SCHEMA
    )


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing or empty."""
    head = decode("http_head", "ISO-8859-1")
    return nullif(
        regexp_extract(head, rf"(?im)^\Q{name}\E:[ \t]*(.*?)\s*$", 1), lit("")
    )


def _find_revisits(responses: DataFrame) -> DataFrame:
    """Map each response with a duplicate payload to its ``original`` record."""
    original = F.min(struct("precedence", "file", "offset", "record_id", "url", "date"))
    duplicates = (
        responses.groupBy("payload_digest")
        .agg(original.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    record_digests = responses.select("payload_digest", "record_id")
    return (
        salted_join(
            record_digests, duplicates, ["payload_digest"], spread=xxhash64("record_id")
        )
        .filter("record_id != original.record_id")
        .select("record_id", col("original").dropFields("precedence", "file", "offset"))
        .toDF("record_id", "original")
    )


def _convert_arc_records(file: str, stream: BinaryIO) -> Iterator[tuple]:
    info_id = None
    for record in arc.parse_arc(stream):
        if isinstance(record, arc.CorruptSegment):
            yield file, *record, *[None] * 10
            continue
        offset, url, ip, captured_at, content_type, block = record
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}').urn}>"
        head, payload = _split_http(block)
        warc_type, content_type = (
            ("response", HTTP_RESPONSE) if head else ("resource", content_type)
        )
        if url.startswith(arc.DESCRIPTION_SCHEME) and not head:
            warc_type, info_id = "warcinfo", record_id
        url = _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)
        ip = None if ip in ("-", "0", "0.0.0.0") else ip
        metadata = (
            url,
            ip,
            f"{captured_at.isoformat()}Z",
            content_type,
            _sha1_base32(payload),
        )
        yield file, offset, None, record_id, warc_type, info_id, *metadata, head, payload


def _compress_records(fields: pa.StructArray, payloads: pa.Array) -> Iterator[list]:
    names = fields.type.names
    columns = (column.to_numpy(zero_copy_only=False) for column in fields.flatten())
    records = map(
        _serialise_record,
        (dict(zip(names, row)) for row in zip(*columns)),
        payloads.tolist(),
    )
    yield [[compress_record(record) for record in records]]


def _serialise_record(record: dict, payload: bytes) -> bytes:
    original = record["original"]
    block = record["http_head"] + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
    }
    if record["record_type"] != "warcinfo":
        headers |= {
            "WARC-Warcinfo-ID": record["info_id"],
            "WARC-Target-URI": record["url"],
            "WARC-IP-Address": record["ip"],
            "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    headers |= {
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": record["content_type"],
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _parse_warc_records(file: str, stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{file} has {line[:40]!r} where a record should start")
        headers = _read_headers(stream)
        record_id = headers.get("warc-record-id")
        length = int(headers["content-length"])
        block = read_up_to(stream, length)
        block_digest = headers.get("warc-block-digest", "")
        is_sha1_base32 = re.fullmatch("sha1:[A-Z2-7]{32}", block_digest)
        if len(block) < length or (
            is_sha1_base32 and block_digest != f"sha1:{_sha1_base32(block)}"
        ):
            raise ValueError(f"Record {record_id} of {file} is damaged")
        warc_type, (head, payload) = headers.get("warc-type"), _split_http(block)
        declared_digest = (
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        payload_digest = (
            declared_digest if warc_type == "revisit" else _sha1_base32(payload)
        )
        metadata = map(headers.get, ("warc-target-uri", "warc-date", "warc-refers-to"))
        yield file, record_id, warc_type, *metadata, payload_digest, head, payload


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the first empty line, keyed by lowercase name. Handles folded lines."""
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    match = _HEADER_END_PATTERN.search(block)
    end = match.end() if match else len(block)
    return block[:end], block[end:]


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
