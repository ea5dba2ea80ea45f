"""Web archive I/O: read uncompressed or gzipped files, and write with per-record compression.

All I/O uses Spark's built-in readers and writers, so it supports any file system available to the
session, and failed or retried tasks leave no partial or duplicate files.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripstrata.llm.tasks import SLICE_SIZE, map_slices
from tripstrata.sources.storage import Storage, join

COMPRESSION_LEVEL = 3

# The gzip magic number, followed by its only compression method (deflate).
_MEMBER_START = re.compile(b"\x1f\x8b\x08")
# A gzip member ends with its uncompressed size, whose last byte is zero up to this limit.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_READ_BYTES = 1 << 12


class BrokenMemberError(ValueError):
    """Raised for a corrupt or truncated gzip member. Reading can resume at the next member."""


def read_archives(
    spark: SparkSession,
    input_dir: str,
    file_glob: str,
    parse: Callable[[str, BinaryIO], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Recursively read files matching ``file_glob`` and convert each to rows with ``parse``.

    Each task holds one raw file in memory (Spark limits this to 2 GB) and decompresses it
    incrementally. Batch size estimates assume that the last column holds the payload.
    """
    reader = spark.read.options(pathGlobFilter=file_glob, recursiveFileLookup=True)
    files_df = reader.format("binaryFile").load(input_dir).select("path", "content")
    return map_slices(files_df, partial(_parse_files, parse=parse), schema)


def write_gzip_members(members_df: DataFrame, output_dir: str, suffix: str) -> None:
    """Concatenate a column of ``compress_record`` output into one file per task in a new directory.

    Spark's text writer copies bytes unchanged but appends a separator to each value. Each value's
    trailing zero byte is therefore stripped here and restored by using a zero byte as separator.
    """
    (column,) = members_df.columns
    trimmed = expr(f"string(substr({column}, 1, length({column}) - 1))")
    members_df.select(trimmed).write.text(output_dir, compression="none", lineSep="\0")
    storage = Storage(members_df.sparkSession, output_dir)
    for entry in storage.entries(output_dir):
        if entry.name.endswith(".txt"):
            path = join(output_dir, entry.name)
            storage.move(path, path.removesuffix(".txt") + suffix)


def compress_record(record: bytes) -> bytes:
    """Gzip a record independently for random access. Records over 16 MB span multiple members."""
    chunks = (
        record[i : i + _MAX_MEMBER_BYTES]
        for i in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(
        zlib.compress(chunk, COMPRESSION_LEVEL, wbits=31) for chunk in chunks
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid allocating memory for an untrusted length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_MEMBER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _GzipMemberReader(io.RawIOBase):
    """Multi-member gzip reader with much lower per-member overhead than the standard library's."""

    def __init__(self, compressed: memoryview):
        self._packed, self._place = compressed, 0
        self._member, self._member_start = None, 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            decompressed = self._unpack(len(buffer))
        except (zlib.error, EOFError) as error:
            next_member = _MEMBER_START.search(self._packed, self._member_start + 1)
            self._member, self._place = None, (
                next_member.start() if next_member else len(self._packed)
            )
            raise BrokenMemberError(error) from error
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def _unpack(self, max_length: int) -> bytes:
        decompressed = b""
        while not decompressed and (self._member or self._place < len(self._packed)):
            if not self._member:
                self._member, self._member_start = (
                    zlib.decompressobj(wbits=31),
                    self._place,
                )
            decompressor = self._member
            chunk = self._packed[self._place : self._place + _READ_BYTES]
            decompressed = decompressor.decompress(chunk, max_length)
            unused = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._place += len(chunk) - len(unused)
            if decompressor.eof:
                self._member = None
            elif not (chunk or decompressed):
                raise EOFError("the file ends inside a gzip member")
        return decompressed


def _parse_files(
    paths: pa.Array, contents: pa.Array, parse: Callable
) -> Iterator[list]:
    rows, batch_bytes = [], 0
    for path, content in zip(paths.to_pylist(), contents):
        buffer = content.as_buffer()
        is_gzip = _MEMBER_START.match(buffer)
        raw_stream = (
            _GzipMemberReader(memoryview(buffer))
            if is_gzip
            else pa.BufferReader(buffer)
        )
        for row in parse(path, io.BufferedReader(raw_stream, 1 << 16)):
            rows.append(row)
            batch_bytes += _READ_BYTES + len(row[-1] or b"")
            if batch_bytes >= SLICE_SIZE:
                yield list(zip(*rows))
                rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))
