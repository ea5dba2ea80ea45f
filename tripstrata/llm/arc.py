"""Parser for ARC, the web archive format that preceded WARC.

A record consists of a header line and a content block of the declared length. Each file starts
with a ``filedesc://`` record whose version determines the fields of subsequent headers:

1. ``URL IP-address Archive-date Content-type Archive-length``
2. the same, with ``Result-code Checksum Location Offset Filename`` before the length
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from tripstrata.llm.archive_files import BrokenMemberError, read_up_to

ARC_FILE_GLOB = "*.{arc,arc.gz}"
DESCRIPTION_SCHEME = "filedesc:"

# Legacy crawlers left spaces in URLs and content types, and wrote dates of non-standard length.
_COMMON_FIELDS = (
    r"(?P<url>[a-zA-Z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>.*)"
)
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + r" (?P<length>\d{1,18})", re.ASCII),
    2: re.compile(
        _COMMON_FIELDS + r" \S+ \S+ \S+ \d+ \S+ (?P<length>\d{1,18})", re.ASCII
    ),
}


class ArcRecord(NamedTuple):
    """An ARC record: its header's offset in the decompressed file, header fields and content."""

    offset: int
    url: str
    ip: str
    captured_at: datetime
    content_type: str
    block: bytes


class CorruptSegment(NamedTuple):
    """A file segment that contains no parseable record."""

    offset: int
    reason: str


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield records from a decompressed ARC file, or from concatenated files of mixed versions.

    An invalid header or corrupt gzip member yields a ``CorruptSegment``, and parsing resumes at
    the next valid header. Offsets exclude data that could not be decompressed.
    """
    version, offset, is_resyncing = 1, 0, False
    while True:
        try:
            if not (line := stream.readline()):
                return
            header = _parse_header(line, version)
            block = read_up_to(stream, header[-1]) if header else b""
        except BrokenMemberError as error:
            if not is_resyncing:
                yield CorruptSegment(offset, f"broken compression: {error}")
            is_resyncing = True
            continue
        if header:
            url, ip, captured_at, content_type, length = header
            if len(block) < length:
                yield CorruptSegment(
                    offset, f"{len(block)} bytes where {length} are declared"
                )
                return
            if url.startswith(DESCRIPTION_SCHEME):
                version = 2 if block.startswith(b"2 ") else 1
                content_type = "text/plain"
            is_resyncing = False
            yield ArcRecord(offset, url, ip, captured_at, content_type, block)
        elif not (is_resyncing or line.isspace()):
            is_resyncing = True
            yield CorruptSegment(offset, f"not a version {version} header")
        offset += len(line) + len(block)


def _parse_header(
    line: bytes, version: int
) -> tuple[str, str, datetime, str, int] | None:
    text = line.rstrip().decode(errors="backslashreplace")
    # A filedesc header is parsed before its version is known; the v1 pattern matches both versions.
    match = _HEADER_PATTERNS[
        1 if text.startswith(DESCRIPTION_SCHEME) else version
    ].fullmatch(text)
    if not match:
        return None
    timestamp = match["date"].ljust(14, "0")
    try:
        captured_at = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}")
    except ValueError:
        return None
    return match["url"], match["ip"], captured_at, match["type"], int(match["length"])
