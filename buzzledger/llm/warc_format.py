"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt data."""

import base64
import hashlib
import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Generator, Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER_START = re.compile(re.escape(GZIP_MAGIC))
MEMBER_OR_RECORD_START = re.compile(MEMBER_START.pattern + b"|" + VERSION_LINE.pattern)
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_END = re.compile(BLANK_LINE)
# A truncated header ends at the next version line instead of a blank line.
HEADER_END = re.compile(rb"\r\n(?:\r\n|WARC/)")
HEADER_FIELD = re.compile(r"([A-Za-z0-9_.-]+):[ \t]*(.*)")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# A Spark row must be under 2 GiB, and each record's row holds both its header fields and its payload.
MAX_CELL_BYTES = 1000 << 20
LOOKBACK_BYTES = 2 << 20
INFLATE_CHUNK_BYTES = 1 << 13
SEARCH_CHUNK_BYTES = 1 << 16
MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
TRUNCATED_MEMBER = "truncated member"

# Yields an archive's bytes from the given offset, in chunks of any size.
ByteSource = Callable[[int], Iterable[bytes]]


class Record(NamedTuple):
    """A parsed WARC record with lowercase field names.

    ``offset`` is the start of the record or of its enclosing gzip member. Inside a member, ``end`` is relative to the
    decompressed content. An oversized payload is None, but is still validated and measured.
    """

    offset: int
    end: int
    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int
    payload_digest: str


class Gap(NamedTuple):
    """A byte range with no valid record, relative to the file or, if ``member`` is set, to that member's content."""

    start: int
    end: int
    reason: str
    member: int | None = None


class CorruptionError(Exception):
    """Validation failed. If records were already recovered, the corruption lies after offset ``sound_until``."""

    def __init__(self, reason: str, sound_until: int | None = None):
        super().__init__(reason)
        self.sound_until = sound_until


class SlidingWindowBuffer:
    """Random access to a byte source. Only recent bytes are buffered; reading before them reopens the source."""

    def __init__(self, source: ByteSource):
        self._source = source
        self._open(0)

    def read(self, start: int, size: int) -> bytes:
        if start < self._first:
            self._open(start)
        while (
            self._first + len(self._held) < start + size
            and (chunk := next(self._pieces, None)) is not None
        ):
            evicted_bytes = min(
                max(start - LOOKBACK_BYTES - self._first, 0), len(self._held)
            )
            del self._held[:evicted_bytes]
            self._first += evicted_bytes
            self._held += chunk
        return bytes(self._held[start - self._first : start - self._first + size])

    def find(self, pattern: re.Pattern, offset: int, end: float = math.inf) -> int:
        """Return the position of the first match at or after ``offset``, or the lesser of ``end`` and EOF if none."""
        while True:
            chunk = self.read(offset, min(SEARCH_CHUNK_BYTES, end - offset))
            if match := pattern.search(chunk):
                return offset + match.start()
            if len(chunk) < SEARCH_CHUNK_BYTES:
                return offset + len(chunk)
            offset += len(chunk) - MAX_START_MARKER_BYTES

    def _open(self, offset: int) -> None:
        self._pieces, self._held, self._first = (
            iter(self._source(offset)),
            bytearray(),
            offset,
        )


class GzipMember:
    """The gzip member at offset ``start``. Once its content is fully read, either ``end`` or ``damage`` is set."""

    def __init__(self, data: SlidingWindowBuffer, start: int):
        self._data = data
        self.start = start
        self.end = None
        self.damage = None
        self._sizes_by_step: list[int] = []

    def content(self, skip_bytes: int) -> Iterator[bytes]:
        """Yield all recoverable decompressed content after ``skip_bytes``. zlib verifies the CRC and length at the end."""
        inflater, offset, size, self._sizes_by_step = (
            zlib.decompressobj(GZIP_WBITS),
            self.start,
            0,
            [],
        )
        while not inflater.eof:
            compressed = self._data.read(offset, INFLATE_CHUNK_BYTES)
            inflater_snapshot = inflater.copy()
            try:
                inflated, error = inflater.decompress(compressed), (
                    None if compressed else TRUNCATED_MEMBER
                )
            except zlib.error:
                inflated, error = (
                    _inflate_until_error(inflater_snapshot, compressed),
                    "corrupt member",
                )
            output = inflated[max(skip_bytes - size, 0) :]
            offset = offset + len(compressed)
            size = size + len(inflated)
            self._sizes_by_step.append(size)
            yield output
            if error:
                self.damage = error
                return
        self.end = offset - len(inflater.unused_data)

    def offset_before(self, content_bytes: int) -> int:
        """Return the file offset of the compressed chunk in which the decompressed size reaches ``content_bytes``."""
        return self.start + INFLATE_CHUNK_BYTES * bisect_left(
            self._sizes_by_step, content_bytes
        )


class DeclaredDigest:
    """Verifies a record's declared base32 or hex digest. A missing digest or unknown algorithm always passes."""

    def __init__(self, declared: str):
        algorithm, _, self._value = declared.lower().rstrip("=").partition(":")
        self._hash = hashlib.new(algorithm) if algorithm in DIGEST_ALGORITHMS else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def holds(self) -> bool:
        if not self._hash:
            return True
        digest = self._hash.digest()
        return self._value in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )


def sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def compress_gzip_member(data: bytes, level: int) -> bytes:
    return zlib.compress(data, level, GZIP_WBITS)


def recover_records(
    source: ByteSource, max_payload_bytes: int, member: int | None = None
) -> Iterator[Record | Gap]:
    """Yield an archive's valid records and the gaps between them, which together cover every byte.

    After a validation failure, each subsequent gzip header or version line is tried until one passes. The search
    resumes just after the start of the failed record, because its declared length may itself be corrupt.

    Files, members and records are streamed and may be any size. Only retained payloads are held fully in memory.
    """
    pending_gap = None
    for entry in _scan_records(SlidingWindowBuffer(source), max_payload_bytes, member):
        if (
            pending_gap
            and isinstance(entry, Gap)
            and (pending_gap.end, pending_gap.member) == (entry.start, entry.member)
        ):
            entry = pending_gap._replace(end=entry.end)
        elif pending_gap:
            yield pending_gap
        pending_gap = entry if isinstance(entry, Gap) else None
        if not pending_gap:
            yield entry
    if pending_gap:
        yield pending_gap


def _scan_records(
    data: SlidingWindowBuffer, max_payload_bytes: int, member: int | None
) -> Iterator[Record | Gap]:
    """Yield the valid records, and one gap for each failed parse attempt."""
    offset = 0
    while magic := data.read(offset, len(GZIP_MAGIC)):
        try:
            if member is None and magic == GZIP_MAGIC:
                offset = yield from _read_member_records(
                    GzipMember(data, offset), max_payload_bytes
                )
            else:
                record = _parse_record(data, offset, max_payload_bytes)
                yield record if member is None else record._replace(offset=member)
                offset = record.end
        except CorruptionError as error:
            gap_start, resync_pattern = offset, (
                MEMBER_OR_RECORD_START if member is None else VERSION_LINE
            )
            if error.sound_until is not None:
                # Match only gzip headers: an uncompressed block would expose version lines of already recovered records.
                gap_start, resync_pattern = error.sound_until, MEMBER_START
            offset = data.find(resync_pattern, gap_start + 1)
            yield Gap(gap_start, offset, str(error), member)


def _read_member_records(
    member: GzipMember, max_payload_bytes: int
) -> Generator[Record | Gap, None, int]:
    """Yield a gzip member's records and gaps as it is decompressed, and return its end offset.

    Records that pass their own validation are kept even if the member fails. The exception is a corrupt member with a
    single record: the corruption must then be in that record's header fields, which no digest covers.
    """
    pending, record_count, last_record = [], 0, None
    for entry in recover_records(member.content, max_payload_bytes, member.start):
        pending.append(entry)
        if isinstance(entry, Record):
            record_count = record_count + 1
            last_record = entry
            if record_count > 1:
                yield from pending
                pending = []
    if not member.damage:
        yield from pending
        return member.end
    if record_count == 1 and member.damage == TRUNCATED_MEMBER:
        yield from pending[: pending.index(last_record) + 1]
    elif record_count <= 1:
        raise CorruptionError(member.damage)
    raise CorruptionError(member.damage, member.offset_before(last_record.end))


def _inflate_until_error(inflater, chunk: bytes) -> bytes:
    """Decompress byte by byte up to the first error, since zlib returns no output for a chunk that fails."""
    content = bytearray()
    with suppress(zlib.error):
        for offset in range(len(chunk)):
            content += inflater.decompress(chunk[offset : offset + 1])
    return bytes(content)


def _parse_record(
    data: SlidingWindowBuffer, start: int, max_payload_bytes: int
) -> Record:
    version = VERSION_LINE.match(data.read(start, MAX_START_MARKER_BYTES))
    if not version:
        raise CorruptionError("no version line")
    header_end = data.find(HEADER_END, start, start + MAX_CELL_BYTES)
    if data.read(header_end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptionError("unfinished header")
    fields = _parse_fields(
        data.read(start, header_end - start)[version.end() :].decode(errors="replace")
    )

    block_start = payload_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        payload_start = min(
            data.find(HTTP_HEADER_END, block_start, block_end) + len(BLANK_LINE),
            block_end,
        )
    # These records declare the digest of the full payload but contain only part of it, or none.
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    block_digest = DeclaredDigest(fields.get("warc-block-digest", ""))
    payload_digest = DeclaredDigest(
        "" if is_partial else fields.get("warc-payload-digest", "")
    )

    sha1 = hashlib.sha1()
    payload_chunks = [] if block_end - payload_start <= max_payload_bytes else None
    for offset in range(block_start, block_end, SEARCH_CHUNK_BYTES):
        if not (
            chunk := data.read(offset, min(SEARCH_CHUNK_BYTES, block_end - offset))
        ):
            break
        block_digest.update(chunk)
        chunk = chunk[max(payload_start - offset, 0) :]
        payload_digest.update(chunk)
        sha1.update(chunk)
        if payload_chunks is not None:
            payload_chunks.append(chunk)

    if (terminator := data.read(block_end, len(BLANK_LINE))) != BLANK_LINE:
        raise CorruptionError(
            "wrong length" if len(terminator) == len(BLANK_LINE) else "truncated record"
        )
    if not block_digest.holds():
        raise CorruptionError("wrong block digest")
    if not payload_digest.holds():
        raise CorruptionError("wrong payload digest")
    payload = None if payload_chunks is None else b"".join(payload_chunks)
    digest = base64.b32encode(sha1.digest()).decode()
    return Record(
        start,
        block_end + len(BLANK_LINE),
        fields,
        payload,
        block_end - payload_start,
        digest,
    )


def _parse_fields(header: str) -> dict[str, str]:
    matches = [
        HEADER_FIELD.fullmatch(line)
        for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    if not all(matches):
        raise CorruptionError("malformed header")
    names = [match[1].lower() for match in matches]
    # Duplicate fields occur when a truncated header runs into the next record.
    if any(names.count(name) != 1 for name in MANDATORY_FIELDS):
        raise CorruptionError("missing or repeated field")
    fields = {name: match[2].rstrip(" \t") for name, match in zip(names, matches)}
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptionError("malformed header")
    return fields
