"""Write pages to WARC archives, and read archives back while recovering from corrupt records."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buzzledger.llm.frames import pack_rows, unpack_rows, to_valid_utf8
from buzzledger.llm.warc_format import (
    MAX_CELL_BYTES,
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    recover_records,
    sha1_digest,
)
from buzzledger.operators.skew import lookup_join
from buzzledger.sources import folders
from buzzledger.sources.tables import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_SCHEMA = (
    "offset long, record_id string, record_type string, url string, captured_at string, page_id long, "
    "refers_to_id string, payload_bytes long, payload_digest string, payload binary"
)
GAP_SCHEMA = "start long, end long, reason string, member long"
BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 1 << 10


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    file_bytes: int = 256 << 20,
    level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``.warc.gz`` files in a new directory.

    Each record is a separate gzip member. Payloads are deduplicated: among pages with identical HTML, the one with the
    largest id is the ``response``, and the others are ``revisit`` records that reference it and carry no payload.
    Null HTML becomes an empty payload, and null ids sort first. Rows that tie for the largest id are all responses,
    and duplicate rows produce duplicate records. A null URL is written as ``about:blank``; spaces and control
    characters in URLs are percent-encoded. An empty DataFrame produces a directory with no records.

    Files are written through Spark's commit protocol, so any file system works and task retries leave no duplicates.
    The number of records per file is chosen so that a file holds ``file_bytes`` of HTML on average. Each payload is
    shuffled at most once, and payloads shared by many pages are salted to avoid skew.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = to_valid_utf8("html")
    payloads_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        html.cast("binary"),
        sha2(html, 256),
    ).toDF("page_id", "url", "payload", "payload_key")
    keys_df = materialize(
        payloads_df.withColumn("size", length("payload") + ROW_OVERHEAD_BYTES).drop(
            "payload"
        )
    )
    (records_per_file,) = keys_df.selectExpr(
        f"zeroifnull(ceil({file_bytes} / avg(size)))"
    ).first()
    groups_df = keys_df.groupBy("payload_key").agg(
        expr("max(struct(page_id, url)) AS original"), expr("count(*) AS n")
    )
    originals_df = materialize(groups_df.where("n > 1").drop("n"))

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = (
                compress_gzip_member(_build_page_record(warc_date, **page), level)
                for page in batch.to_pylist()
            )
            yield pa.record_batch(
                {"line": pa.array(map(_strip_trailing_zero_byte, members), pa.binary())}
            )

    lines_df = lookup_join(
        payloads_df, originals_df, "payload_key", "left", probe=keys_df
    ).mapInArrow(compress_batches, "line binary")
    writer = lines_df.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    folders.change_suffix(pages.sparkSession, path, ".txt", ".warc.gz")


@dataclass(frozen=True)
class Salvage:
    """The result of an archive scan. Each row of ``entries`` has a ``file`` and either a ``record`` or a ``gap``."""

    entries: DataFrame

    def stored(self) -> "Salvage":
        """Return a copy materialized in the shared directory, so that reusing it does not rescan the archives."""
        return Salvage(materialize(self.entries))

    @property
    def records(self) -> DataFrame:
        """The records that passed validation. Length and SHA-1 digest are computed from the ``payload`` as read."""
        return self.entries.where("record IS NOT NULL").select("file", "record.*")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: bytes ``start`` to ``end`` of ``file`` were skipped for ``reason``.

        If ``member`` is not null, the range is relative to the decompressed content of the gzip member at that offset.
        """
        return self.entries.where("gap IS NOT NULL").select("file", "gap.*")


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_payload_bytes: int = MAX_CELL_BYTES,
    whole_file_bytes: int = 128 << 20,
) -> Salvage:
    """Scan the ``.warc`` and ``.warc.gz`` files under ``path``. Corrupt data never fails the job.

    A valid record has a version line and the mandatory fields, and matches its declared length and digests. After a
    validation failure, the scan resumes at the next valid gzip member or record and logs the skipped bytes as a gap.
    A gzip member may contain any number of records; those that precede corruption in it are kept. An empty file or
    directory produces no rows. If a payload exceeds ``max_payload_bytes``, or ``payloads`` is false, the payload is
    still validated and measured but is returned as null.

    Files are distributed across tasks. Spark can only load a binary file whole, so files larger than
    ``whole_file_bytes`` are streamed through PyArrow from the file system that Hadoop resolves the path to. If PyArrow
    cannot access that file system, Spark reads all files, subject to its 2 GB limit. The output is the same either way.
    """
    root = re.sub(r"/[^/]*[*?\[{].*", "", folders.qualify_path(spark, path))
    address = re.sub("^s3[an]:", "s3:", folders.resolve_uri(spark, root))
    schema = StructType.fromDDL(
        f"file string, record struct<{RECORD_SCHEMA}>, gap struct<{GAP_SCHEMA}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                source = partial(
                    _pieces, content, address, file_path.removeprefix(root)
                )
                for entry in recover_records(
                    source, max_payload_bytes if payloads else -1
                ):
                    if isinstance(entry, Gap):
                        rows.append({"file": file_path, "gap": entry._asdict()})
                    else:
                        rows.append(
                            {"file": file_path, "record": _record_to_row(entry)}
                        )
                        buffered_bytes += len(entry.payload or b"")
                    if buffered_bytes + len(rows) * ROW_OVERHEAD_BYTES >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Disable checksums, or Hadoop would reject a corrupt local file based on its checksum file before recovery starts.
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", **folders.NO_CHECKSUM_OPTIONS
    )
    files_df = reader.load(path, pathGlobFilter="*.{warc,warc.gz}")
    is_large = (
        col("length") > whole_file_bytes
        if _is_arrow_accessible(address)
        else lit(False)
    )
    in_memory_df = files_df.where(~is_large).select("path", "content")
    streamed_df = files_df.where(is_large).select("path")
    return Salvage(
        streamed_df.unionByName(in_memory_df, allowMissingColumns=True).mapInArrow(
            scan_files, schema
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload, length and digest from its response, and add the response's page id as ``refers_to``.

    All four columns are null if the response is missing. ``records`` is scanned more than once; see
    :meth:`Salvage.stored`. Only revisits and the responses they reference are joined, and hot keys are salted.
    """
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    is_revisit = col("record_type") == "revisit"
    revisits_df = pack_rows(records.where(is_revisit), wanted=col("refers_to_id"))
    non_revisits_df = records.where(~is_revisit)
    responses_df = non_revisits_df.select(
        col("record_id").alias("wanted"),
        struct("page_id", *payload_cols).alias("response"),
    )
    referenced_df = responses_df.join(
        revisits_df.select("wanted").distinct(), "wanted", "left_semi"
    )
    joined_df = lookup_join(
        revisits_df,
        referenced_df.groupBy("wanted").agg(F.max("response").alias("response")),
        "wanted",
        "left",
    )
    resolved_df = unpack_rows(
        joined_df,
        **{name: joined_df.response[name] for name in payload_cols},
        refers_to=joined_df.response.page_id,
    )
    return non_revisits_df.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved_df
    )


def _is_arrow_accessible(address: str) -> bool:
    try:
        filesystem, root = fs.FileSystem.from_uri(address)
        return filesystem.get_file_info(root).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError, ValueError):
        return False


def _pieces(
    content: pa.BinaryScalar, address: str, name: str, start: int
) -> Iterator[bytes]:
    """Yield file chunks from offset ``start``, using ``content`` if Spark loaded it, else ``name`` under ``address``."""
    if content.is_valid:
        stream = pa.BufferReader(content.as_buffer())
    else:
        filesystem, root = fs.FileSystem.from_uri(address)
        stream = filesystem.open_input_file(root + name)
    with stream:
        stream.seek(start)
        while chunk := stream.read(BATCH_BYTES):
            yield chunk


def _build_page_record(
    warc_date: str,
    page_id: int,
    url: str,
    payload: bytes,
    payload_key: str,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(payload_key, page_id, url),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(payload_key, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return serialize_record(
        fields, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _make_record_id(payload_key: str, page_id: int | None, url: str | None) -> str:
    """Build a deterministic record id, so that revisits can reference their response and retries are idempotent."""
    digest = hashlib.sha1(ascii((payload_key, page_id, url)).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or UNKNOWN_URL)


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Drop the final zero byte, which Spark's text writer restores as the line separator to form a valid gzip file.

    A gzip member ends with the most significant byte of its uncompressed size. At 16 MiB and above that byte can be
    nonzero, in which case an empty member, which readers skip, is appended first.
    """
    return (member + compress_gzip_member(b"", 0) if member[-1] else member)[:-1]


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    page_id = record.fields.get("page-id", "")
    has_valid_id = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "offset": record.offset,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "page_id": int(page_id) if has_valid_id else None,
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_bytes": record.payload_bytes,
        "payload_digest": record.payload_digest,
        "payload": record.payload,
    }
