"""Write, list and read one small CSV file per run on the executors.

Spark's file sources are designed for a few large files. The driver moves, lists and tracks every file serially, and a
scan launches a task for every few files. With one file per run this overhead dominates, so each task handles the files
of its own runs through PyArrow. Folders that contain anything other than a single such file fall back to Spark.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from buzzledger.functions.csv_text import BYTE_ORDER_MARK
from buzzledger.sources import folders

FILE_NAME = "mentions-00000.csv"
BATCH_BYTES = 4 << 20

_EXPORTED_NAME = re.compile(r"mentions-.*\.csv")
# Quotes are balanced, so a record ends at the first newline after an even number of them.
_RECORD = re.compile(rb'\n((?:[^"\n]++|"[^"]*+"?)*+)')


def arrow_address(spark: SparkSession, path: str) -> str | None:
    """Return the PyArrow URI of an existing folder, or None if it is only accessible through Hadoop."""
    uri = re.sub("^s3[an]:", "s3:", folders.resolve_uri(spark, path))
    try:
        file_system, root = fs.FileSystem.from_uri(uri)
        return (
            uri
            if file_system.get_file_info(root).type == fs.FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError, ValueError):
        return None


def write_files(lines: DataFrame, address: str) -> DataFrame:
    """Stream the ``line`` values to one file per ``folder``. A folder's rows must be contiguous within one partition.

    Each file is written under a hidden temporary name and then atomically replaces the run's previous export, so
    partial files are never visible and task retries are idempotent. Folders with any other content are skipped and
    returned in the result. The write is lazy: it happens when the result is evaluated.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            encoded_folders = pc.run_end_encode(batch["folder"])
            lines_by_folder = pa.ListArray.from_arrays(
                [0, *encoded_folders.run_ends.to_pylist()],
                batch["line"].cast(pa.binary()),
            )
            yield from zip(
                encoded_folders.values.to_pylist(),
                pc.binary_join(lines_by_folder, b"").to_pylist(),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(address)
        temp_name = f".draft-{uuid.uuid4().hex}"
        for folder, chunks in groupby(iter_chunks(batches), itemgetter(0)):
            folder_path = f"{root}/{folder}"
            file_system.create_dir(folder_path)
            name, *extra_names = [
                entry.base_name
                for entry in file_system.get_file_info(fs.FileSelector(folder_path))
            ] or [FILE_NAME]
            if extra_names or not _EXPORTED_NAME.fullmatch(name):
                yield pa.record_batch({"folder": [folder]})
                continue
            with file_system.open_output_stream(
                f"{folder_path}/{temp_name}", compression=None
            ) as stream:
                for _, chunk in chunks:
                    stream.write(chunk)
            file_system.move(f"{folder_path}/{temp_name}", f"{folder_path}/{name}")

    return lines.select("folder", "line").mapInArrow(write_partition, "folder string")


def list_files(spark: SparkSession, address: str) -> DataFrame:
    """List each run ``folder`` with visible entries, adding ``name`` and ``size`` if its only entry is a CSV file."""

    def list_subfolders(parents: DataFrame, prefix: str) -> DataFrame:
        def iter_subfolders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for folder, entries in list_visible_entries(
                    batch["folder"].to_pylist()
                ):
                    names = [entry.base_name for entry in entries if not entry.is_file]
                    subfolders = [
                        f"{folder}/{name}".lstrip("/")
                        for name in names
                        if name.startswith(prefix)
                    ]
                    yield pa.record_batch({"folder": pa.array(subfolders, pa.string())})

        return parents.mapInArrow(iter_subfolders, "folder string").repartition(
            spark.sparkContext.defaultParallelism, "folder"
        )

    def list_visible_entries(
        paths: Iterable[str],
    ) -> Iterator[tuple[str, list[fs.FileInfo]]]:
        file_system, root = fs.FileSystem.from_uri(address)
        for folder in paths:
            entries = file_system.get_file_info(
                fs.FileSelector(f"{root}/{folder}".rstrip("/"))
            )
            yield folder, [
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            ]

    def get_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"folder": pa.string(), "name": pa.string(), "size": pa.int64()}
        )
        for batch in batches:
            rows = []
            for folder, entries in list_visible_entries(batch["folder"].to_pylist()):
                if (
                    len(entries) == 1
                    and entries[0].is_file
                    and entries[0].extension == "csv"
                ):
                    rows.append(
                        {
                            "folder": folder,
                            "name": entries[0].base_name,
                            "size": entries[0].size,
                        }
                    )
                elif entries:
                    rows.append({"folder": folder})
            yield pa.RecordBatch.from_pylist(rows, schema)

    run_folders = list_subfolders(
        list_subfolders(spark.sql("SELECT '' AS folder"), "date_key="), "run_id="
    )
    return run_folders.mapInArrow(
        get_file_metadata, "folder string, name string, size bigint"
    )


def read_files(files: DataFrame, address: str) -> DataFrame:
    """Read files listed by :func:`list_files`, returning each ``folder`` with its file's ``records`` as bytes."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(address)
        schema = pa.schema({"folder": pa.string(), "records": pa.list_(pa.binary())})
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            with file_system.open_input_file(
                f"{root}/{file['folder']}/{file['name']}"
            ) as stream:
                content = stream.read().removeprefix(BYTE_ORDER_MARK.encode())
            if content:
                rows.append(
                    {
                        "folder": file["folder"],
                        "records": _RECORD.findall(b"\n" + content.removesuffix(b"\n")),
                    }
                )
                buffered_bytes += len(content)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("folder", "name").mapInArrow(
        read_partition, "folder string, records array<binary>"
    )
