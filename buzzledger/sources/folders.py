"""Helpers for paths on the session's Hadoop file system, and for scratch and output folders on shared storage."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Write a _SUCCESS marker on commit, even if the cluster has disabled markers.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Stop Hadoop from writing or verifying the hidden checksum file next to each local file.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_in_scope")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it, such as ``file:/mnt/drop folder`` or ``hdfs://host/out``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve mount points and symlinks and return the percent-encoded URI, such as ``hdfs://host/drop%20folder``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.resolvePath(hadoop_path).toUri().toASCIIString()


class FileEntry(NamedTuple):
    name: str
    is_folder: bool
    size: int
    modified_ms: int


def entries(spark: SparkSession, path: str, more_than: int = 0) -> list[FileEntry]:
    """List a folder's entries, or the entry for a single file.

    Fetching metadata is slow, so the result is empty unless the number of entries exceeds ``more_than``.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    statuses = file_system.listStatus(hadoop_path)
    return [
        FileEntry(
            status.getPath().getName(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in (statuses if len(statuses) > more_than else [])
    ]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without launching a Spark job."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(f"{text}\n".encode())


def list_folder_numbers(
    spark: SparkSession, path: str, prefix: str, *, complete: bool = True
) -> list[int]:
    """Return N for each ``<prefix>=N`` folder in ascending order, by default only those with a ``_SUCCESS`` marker."""
    marker = "/_SUCCESS" if complete else ""
    file_system, pattern = _get_fs_and_path(spark, f"{path}/{prefix}=*{marker}")
    matched_paths = (
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    )
    return sorted(
        int(re.search(f"=([0-9]+){marker}$", name)[1]) for name in matched_paths
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Return the partition values from the ``<column>=<value>`` folders under ``path``."""
    file_system, pattern = _get_fs_and_path(spark, f"{path}/{column}=*")
    return {
        status.getPath().getName().partition("=")[2]
        for status in file_system.globStatus(pattern) or []
    }


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the ``version=N`` path that follows all existing versions, including uncommitted ones."""
    return f"{path}/version={max(list_folder_numbers(spark, path, 'version', complete=False), default=-1) + 1}"


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    versions = list_folder_numbers(spark, path, "version")
    return f"{path}/version={versions[-1]}" if versions else None


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of the folder's Spark part files from ``old`` to ``new`` to match their format."""
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/part-*{old}")
    for status in file_system.globStatus(pattern):
        name = status.getPath().getName()
        rename(spark, f"{folder}/{name}", f"{folder}/{name.removesuffix(old)}{new}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder on storage that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="buzzledger-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate data. It is deleted when its scratch scope or the application exits."""
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(
    spark: SparkSession, keep_until: ExitStack | None = None
) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, or when ``keep_until`` is closed if given.

    DataFrames that read from those folders must not be used afterwards.
    """
    scratch_paths: list[str] = []

    def delete_scratch_folders() -> None:
        for path in scratch_paths:
            file_system, hadoop_path = _get_fs_and_path(spark, path)
            if file_system.delete(hadoop_path, True):
                file_system.cancelDeleteOnExit(hadoop_path)

    with ExitStack() as stack:
        (keep_until or stack).callback(delete_scratch_folders)
        stack.callback(
            _scoped_scratch_folders.reset, _scoped_scratch_folders.set(scratch_paths)
        )
        yield


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if given, or else a new path under the shared folder. Neither is deleted automatically."""
    path = chosen or f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job, path)
    return path
