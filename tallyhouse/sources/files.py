"""File metadata and small-file I/O for any file system in the session's Hadoop configuration."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder, identified by its fully qualified path."""

    path: str
    size: int
    is_folder: bool
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def stem(self) -> str:
        return self.name.rpartition(".")[0] or self.name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not treat ``[``, ``*`` or ``{`` as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_entry(spark: SparkSession, path: str) -> FileEntry:
    """Return metadata for the file or folder at a path, which must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return _entry_from_status(fs.getFileStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    return exists(spark, path) and get_entry(spark, path).is_folder


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Hash the path, size and mtime of every file at or under a path. No content is read."""
    leaf_files = find_files(spark, get_entry(spark, path).path, "", recursive=True)
    return hashlib.sha256(repr(leaf_files).encode()).hexdigest()[:32]


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the files and folders directly inside a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return [_entry_from_status(status) for status in fs.listStatus(hadoop_path)]


def find_files(
    spark: SparkSession, folder: str, extension: str, recursive: bool = False
) -> list[FileEntry]:
    """Return the files with the given extension (case-insensitive), sorted by path."""
    matches = []
    for entry in list_folder(spark, folder):
        if entry.is_folder:
            matches += (
                find_files(spark, entry.path, extension, recursive) if recursive else []
            )
        elif entry.name.lower().endswith(extension.lower()):
            matches.append(entry)
    return sorted(matches, key=lambda file: file.path)


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of any file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file and return the fully qualified target path."""
    copy_args = *resolve_hadoop_path(spark, source), *resolve_hadoop_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )
    return qualify_path(spark, target)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, overwriting any existing file."""
    (fs, source), hadoop = (
        resolve_hadoop_path(spark, draft),
        spark._jvm.org.apache.hadoop.fs,
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, source, resolve_hadoop_path(spark, path)[1], options)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, and delete it recursively on exit."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, path := f"{parent}/_draft-{uuid.uuid4().hex}"
    )
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file. Return False if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    _, staging_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    write_bytes(spark, staging_path.toString(), content)
    if not fs.exists(hadoop_path) and fs.rename(staging_path, hadoop_path):
        return True
    if not fs.exists(hadoop_path):
        raise OSError(f"Could not create {path}")
    return False


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _entry_from_status(status: JavaObject) -> FileEntry:
    path = status.getPath().toString()
    modified = status.getModificationTime()
    return FileEntry(path, status.getLen(), status.isDirectory(), modified)
