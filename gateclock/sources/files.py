"""File and directory utilities for any file system configured in Spark. Not used to read or write table data."""

import string
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from gateclock.errors import MissingInputError, StorageError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise `MissingInputError` if `path` is not a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        raise MissingInputError(
            f"There is no folder at {path}. Create it and put the CSV files into it."
        )


def uri_of(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, as Spark reports it in a scan's file metadata."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, canonical_path = resolve_hadoop_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return canonical_path.toUri().toString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Spark URI.

    Use this instead of `resolve_hadoop_path` in tasks, which have no JVM access.
    """
    return FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
    )


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the `column=value` partition directories, percent-encoded as Spark wrote them."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in names_in(spark, folder)
        if name.startswith(prefix)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise StorageError(f"Could not create the folder {path}.")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if `target` already exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise StorageError(f"{target} already exists.")
    if not fs.rename(source_path, target_path):
        raise StorageError(f"Could not rename {source} to {target}.")
