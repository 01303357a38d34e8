"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. A missing path gives an empty list."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, or resume an interrupted rename.

    Directory renames are not atomic on object stores, so a retry moves any remaining files.
    """
    fs, source_path = resolve(spark, source)
    target_path = resolve(spark, target)[1]
    if not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"{source} could not be moved to {target}")
    elif fs.isDirectory(source_path):
        for name in names(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")


class DiskUsage(NamedTuple):
    """The number of files under a path, and their total size in bytes."""

    files: int
    size: int


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the number and total size of the files under a path."""
    fs, hadoop_path = resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())
