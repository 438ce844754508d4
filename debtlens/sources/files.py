"""Directory and small-file helpers for any Hadoop file system configured in Spark."""

import hashlib
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for `path`, or None for remote storage such as HDFS or S3."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_visible(name: str) -> bool:
    """Return whether Spark treats a file or directory with this name as data."""
    return not name.startswith(("_", "."))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash of file counts, sizes and modification times for change detection."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        digest.update(
            f"{path} {summary.getFileCount()} {summary.getLength()} {mtime}".encode()
        )
    return digest.hexdigest()[:16]
