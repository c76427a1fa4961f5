"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in ``folder`` that start with ``prefix``. Return an empty list if the folder does not exist."""
    return [
        path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/{prefix}*")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path component of the URI for ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a marker file that is empty or contains a single line."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(f"{text}\n".encode() if text else b""))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the line in a marker file. Return an empty string if the file is missing or was only partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).rpartition(b"\n")[0].decode()
    finally:
        stream.close()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``. This is a no-op if the target already exists, e.g. after an interrupted run."""
    fs, source_path = _get_fs_and_path(spark, source)
    target_path = _hadoop_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}.")


def move_data_files(
    spark: SparkSession, folder: str, destination: Callable[[str], str]
) -> None:
    """Move each data file under ``folder`` to ``destination(relative_path)``. Do nothing if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)

    def walk_data_files(parent, prefix: str) -> Iterator[str]:
        for status in fs.listStatus(parent):
            path = status.getPath()
            name = path.getName()
            if status.isDirectory():
                yield from walk_data_files(path, f"{prefix}{name}/")
            elif not name.startswith(("_", ".")):
                yield prefix + name

    for relative_path in (
        walk_data_files(hadoop_path, "") if fs.exists(hadoop_path) else ()
    ):
        move(spark, f"{folder}/{relative_path}", destination(relative_path))


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that Spark readers ignore. It is deleted only on success."""
    path = f"{parent.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    yield f"{path}/files"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def make_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent``. Only that directory is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
