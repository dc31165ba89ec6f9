"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of an existing path, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def listing(spark: SparkSession, folder: str) -> str:
    """List a folder's paths as a single `{first,second}` string, avoiding a Py4J call per entry."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return "{}"
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_hidden_sibling_path(spark: SparkSession, path: str, purpose: str) -> str:
    """Return a unique sibling of `path`, prefixed with an underscore so that Spark's readers ignore it."""
    _, hadoop_path = _get_fs_and_path(spark, path)
    name = hadoop_path.getName()
    return f"{hadoop_path.toString().removesuffix(name)}_{name}.{purpose}-{uuid.uuid4().hex}"


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a staging path and renaming it."""
    staging_path = make_hidden_sibling_path(spark, path, "draft")
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename `draft` to `path`, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise OSError(f"could not create {path}")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under `parent`. Only the new folder is deleted on application exit."""
    return _create_temporary(
        spark, f"{parent.rstrip('/')}/gainboard-{uuid.uuid4().hex}"
    )


def create_staging_folder(spark: SparkSession, path: str) -> str:
    """Create a hidden sibling folder of `path`. It is deleted on application exit unless renamed."""
    return _create_temporary(spark, make_hidden_sibling_path(spark, path, "draft"))


def _create_temporary(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
