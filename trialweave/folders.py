"""Helpers for accessing output directories through the Hadoop file system that Spark uses."""

import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """A file's size in bytes and modification time in epoch seconds."""

    size: int
    modified: float


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List the names of a directory's direct children, or ``[]`` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def find(spark: SparkSession, location: str, pattern: str) -> dict[str, FileStatus]:
    """Glob files and directories under ``location`` and return their status by relative path."""
    fs, path = resolve_hadoop_path(spark, f"{literally(location)}/{pattern}")
    depth = pattern.count("/") + 1
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): FileStatus(
            status.getLen(), status.getModificationTime() / 1000
        )
        for status in fs.globStatus(path) or ()
    }


def literally(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, temp_path = resolve_hadoop_path(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, resolve_hadoop_path(spark, location)[1]):
        raise OSError(f"Could not make {location}")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
