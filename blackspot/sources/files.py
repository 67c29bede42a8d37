"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, object stores, local disks)."""

import uuid

from pyspark.sql import SparkSession


class OwnedPath:
    """A file or directory created by this process. Only these paths are ever deleted."""

    def __init__(self, file_system, hadoop_path):
        self._file_system = file_system
        self._location = hadoop_path
        self.path = hadoop_path.toString()
        self.name = hadoop_path.getName()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern, keyed by path."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in file_system.globStatus(hadoop_path) or []
    }


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_text_or_empty(spark: SparkSession, path: str) -> str:
    """Read a text file. A missing file reads as an empty string, like one left empty by an interrupted write."""
    return read_text(spark, path) if exists(spark, path) else ""


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> OwnedPath:
    """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
    return OwnedPath(file_system, hadoop_path)


def create_unique_subfolder(spark: SparkSession, parent: str) -> OwnedPath:
    """Create a uniquely named subdirectory of ``parent``."""
    file_system, hadoop_path = _resolve(spark, f"{parent}/{uuid.uuid4().hex}")
    file_system.mkdirs(hadoop_path)
    return OwnedPath(file_system, hadoop_path)
