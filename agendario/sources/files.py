"""Small-file operations on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time in epoch milliseconds, or None if the path does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file. Fails if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def delete_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use on directories the caller created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def delete_dir_on_exit(spark: SparkSession, path: str) -> None:
    """Like ``delete_dir``, but deferred until the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
