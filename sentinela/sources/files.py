"""Names and first lines of files on whatever storage Spark reads, and their removal, without Spark jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    """The location as the file system's path object, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, float]]:
    """Files and folders that match ``pattern`` by name, with the time each was last changed in seconds."""
    path, files = _path(spark, pattern)
    found = files.globStatus(path) or []
    return sorted((f.getPath().toString(), f.getModificationTime() / 1000) for f in found)


def remove(spark: SparkSession, location: str) -> None:
    """Delete a file or folder; callers pass only what they wrote themselves in this run."""
    path, files = _path(spark, location)
    files.delete(path, True)


def first_line(spark: SparkSession, location: str) -> str | None:
    """The bytes before the first line break, one character each; None for an empty file."""
    path, files = _path(spark, location)
    stream = files.open(path)
    try:
        return stream.readLine()
    finally:
        stream.close()
