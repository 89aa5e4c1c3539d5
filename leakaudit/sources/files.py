"""Small file-system helpers over the Hadoop FileSystem the session is configured with.

They work the same on a local disk, HDFS or an object store, because Spark
resolves the scheme of each path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path, empty when path does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in path, empty when path does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isFile())


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty new file, which appears in one step; fails if it exists."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def modified(spark: SparkSession, path: str) -> tuple[int, int]:
    """When the newest file at or under path was written, and the size of all: they change when the data does."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return 0, 0
    statuses = [fs.getFileStatus(jpath), *fs.listStatus(jpath)]
    return max(s.getModificationTime() for s in statuses), sum(s.getLen() for s in statuses if s.isFile())


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
