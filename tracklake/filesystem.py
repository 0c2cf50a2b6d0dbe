"""File and folder operations for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_WRITTEN_BY_SPARK = re.compile(r"part-|_SUCCESS|_temporary|\.spark-staging|\w+=")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified so that it resolves the same way on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, raising ``OSError`` on failure or if ``target`` exists."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains anything but Spark output, to prevent accidental overwrites."""
    for name in list_names(spark, folder):
        if not _WRITTEN_BY_SPARK.match(name):
            raise FileExistsError(
                f"{folder} holds {name}, so it is no dataset to replace"
            )
