"""Opening shared folders on executors, by the same paths that Spark uses."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark resolves it: a bare path lies on the default file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def arrow_uri(path: str) -> str:
    """The URI by which Arrow opens a qualified path: it wants ``file:///`` and names S3 ``s3``."""
    path = re.sub(r"^file:/*", "file:///", path)
    return re.sub(r"^s3[an]://", "s3://", path)


def open_folder(uri: str):
    """Arrow's file system for ``uri`` and the folder's path on it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)
