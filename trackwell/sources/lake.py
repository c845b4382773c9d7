"""The date-partitioned lake: CSV objects stored unchanged under their keys.

Objects live at ``<root>/<key>`` on any file system Arrow can open. Spark's
file listing skips names that start with ``_`` or ``.``, so a leading ``_``,
``.`` or ``%`` of an object's file name is percent-encoded on disk
(``%5F``, ``%2E``, ``%25``); the mapping is one-to-one and keys are exact.

Writes happen on executors (``foreachPartition``), each object to a
temporary name first and then moved into place, so an object is either the
old body or the new one, never a partial file; rewriting an object is
idempotent. A store can sit on top of a *base* listing (a DataFrame of
objects written elsewhere): objects in the folder replace base objects with
the same key.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackwell.operators.joins import broadcast_if_small
from trackwell.sources.storage import arrow_uri, open_folder, qualified_path

OBJECT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), False),
    T.StructField("content", T.BinaryType(), True),
    T.StructField("byte_size", T.LongType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
])


def encode_name(name: str) -> str:
    if name[:1] in ("_", ".", "%"):
        return "%{:02X}".format(ord(name[0])) + name[1:]
    return name


def object_path(root: str, key: str) -> str:
    folder, _, name = key.rpartition("/")
    return f"{root.rstrip('/')}/{folder + '/' if folder else ''}{encode_name(name)}"


def _write_partition(root: str):
    def write(rows):
        filesystem, base = open_folder(arrow_uri(root))
        for row in rows:
            target = object_path(base, row["key"])
            folder = target.rsplit("/", 1)[0]
            filesystem.create_dir(folder, recursive=True)
            temp = f"{folder}/.tmp-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp) as out:
                out.write(bytes(row["content"]))
            filesystem.move(temp, target)
    return write


class LakeStore:
    """CSV objects under a root folder, optionally over a base listing."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = qualified_path(spark, root).rstrip("/")
        self.base = base

    def write(self, objects: DataFrame) -> None:
        """Write each (key, content) row to its key, byte for byte, from the executors."""
        objects.select("key", "content").foreachPartition(_write_partition(self.root))

    def _folder_objects(self) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], OBJECT_SCHEMA)
        files = (self.spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true").load(self.root))
        rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape_regex(self.root) + "/", "")
        name = F.regexp_extract(rel, r"([^/]*)$", 1)
        decoded = (F.when(name.startswith("%5F"), F.concat(F.lit("_"), F.substring(name, 4, 1 << 30)))
                   .when(name.startswith("%2E"), F.concat(F.lit("."), F.substring(name, 4, 1 << 30)))
                   .when(name.startswith("%25"), F.concat(F.lit("%"), F.substring(name, 4, 1 << 30)))
                   .otherwise(name))
        key = F.concat(F.regexp_extract(rel, r"^(.*/)?[^/]*$", 1), decoded)
        return files.select(key.alias("key"), "content", F.col("length").alias("byte_size"),
                            F.col("modificationTime").alias("modified_at"))

    def objects(self) -> DataFrame:
        """The current objects: folder objects, plus base objects not replaced by them."""
        folder = self._folder_objects()
        if self.base is None:
            return folder
        replaced = broadcast_if_small(folder.select("key"))
        kept = self.base.select(*OBJECT_SCHEMA.names).join(replaced, "key", "left_anti")
        return kept.unionByName(folder)


def _escape_regex(text: str) -> str:
    return re.escape(re.sub(r"^[a-z0-9]+:(//)?", "", text))
