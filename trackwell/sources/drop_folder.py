"""Reading a drop folder of CSV exports as a table of files.

The ingest operators take a DataFrame with one row per file: ``path``,
``file_name``, ``modified_at``, ``length`` and ``content``. This reader builds
it from a folder on any Hadoop-compatible file system with Spark's
``binaryFile`` source, non-recursively and for names ending in ``.csv``
(exactly lower-case). Bodies stay on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def _file_rows(files: DataFrame) -> DataFrame:
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return files.select(F.col("path"), name.alias("file_name"),
                        F.col("modificationTime").alias("modified_at"),
                        F.col("length"), F.col("content"))


def read_drop_folder_stream(spark: SparkSession, folder: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The drop folder as a stream: each new ``*.csv`` file arrives once, as a row."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.csv")
              .option("recursiveFileLookup", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_rows(reader.load(folder))


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``*.csv`` file directly inside ``folder``; a missing folder is an error."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        raise FileNotFoundError(f"drop folder {folder} does not exist")
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.csv")
             .option("recursiveFileLookup", "false")
             .load(folder))
    return _file_rows(files)
