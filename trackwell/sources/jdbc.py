"""Publishing a table to an external relational database, and reading it back.

The database is reached over JDBC with the driver the cluster provides;
``url`` and ``properties`` (user, password, driver class) come from the
caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, url: str, table: str, properties: dict[str, str],
            batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace ``table``'s contents with ``df`` (truncating when the table exists)."""
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))


def read(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
