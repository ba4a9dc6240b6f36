"""Loading tables into a relational warehouse over JDBC.

The write replaces the table's contents on every run (``truncate`` keeps
the table definition where the database allows it), so a rerun never adds
rows.  Rows are written by the executors in parallel, one connection per
partition; ``partitions`` bounds the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_warehouse(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    partitions: int | None = 8, batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df``."""
    out = df.repartition(partitions) if partitions else df
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_warehouse(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The table as stored in the warehouse."""
    return spark.read.jdbc(url, table, properties=properties or {})
