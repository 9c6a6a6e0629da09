"""Relational databases through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Load the rows of a SQL ``query`` (run inside the database) or of a ``table``.

    For large tables pass ``table`` with ``partition_column`` and bounds so that
    executors read disjoint ranges in parallel; a ``query`` is read by one task.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               key_column: str | None = None, key_name: str = "CustomerID",
               num_partitions: int | None = None) -> None:
    """Replace ``table`` in the database with ``df``.

    ``key_column`` is renamed to ``key_name`` on the way out. Executors write
    their partitions over their own connections (``num_partitions`` caps the
    number of concurrent connections).
    """
    out = df
    if key_column is not None:
        out = out.withColumnRenamed(key_column, key_name)
    if num_partitions is not None:
        out = out.coalesce(num_partitions)
    writer = out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
