"""Named SQL queries on a relational database exposed as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, sql: str | None = None, table: str | None = None,
               properties: dict[str, str] | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a query (``sql``) or a whole table through JDBC.

    A table read can be split into ``num_partitions`` parallel range reads
    over a numeric ``partition_column``, so large tables are not pulled
    through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if sql is not None:
        return reader.option("query", sql).load()
    if table is None:
        raise ValueError("give sql or table")
    reader = reader.option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
