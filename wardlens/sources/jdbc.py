"""Reading a warehouse table from a relational database in parallel.

The read is split into ``num_partitions`` ranges of ``partition_column``;
Spark leaves the first and last range open, so keys outside the bounds are
still read, and every row arrives exactly once whatever bounds are chosen.
A query (rather than a table) is passed as a parenthesised subquery in
``dbtable`` because ``query`` cannot be combined with partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(spark: SparkSession, url: str, table_or_query: str, partition_column: str,
                lower_bound: int, upper_bound: int, num_partitions: int,
                properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    text = table_or_query.strip()
    dbtable = f"({text}) AS src" if text.lower().startswith("select") else text
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", dbtable)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
