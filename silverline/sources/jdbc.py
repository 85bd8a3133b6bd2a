"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, partitions: int = 8) -> DataFrame:
    """Reads a whole table; with a ``partition_column`` (numeric, date or timestamp) the
    read is split into ``partitions`` parallel range queries between the column's
    bounds (rows with a NULL value go to the first range)."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in props.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.load()
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                               f"FROM {table}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"]))
            .option("numPartitions", partitions)
            .load())


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a table, as a preview."""
    return df.limit(n)
