"""File and catalog sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.sources.files import CSV_VALUES


def _csv_writer(df: DataFrame):
    return df.write.option("header", True).options(**CSV_VALUES)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header. The default mode fails when the path exists."""
    _csv_writer(df).mode(mode).csv(path)


def write_csv_single_file(df: DataFrame, path: str) -> None:
    """Overwrites a small report as one CSV part file with a header.

    Only for bounded outputs (reports, top-k): all rows pass through one task.
    """
    _csv_writer(df.coalesce(1)).mode("overwrite").csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Snappy Parquet. The default mode fails when the path exists."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def overwrite_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Replaces a catalog table's rows and schema; ``path`` makes it an external table."""
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def bootstrap_table(spark: SparkSession, table: str, ddl: str, path: str) -> DataFrame:
    """Opens a table, creating it empty with the declared schema and location if absent.

    An existing table is never dropped.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{path}'")
    return spark.table(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Overwrites (by default) a relational table over JDBC, one connection per partition."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
