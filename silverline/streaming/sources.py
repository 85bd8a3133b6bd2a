"""Streaming readers of delivery folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.schemas import struct_type

FOLDER_OF_FILE = r"(\d{4}/\d{2}/\d{2}/\d{2})/[^/]*$"


def read_deliveries(spark: SparkSession, landing: str, ddl: str, max_files: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files arriving under ``landing/yyyy/MM/dd/HH/``.

    ``ddl`` declares the file schema; ``batch`` (the delivery folder) is added from
    each file's path. Files are taken oldest first, ``max_files`` per micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(struct_type(ddl))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.load(f"{landing.rstrip('/')}/*/*/*/*")
    return df.withColumn("batch", F.regexp_extract(
        F.substring_index("_metadata.file_path", "/", -5), FOLDER_OF_FILE, 1))
