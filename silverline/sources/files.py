"""Readers of bronze files and delivery folders.

Paths may use any Hadoop scheme (``s3a://``, ``abfss://``, ``hdfs://``, local).
All readers take a declared schema where the feed has one, so no inference pass
reads the data twice, and malformed fields become NULL (``PERMISSIVE``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.schemas import struct_type

#: How values are written to CSV files and read back unchanged: quotes inside quotes are
#: doubled, spaces stay, timestamps keep their microseconds.
CSV_VALUES = {
    "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: How CSV files are read everywhere: values as they were written, and an empty field is
#: NULL while a quoted empty one is empty text (no field holds the character U+0000).
CSV_READING = {
    "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\0",
    "mode": "PERMISSIVE",
}

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], ddl: str | StructType,
                   header: bool = False, multi_line: bool = False) -> DataFrame:
    """Headerless CSV bound to the declared columns by position.

    Short rows leave the missing fields NULL and unparsable values become NULL; a
    stray header line is an ordinary (mostly NULL) row unless ``header`` is set.
    ``multi_line`` is needed if values hold line breaks; each file is then one task.
    """
    schema = struct_type(ddl) if isinstance(ddl, str) else ddl
    return spark.read.schema(schema).options(**CSV_READING).csv(path, header=header, multiLine=multi_line)


def read_csv_header_typed(spark: SparkSession, path: str | Sequence[str], ddl: str) -> DataFrame:
    """CSV whose first line is a header, read with the declared schema."""
    return read_csv_typed(spark, path, ddl, header=True)


def read_csv_header_strings(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """CSV with column names from the header and every value as text."""
    return spark.read.options(**CSV_READING).csv(path, header=True, inferSchema=False, multiLine=multi_line)


def read_json_typed(spark: SparkSession, path: str | Sequence[str], ddl: str) -> DataFrame:
    """JSON lines read by field name: absent fields are NULL, extra fields ignored."""
    return spark.read.schema(struct_type(ddl)).option("mode", "PERMISSIVE").json(path)


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(path)


def read_avro(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Avro container files with the schema they carry."""
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(path)
        except Exception as err:
            last_error = err
    raise RuntimeError("no Avro reader on the classpath") from last_error


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            df.write.mode(mode).format(fmt).save(path)
            return
        except Exception as err:
            last_error = err
    raise RuntimeError("no Avro writer on the classpath") from last_error


def escape_glob(text: str) -> str:
    """Escapes Hadoop glob characters so a folder like ``[dbo].[orders]`` is taken literally."""
    out = []
    for ch in text:
        out.append("\\" + ch if ch in "[]{}*?\\" else ch)
    return "".join(out)


def batch_folder(root: str, dataset: str, batch: str) -> str:
    """The path of one delivery folder of a dataset, glob characters escaped."""
    return f"{root.rstrip('/')}/{escape_glob(dataset)}/{batch}"


def read_batch_folder(spark: SparkSession, root: str, dataset: str, batch: str, ddl: str,
                      fmt: str = "csv", header: bool = False) -> DataFrame:
    """Only the rows of one delivery folder, tagged with ``batch``."""
    path = batch_folder(root, dataset, batch)
    if fmt == "csv":
        df = read_csv_typed(spark, path, ddl, header=header)
    elif fmt == "json":
        df = read_json_typed(spark, path, ddl)
    else:
        df = spark.read.schema(struct_type(ddl)).format(fmt).load(path)
    return df.withColumn("batch", F.lit(batch))


def _exists(spark: SparkSession, pattern: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


def read_tagged_folders(spark: SparkSession, root: str, codes: Sequence[str], batch: str,
                        ddl: str, tag: str = "folder_code", fmt: str = "csv") -> DataFrame:
    """One scan over ``root/<code>/<batch>`` for every code, each row tagged with the
    code of the folder it was read from (the value written in the file is not trusted)."""
    paths = [f"{root.rstrip('/')}/{escape_glob(c)}/{batch}" for c in codes]
    paths = [p for p in paths if _exists(spark, p)]  # a code may have no delivery that day
    reader = spark.read.schema(struct_type(ddl))
    if not paths:
        empty = spark.createDataFrame([], struct_type(ddl))
        return empty.withColumn(tag, F.lit("")).withColumn("batch", F.lit(batch))
    df = reader.options(**CSV_READING).csv(paths) if fmt == "csv" else reader.format(fmt).load(paths)
    folder = F.regexp_extract(F.col("_metadata.file_path"), TAG_OF_FILE, 1)
    return df.withColumn(tag, F.url_decode(folder)).withColumn("batch", F.lit(batch))


FOLDER_OF_FILE = r"(\d{4}/\d{2}/\d{2}/\d{2})/[^/]*$"
TAG_OF_FILE = r"/([^/]+)/\d{4}/\d{2}/\d{2}/\d{2}/[^/]*$"


def list_delivery_folders(spark: SparkSession, root: str, tag: bool = False) -> list[str]:
    """The delivery folders (``yyyy/MM/dd/HH``) present under ``root``, from a file
    system listing (no Spark job)."""
    jvm = spark.sparkContext._jvm
    depth = "*/*/*/*/*" if tag else "*/*/*/*"
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{depth}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    folders = set()
    for status in found:
        if status.isDirectory():
            parts = status.getPath().toString().rstrip("/").split("/")
            folders.add("/".join(parts[-4:]))
    return sorted(b for b in folders if re.fullmatch(r"\d{4}/\d{2}/\d{2}/\d{2}", b))


def read_delivery_folders(spark: SparkSession, root: str, fmt: str, ddl: str | None = None,
                          header: bool = False, tag: str | None = None,
                          options: Mapping[str, str] | None = None,
                          batches: Sequence[str] | None = None) -> DataFrame:
    """Every delivery of a dataset laid out as ``root/yyyy/MM/dd/HH/`` (or, with
    ``tag``, ``root/<tag value>/yyyy/MM/dd/HH/``), with ``batch`` (and the tag)
    taken from each file's folder.

    ``fmt`` is ``csv`` (positional, declared schema), ``json`` (by field name,
    declared schema), ``avro`` (schema carried by the files) or ``parquet``. With
    ``batches`` only those delivery folders are read, so a daily job lists and
    scans one day rather than the whole history.
    """
    base = root.rstrip("/")
    if batches is None:
        path: str | list[str] = f"{base}/{'*/*/*/*/*' if tag else '*/*/*/*'}"
    else:
        path = [f"{base}/*/{b}" if tag else f"{base}/{b}" for b in batches]
    opts = dict(options or {})
    if fmt == "csv":
        df = spark.read.schema(struct_type(ddl)).options(**{
            "header": header, "multiLine": True, **CSV_READING, **opts}).csv(path)
    elif fmt == "json":
        df = spark.read.schema(struct_type(ddl)).option("mode", "PERMISSIVE").options(**opts).json(path)
    elif fmt == "avro":
        df = read_avro(spark, path)
    else:
        reader = spark.read.schema(struct_type(ddl)) if ddl else spark.read
        df = reader.options(**opts).format(fmt).load(path)
    file_path = F.col("_metadata.file_path")
    df = df.withColumn("batch", F.regexp_extract(file_path, FOLDER_OF_FILE, 1))
    if tag:
        df = df.withColumn(tag, F.url_decode(F.regexp_extract(file_path, TAG_OF_FILE, 1)))
    return df


def sql_over(spark: SparkSession, sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Runs SQL over DataFrames registered as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def parse_json_inferred(df: DataFrame, column: str, alias: str = "data") -> DataFrame:
    """Parses a JSON text column with a schema inferred over all its rows.

    The schema is merged across rows with ``schema_of_variant_agg`` (one aggregate
    job), written as a struct DDL, and applied with ``from_json``.
    """
    v = F.try_parse_json(F.col(column))
    ddl = df.agg(F.schema_of_variant_agg(v)).first()[0]
    if ddl is None:
        return df.withColumn(alias, F.lit(None))
    ddl = ddl.replace("OBJECT<", "STRUCT<")
    ddl = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)
    return df.withColumn(alias, F.from_json(F.col(column), ddl))
