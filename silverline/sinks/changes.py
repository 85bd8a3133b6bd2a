"""Tables kept as the rows that each delivery changed.

A table is one Parquet dataset partitioned by ``batch``, the delivery folder. Applying a
delivery writes its own partition and nothing else, so a day costs what the day brings;
the current rows are found on reading, as the last change of each key. A late or corrected
delivery replaces its partition, wherever it stands in the order.

Next to the rows lies a small record of the folders a table was built from. It is written
after the rows, and only recorded partitions are read: a stopped write leaves the table
as it was, and a restarted job repeats just that write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from silverline.schemas import struct_type


class ChangeTables:
    """All change tables under one folder. Each table may have one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._records: dict[str, dict] = {}

    def rows_path(self, table: str) -> str:
        return f"{self.root}/{table}/rows"

    def _folder(self, table: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/_applied")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def record(self, table: str) -> dict:
        """What the table was built from; empty if it does not exist."""
        if table not in self._records:
            fs, folder = self._folder(table)
            names = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
            newest = max((p for p in names if p.getName().endswith(".json")), key=lambda p: p.getName(), default=None)
            if newest is None:
                return {}
            stream = fs.open(newest)
            text = bytes(stream.readAllBytes()).decode()
            stream.close()
            self._records[table] = json.loads(text)
        return self._records[table]

    def save_record(self, table: str, **values) -> dict:
        """Adds a record with ``values`` in place of the last one's."""
        old = self.record(table)
        new = {"filled": [], **old, **values, "number": old.get("number", 0) + 1}
        fs, folder = self._folder(table)
        jvm = self.spark.sparkContext._jvm
        draft = jvm.org.apache.hadoop.fs.Path(folder, f".{uuid.uuid4().hex}")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps(new).encode()))
        out.close()
        # A new name appears at once and whole; an existing one means another writer was faster.
        if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(folder, f"{new['number']:010d}.json")):
            raise RuntimeError(f"another job is writing the table {table}")
        self._records[table] = new
        return new

    def write(self, table: str, rows: DataFrame, batches: Collection[str], **values) -> None:
        """Replaces the partitions of ``batches`` by ``rows`` (with a column ``batch``), then
        records ``values``."""
        seen = Observation()
        rows = rows.observe(seen, F.collect_set("batch").alias("batches"))
        # Even file sizes, whichever deliveries are large; a single one keeps its tasks.
        rows = rows.hint("rebalance", "batch") if len(batches) > 1 else rows
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
            self.rows_path(table))
        # A partition that is now without rows is still there, but no longer listed.
        filled = set(self.record(table).get("filled", ())) - set(batches) | set(seen.get["batches"] or ())
        self.save_record(table, filled=sorted(filled), **values)

    def read(self, table: str, ddl: str) -> DataFrame:
        """All changes with their ``batch``; none if the table does not exist."""
        schema = struct_type(f"{ddl}, batch STRING")
        filled = self.record(table).get("filled")
        if not filled:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.rows_path(table)).where(F.col("batch").isin(filled))
