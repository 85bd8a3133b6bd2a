"""Tables that a stream adds to, one folder per micro-batch.

A micro-batch that is repeated after a failure overwrites its own folder, so every row
counts once. Now and then the rows are folded into one row per key, in a new group of
folders; readers take the newest group that has its first folder complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from silverline.schemas import struct_type


class MicroBatchTable:
    """``fold`` reduces the rows every ``every`` micro-batches; without it they stay as written."""

    def __init__(self, spark: SparkSession, path: str, ddl: str,
                 fold: Callable[[DataFrame], DataFrame] | None = None, every: int = 64):
        self.spark, self.path, self.ddl, self.fold, self.every = spark, path, ddl, fold, every

    def _complete(self, before: int | None = None) -> list[tuple[int, int]]:
        """Group and number of the complete micro-batches before ``before``."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/from=*/micro_batch=*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [str(s.getPath()).split("/")[-3:-1] for s in fs.globStatus(pattern) or ()]
        found = sorted(tuple(int(part.split("=")[1]) for part in name) for name in names)
        return [(group, i) for group, i in found if before is None or i < before]

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those that the micro-batches before ``before`` left."""
        found = self._complete(before)
        newest = max((group for group, i in found if group == i), default=None)
        paths = [f"{self.path}/from={group}/micro_batch={i}" for group, i in found if group == newest]
        if not paths:
            return self.spark.createDataFrame([], struct_type(self.ddl))
        return self.spark.read.schema(struct_type(self.ddl)).parquet(*paths)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        group = batch_id - batch_id % self.every if self.fold else 0
        if group == batch_id and batch_id:
            rows = self.fold(self.read(before=batch_id).unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self.path}/from={group}/micro_batch={batch_id}")
