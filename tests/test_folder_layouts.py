"""Silver jobs over feeds delivered as CSV, JSON lines and Avro files in delivery folders
equal the same jobs over the Parquet feed tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from silverline.config import FolderLayout, new_workspace
from silverline.plans.jobs import STEP_ORDER, SilverJobs
from silverline.schemas import DELIVERED_FILES
from silverline.sources.files import CSV_VALUES, write_avro
from tests.conftest import data_dir

LAYOUTS = DELIVERED_FILES


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _deliver(spark, src: str, feed: str, root: str, layout: FolderLayout) -> None:
    """Writes a feed table as files in its delivery folders."""
    df = spark.read.parquet(f"{src}/{feed}.parquet").withColumn(
        "_folder", F.regexp_replace("batch", "/", "_")).drop("batch")
    parts = ["_folder"] if layout.tag is None else [layout.tag, "_folder"]
    stage = f"{root}/_stage/{feed}"
    if layout.fmt == "avro":
        for row in df.select("_folder").distinct().collect():
            write_avro(df.where(F.col("_folder") == row[0]).drop("_folder"),
                       f"{stage}/_folder={row[0]}")
    else:
        df.write.partitionBy(*parts).format(layout.fmt).options(**CSV_VALUES).save(stage)
    base = _local(stage)
    for dirpath, dirnames, _ in os.walk(base):
        name = os.path.basename(dirpath)
        if not name.startswith("_folder="):
            continue
        batch = name.split("=", 1)[1].replace("_", "/")
        rel = os.path.relpath(os.path.dirname(dirpath), base)
        tag = None if rel == "." else rel.split("=", 1)[1]
        target = os.path.join(_local(root), feed, *([tag] if tag else []), batch)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.rename(dirpath, target)
        dirnames.clear()


@pytest.fixture(scope="module")
def delivered(spark):
    src = new_workspace(spark, "tables")
    root = new_workspace(spark, "folders")
    for feed in LAYOUTS:
        rows = spark.read.parquet(f"{data_dir('odd')}/{feed}.parquet")
        if feed == "product_feed":  # made-up names that are hard for CSV
            names = ['Say "hi", you', " outer ", "", "two\nlines", "cr\r\nlf", "slash\\", '"', ",", "\\N", "null"]
            odd = spark.createDataFrame([(900_000 + i, n, n, None, "2024/01/05/09") for i, n in enumerate(names)], rows.schema)
            rows = rows.union(odd)
        rows.write.parquet(f"{src}/{feed}.parquet")
    for feed, layout in LAYOUTS.items():
        _deliver(spark, src, feed, root, layout)
    return src, root


def test_folder_feeds_read_back_whole(spark, delivered):
    src, root = delivered
    jobs = SilverJobs(spark, root, new_workspace(spark, "lake"), layouts=LAYOUTS)
    for feed in LAYOUTS:
        a = spark.read.parquet(f"{src}/{feed}.parquet")
        b = jobs.bronze.table(feed).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, feed


def test_silver_tables_equal(spark, delivered):
    src, root = delivered
    from_files = SilverJobs(spark, root, new_workspace(spark, "lake"), layouts=LAYOUTS)
    from_tables = SilverJobs(spark, src, new_workspace(spark, "lake"))
    tables = list(STEP_ORDER)
    from_files.catch_up(tables)
    from_tables.catch_up(tables)
    for t in tables:
        a, b = from_files.read(t), from_tables.read(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


def test_two_step_catch_up_reads_only_pending_folders(spark, delivered):
    src, root = delivered
    staged = SilverJobs(spark, root, new_workspace(spark, "lake"), layouts=LAYOUTS)
    whole = SilverJobs(spark, src, new_workspace(spark, "lake"))
    tables = list(STEP_ORDER)
    middle = staged.batches(tables)[40]
    pending = staged.bronze.only("web_log_feed", staged.batches(tables)[41:46])
    assert pending.select("batch").distinct().count() == 5
    staged.catch_up(tables, hi=middle)
    staged.catch_up(tables)
    whole.catch_up(tables)
    for t in tables:
        a, b = staged.read(t), whole.read(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
