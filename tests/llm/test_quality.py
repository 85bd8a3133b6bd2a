"""The quality filter on good documents that it was not told about."""

import pytest
from pyspark.sql import functions as F

from silverline.llm import quality
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_unknown_good_documents_pass(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir(scale)}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    unknown = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = quality.fit(docs, labels.where(~unknown & (F.col("label") == 1)).select("doc_id"))
    rows = quality.assess(docs.join(labels, "doc_id"), model).where(
        ~F.col("quality.base_failed") & (unknown | (F.col("label") == 0))).select("label", "quality.*").collect()
    good, bad = ([r.kept for r in rows if r.label == label] for label in (1, 0))
    assert good and len(good) - sum(good) <= 1 + 0.03 * len(good)
    assert bad and sum(bad) <= len(bad) / 2
