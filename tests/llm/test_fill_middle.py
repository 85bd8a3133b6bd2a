"""Infilling documents against a plain version, on texts made up for the test."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverline.llm.fill_middle import CharIndex, fill_in_middle, restore

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", None, " ", "one", "one two\n", " über  dich 😀 lacht\tniemand, 中文 字 ", "a <P> b c", "x <M", "   ", "é",
         "many words " * 4000, "çà et là\r\n" * 50]


def expected(i, text, unit):
    text = text or ""
    units = TOKEN.findall(text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return i, n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return i, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_forms_cuts_and_restoring(spark, unit):
    rows = [(i, text, 1) for i, text in enumerate(TEXTS * 12)] + [(5, "same id", 2), (5, "same id", 2), (None, "no id é x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(3)
    out = fill_in_middle(docs, unit=unit)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, out.collect()), key=key) == sorted((expected(i, t, unit) for i, t, _ in rows), key=key)
    assert {r.form for r in out.collect()} == {"plain", "spm", "psm"}
    texts = [r[0] for r in out.select(restore(F.col("output"), F.col("form"))).collect()]
    assert sorted(texts) == sorted(t or "" for _, t, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_markers_that_a_text_could_complete(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.range(1).selectExpr("id doc_id", "'' text"), markers=("<a<", "<b>", "<c>"))


def test_char_index():
    text = "aé中😀b" * 20
    index = CharIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    cuts = np.array([len(text[:k].encode()) for k in chars])
    assert (index.to_bytes(chars) == cuts).all() and (index.to_chars(cuts) == chars).all()
