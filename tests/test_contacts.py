"""Constrained contact appends: SQL for the violation report and a brute-force replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverline.config import Bronze, new_workspace
from silverline.plans import contacts as K
from silverline.plans import contacts_sql as Q
from silverline.schemas import CONTACTS
from silverline.sinks.changes import ChangeTables
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_violation_report_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(K.contacts_violation_report(spark, folder), Q.CONTACTS_VIOLATION_REPORT_SQL, folder)


def _brute_force(rows):
    """Applies batches one at a time in plain Python, exactly as the rules read."""
    table_ids, table_emails, out = set(), set(), []
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch"], []).append(r)
    for b in sorted(by_batch):
        batch = by_batch[b]
        ids = [r["id"] for r in batch]
        emails = [r["email"] for r in batch]
        ok = all(r["id"] is not None for r in batch)
        ok = ok and len(set(ids)) == len(ids) and not (set(ids) & table_ids)
        ok = ok and all(r["first_name"] is not None and r["last_name"] is not None for r in batch)
        ok = ok and all(len(r["first_name"]) <= 100 and len(r["last_name"]) <= 100 for r in batch)
        ok = ok and all(e is not None and len(e) <= 255 for e in emails)
        ok = ok and len(set(emails)) == len(emails) and not (set(emails) & table_emails)
        if ok:
            table_ids |= set(ids)
            table_emails |= set(emails)
            out.extend(batch)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_append_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    rows = K.with_defaults(Bronze(spark, folder).crm_contacts).collect()
    expected = sorted((r["id"], r["email"], r["created"], r["updated"]) for r in _brute_force(rows))
    got = sorted((r["id"], r["email"], r["created"], r["updated"])
                 for r in K.contacts_constrained_append(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rejected_batches_are_the_complement(spark, scale):
    folder = data_dir(scale)
    rows = K.with_defaults(Bronze(spark, folder).crm_contacts).collect()
    kept = {r["batch"] for r in _brute_force(rows)}
    all_batches = {r["batch"] for r in rows}
    rejected = K.contacts_rejected_batches(spark, folder).collect()
    assert {r["batch"] for r in rejected} == all_batches - kept
    allowed = {"null_id", "repeated_id", "null_first_name", "null_last_name", "long_first_name",
               "long_last_name", "null_email", "long_email", "repeated_email", "existing_id",
               "existing_email"}
    assert {r["rule"] for r in rejected} <= allowed


@pytest.mark.parametrize("days", [1, 5])
def test_loads_in_parts_equal_one_load(spark, days):
    feed = Bronze(spark, data_dir("odd")).crm_contacts
    batches = sorted(r[0] for r in feed.select("batch").distinct().collect())[:12]
    whole, parts = (ChangeTables(spark, new_workspace(spark, "contacts")) for _ in range(2))
    K.load_contacts(whole, feed.where(F.col("batch").isin(batches)))
    for i in range(0, len(batches), days):
        K.load_contacts(parts, feed.where(F.col("batch").isin(batches[:i + days])))
    K.load_contacts(parts, feed.where(F.col("batch") == batches[-1]))  # a batch counts once
    rows = lambda tables, t, ddl: sorted(map(str, tables.read(t, ddl).collect()))
    for table, ddl in (("contacts", CONTACTS), ("contacts_rejected", "rule STRING")):
        assert rows(whole, table, ddl) == rows(parts, table, ddl) != []
