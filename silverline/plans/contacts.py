"""The constrained contacts table: appends that respect a relational table's rules.

The target declares ``id`` as primary key, first and last name ``VARCHAR(100) NOT
NULL``, email ``VARCHAR(255) NOT NULL UNIQUE``, and load-time defaults for
``created`` and ``updated``. A batch that breaks any rule is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import Bronze, new_workspace
from silverline.functions import batch_time
from silverline.operators.constraints import (
    Constraints,
    replay_constrained_appends,
    with_repeat_counts,
)
from silverline.schemas import CONTACTS
from silverline.sinks.changes import ChangeTables

CONTACT_RULES = Constraints(
    key="id",
    unique=("email",),
    not_null=("id", "first_name", "last_name", "email"),
    max_length={"first_name": 100, "last_name": 100, "email": 255},
)

def with_defaults(rows: DataFrame) -> DataFrame:
    """Fills NULL ``created`` and ``updated`` with the batch's folder time."""
    t = batch_time("batch")
    return rows.withColumn("created", F.coalesce("created", t)).withColumn(
        "updated", F.coalesce("updated", t))


def load_contacts(tables: ChangeTables, feed: DataFrame) -> None:
    """Appends every new batch of the feed that breaks no rule to the table ``contacts``.

    Batches are judged in folder order against their own rows and the table. The accepted
    ones are written and recorded in one step, all or nothing; rejected ones are listed in
    the table ``contacts_rejected`` with the first rule they broke. A batch that was judged
    before is not applied again.
    """
    record = tables.record("contacts")
    judged = record.get("folders", [])
    new = with_defaults(feed).where(~F.col("batch").isin(judged))
    held = tables.read("contacts", CONTACTS)
    kept, rejected = replay_constrained_appends(
        held.unionByName(new.select(*held.columns)), CONTACT_RULES, held=record.get("filled", ()))
    arrived = sorted(r[0] for r in new.select("batch").distinct().collect())
    refused = {b for b, _ in rejected}
    accepted = [b for b in arrived if b not in refused]
    if rejected:
        rows = tables.spark.createDataFrame(rejected, "batch STRING, rule STRING")
        tables.write("contacts_rejected", rows.coalesce(1), sorted(refused))
    if arrived:
        rows = kept.where(F.col("batch").isin(accepted))
        tables.write("contacts", rows, accepted, folders=sorted({*judged, *arrived}))


def _loaded(spark: SparkSession, bronze_dir: str) -> ChangeTables:
    tables = ChangeTables(spark, new_workspace(spark, "contacts"))
    load_contacts(tables, Bronze(spark, bronze_dir).crm_contacts)
    return tables


def contacts_constrained_append(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The contacts table after appending every batch that breaks no rule."""
    return _loaded(spark, bronze_dir).read("contacts", CONTACTS).drop("batch")


def contacts_rejected_batches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each rejected contact batch with the (first) rule it broke, as the load reported it."""
    return _loaded(spark, bronze_dir).read("contacts_rejected", "rule STRING").select("batch", "rule")


def contacts_violation_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every contact row with each rule it breaks within its own batch."""
    rows = with_repeat_counts(Bronze(spark, bronze_dir).crm_contacts, ("id", "email"))
    first, last, email = F.col("first_name"), F.col("last_name"), F.col("email")
    rules = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("_n_id") > 1, F.lit("repeated_id")),
        F.when(first.isNull() | last.isNull(), F.lit("null_name")),
        F.when((F.char_length(first) > 100) | (F.char_length(last) > 100), F.lit("long_name")),
        F.when(email.isNull(), F.lit("null_email")),
        F.when(F.char_length(email) > 255, F.lit("long_email")),
        F.when(F.col("_n_email") > 1, F.lit("repeated_email")),
    )
    return rows.select("batch", "id", "email",
                       F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
