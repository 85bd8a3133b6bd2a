"""Unpacking of e-commerce sale messages.

A message ``body`` is UTF-8 JSON ``{"data": {...}}``. It is parsed once into a
VARIANT (no schema inference pass over the data) and each sale field is read as
text, so numbers sent as strings and strings sent as numbers are treated alike
before typing. Bodies that are not JSON, or lack an object ``data``, are
quarantined with a reason instead of being lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.schemas import ECOMM_FIELDS


def parse_bodies(messages: DataFrame, *keep: str | Column) -> DataFrame:
    """The ``keep`` columns and each body's JSON value as ``_v``, NULL if it is not valid JSON.

    The parser stops at the end of the first value; inside an array, text after it is
    an error or a second element. Spark would copy the parsing into every filter and
    column that uses the value; the rows of an ``explode`` are made once.

    A name that an object repeats holds its last value. Spark rejects such objects unless
    its session setting for them is on, so it is switched on here.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    values = F.try_parse_json(F.concat(F.lit("["), F.col("body").cast("string"), F.lit("]")))
    parsed = messages.select("*", F.explode(F.array(values)).alias("_values"))
    second = F.try_variant_get("_values", "$[1]", "variant")
    return parsed.select(*keep, F.explode(F.array(F.when(second.isNull(), F.try_variant_get("_values", "$[0]", "variant")))).alias("_v"))


def data_field(v: Column, field: str) -> Column:
    """A field of the message's ``data`` object as text (NULL when absent or null)."""
    return F.try_variant_get(v, f"$.data.{field}", "string")


def has_data_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$.data", "map<string,variant>").isNotNull(), F.lit(False))


def quarantine_reason(v: Column) -> Column:
    """'invalid_json', 'no_data' or 'bad_order_number'; NULL for a usable sale message."""
    order_number = data_field(v, "order_number").try_cast("long")
    return (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~has_data_object(v), F.lit("no_data"))
        .when(order_number.isNull(), F.lit("bad_order_number"))
    )


def unpack_messages(messages: DataFrame, keep: tuple[str, ...] = ("sequence_number", "batch")) -> DataFrame:
    """Valid messages with every sale field as text, plus the ``keep`` columns.

    A message is valid when its body parses as a JSON object whose ``data`` is an
    object. Absent or null fields give NULL; extra fields are ignored.
    """
    parsed = parse_bodies(messages, *keep)
    return parsed.where(has_data_object(F.col("_v"))).select(
        *keep, *[data_field(F.col("_v"), f).alias(f) for f in ECOMM_FIELDS]
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body cannot be unpacked into a sale, with the reason and decoded text."""
    parsed = parse_bodies(messages, "sequence_number", "batch", F.col("body").cast("string").alias("body_text"))
    return (
        parsed.select("sequence_number", "batch", quarantine_reason(F.col("_v")).alias("reason"),
                      "body_text")
        .where(F.col("reason").isNotNull())
    )


def field_types(messages: DataFrame) -> DataFrame:
    """Which fields arrive in the ``data`` of sale messages, and as which JSON type.

    One row per ``field`` and ``json_type`` (string, number, boolean, null, object, array;
    ``absent`` for messages that lack an expected field): whether it is ``expected``, the
    ``messages`` with it, and the first and last ``batch``. Messages without an object
    ``data`` don't count.
    """
    fields = F.try_variant_get(F.col("_v"), "$.data", "map<string,variant>")
    parsed = parse_bodies(messages, "batch").where(has_data_object(F.col("_v"))).select("batch", fields.alias("fields"))
    kind = lambda v: F.coalesce(F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0), F.lit("VOID"))
    expected = F.array(*map(F.lit, ECOMM_FIELDS))
    found = F.transform(F.map_entries("fields"), lambda e: F.struct(e.key.alias("field"), kind(e.value).alias("kind")))
    absent = F.transform(F.array_except(expected, F.map_keys("fields")),
                         lambda f: F.struct(f.alias("field"), F.lit("absent").alias("kind")))
    counts = parsed.select("batch", F.inline(F.concat(found, absent))).groupBy("field", "kind", "batch").agg(
        F.count(F.lit(1)).alias("n"))
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array", "absent": "absent"}
    named = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return counts.groupBy("field", F.coalesce(F.try_element_at(named, "kind"), F.lit("number")).alias("json_type")).agg(
        F.first(F.array_contains(expected, F.col("field"))).alias("expected"), F.sum("n").alias("messages"),
        F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
