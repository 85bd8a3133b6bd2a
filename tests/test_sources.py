"""Readers and writers: round trips through real files in a fresh folder."""

from __future__ import annotations

import os

from silverline.config import new_workspace
from silverline.sinks.files import bootstrap_table, write_csv, write_parquet
from silverline.sources import files as R
from silverline.sources.messages import quarantined_messages, unpack_messages


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_text(path: str, name: str, text: str) -> None:
    os.makedirs(_local(path), exist_ok=True)
    with open(os.path.join(_local(path), name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_positional_csv_short_rows_header_and_quotes(spark):
    root = new_workspace(spark, "csv")
    # Made-up order lines: a short row, a stray header, a quoted comma, a bad number.
    _write_text(root, "part.csv", "1,10,05/01/2024,7\n2,11\norder_number,customer_id,order_date,units\n"
                "3,12,\"06/01/2024, late\",x\n")
    df = R.read_csv_typed(spark, root, "order_number INT, customer_id INT, order_date STRING, units INT")
    rows = sorted(df.collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in rows] == [
        (1, 10, "05/01/2024", 7), (2, 11, None, None), (3, 12, "06/01/2024, late", None),
        (None, None, "order_date", None)]


def test_header_csv_typed_and_as_text(spark):
    root = new_workspace(spark, "csvh")
    _write_text(root, "p.csv", "product_code,product_name\n7,kettle\n8,\"tray, blue\"\n")
    typed = R.read_csv_header_typed(spark, root, "product_code BIGINT, product_name STRING")
    assert sorted(tuple(r) for r in typed.collect()) == [(7, "kettle"), (8, "tray, blue")]
    text = R.read_csv_header_strings(spark, root)
    assert dict(text.dtypes) == {"product_code": "string", "product_name": "string"}


def test_json_lines_by_name(spark):
    root = new_workspace(spark, "json")
    _write_text(root, "l.json", '{"time": "01/02/2024:10:5:07", "remote_ip": "1.2.3.4", "extra": 1}\n'
                '{"remote_ip": 5}\n{broken\n')
    df = R.read_json_typed(spark, root, "time STRING, remote_ip STRING")
    got = sorted((tuple(r) for r in df.collect()), key=str)
    assert ("01/02/2024:10:5:07", "1.2.3.4") in got and (None, "5") in got and len(got) == 3


def test_batch_folder_with_brackets_and_tagged_folders(spark):
    root = new_workspace(spark, "bronze")
    _write_text(f"{root}/[dbo].[orders]/2024/01/02/09", "a.csv", "1,x\n")
    _write_text(f"{root}/[dbo].[orders]/2024/01/03/09", "a.csv", "2,y\n")
    one = R.read_batch_folder(spark, root, "[dbo].[orders]", "2024/01/02/09", "id INT, v STRING")
    assert [tuple(r) for r in one.collect()] == [(1, "x", "2024/01/02/09")]
    for code, value in (("EUR", "0.9,GBP"), ("CAD", "1.3,")):
        _write_text(f"{root}/rates/{code}/2024/01/02/09", "r.csv", value + "\n")
    rates = R.read_tagged_folders(spark, f"{root}/rates", ["EUR", "CAD"], "2024/01/02/09",
                                  "currency_value FLOAT, currency_name STRING")
    got = sorted((r["folder_code"], round(r["currency_value"], 2)) for r in rates.collect())
    assert got == [("CAD", 1.3), ("EUR", 0.9)]


def test_text_avro_and_messages_round_trip(spark):
    root = new_workspace(spark, "avro")
    # Made-up sale messages: one valid, one truncated, one without an object "data".
    msgs = spark.createDataFrame([
        (1, bytearray(b'{"data": {"order_number": "12", "sale_price": 3.5, "email": "A@x"}}'), "b"),
        (2, bytearray(b'{"data": {"order_number": 13'), "b"),
        (3, bytearray(b'{"data": [1, 2]}'), "b"),
    ], "sequence_number BIGINT, body BINARY, batch STRING")
    R.write_avro(msgs, f"{root}/m")
    back = R.read_avro(spark, f"{root}/m")
    sales = unpack_messages(back).collect()
    assert [(r["sequence_number"], r["order_number"], r["sale_price"]) for r in sales] == [(1, "12", "3.5")]
    reasons = sorted((r["sequence_number"], r["reason"]) for r in quarantined_messages(back).collect())
    assert reasons == [(2, "invalid_json"), (3, "no_data")]
    _write_text(f"{root}/t", "x.txt", "alpha\nbeta\n")
    assert R.read_text(spark, f"{root}/t").count() == 2


def test_inferred_json_and_sql_over_views(spark):
    df = spark.createDataFrame([('{"data": {"a": 1, "b": "x"}}',), ('{"data": {"a": 2.5}}',)], "t STRING")
    parsed = R.parse_json_inferred(df, "t").select("data.data.a", "data.data.b")
    assert sorted((r[0], r[1]) for r in parsed.collect()) == [(1.0, "x"), (2.5, None)]
    out = R.sql_over(spark, "SELECT count(*) AS n FROM v WHERE t LIKE '%x%'", {"v": df})
    assert out.first()["n"] == 1


def test_sinks_and_bootstrap(spark):
    root = new_workspace(spark, "sinks")
    df = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    write_parquet(df, f"{root}/p")
    write_csv(df, f"{root}/c")
    assert spark.read.parquet(f"{root}/p").collect() == df.collect()
    t = bootstrap_table(spark, "bootstrap_probe", "id INT, v STRING", f"{root}/t")
    assert t.count() == 0 and t.columns == ["id", "v"]
    again = bootstrap_table(spark, "bootstrap_probe", "id INT, v STRING", f"{root}/t")
    assert again.columns == ["id", "v"]
