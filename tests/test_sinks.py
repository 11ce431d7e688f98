"""Sink writers against in-memory stand-ins for the stores."""

import functools
import json

import pytest
from pyspark.sql import functions as F

from tests.fakes import FakeColumnStore, FakeConnection, FakeGeocoder, FakeHash, FakeIndex, FakeQueue, FakeWideColumn, read_log
from tidemark.operators.geocode import FALLBACK_ADDRESS, enrich_with_client
from tidemark.plans import orders
from tidemark.sinks.column_store import block_writer
from tidemark.sinks.keyvalue import upsert_hash
from tidemark.sinks.messaging import publish_queue, to_topic
from tidemark.sinks.relational import move_batch
from tidemark.sinks.search_index import IndexFailure, bulk_index
from tidemark.sinks.wide_column import put_cells

DOCUMENT = "province_code string, city_code string, user_id string, money string"


def test_upsert_hash_writes_every_field(spark, tmp_path):
    df = spark.createDataFrame([("11000", "12"), ("12000", "-3")], "field string, total_text string")
    upsert_hash(df, functools.partial(FakeHash, str(tmp_path)), "province_order_cnt", "field", "total_text")
    got = {(h, f): v for h, f, v in read_log(str(tmp_path))}
    assert got == {("province_order_cnt", "11000"): "12", ("province_order_cnt", "12000"): "-3"}


def test_put_cells_and_publish(spark, tmp_path):
    cells = spark.createDataFrame([("U1", "province", "11000", "5.0")], "row_key string, family string, qualifier string, value string")
    (tmp_path / "cells").mkdir()
    put_cells(cells, functools.partial(FakeWideColumn, str(tmp_path / "cells")), "order_cells")
    assert read_log(str(tmp_path / "cells")) == [["order_cells", "U1", "province", "11000", "5.0"]]
    bodies = spark.createDataFrame([("a",), (None,), ("",)], "body string")
    (tmp_path / "q").mkdir()
    publish_queue(bodies, functools.partial(FakeQueue, str(tmp_path / "q")), "orders")
    assert sorted(b for _, b in read_log(str(tmp_path / "q"))) == ["", "a"]
    assert [r.value for r in to_topic(bodies, "body").collect()] == ["a", None, ""]


def test_bulk_index_retries_and_dead_letters(spark, tmp_path):
    rows = [(i, "11000", "1", f"user{i}", "1.0") for i in range(250)]
    rows += [(250, "11000", "1", "reject-1", "2.0"), (251, "11000", "1", "bad-doc", "3.0")]
    df = spark.createDataFrame(rows, f"msg_id long, {DOCUMENT}").coalesce(2)
    waits = []
    indexed = bulk_index(df, functools.partial(FakeIndex, str(tmp_path)), "order_from_kafka", "msg_id",
                         sleep=waits.append)
    out = indexed.toPandas()
    outcome = dict(zip(out.user_id, out.outcome))
    assert outcome["reject-1"] == "indexed" and outcome["bad-doc"] == "dead_letter"
    assert int(out[out.user_id == "reject-1"].attempts.iloc[0]) == 3
    assert len(read_log(str(tmp_path))) == 251
    indexed.toPandas()  # a second action writes the same documents again
    stored = {doc_id: doc for _, doc_id, doc in read_log(str(tmp_path))}
    assert stored.keys() == {str(i) for i in range(251)}
    assert stored["7"] == {"province_code": "11000", "city_code": "1", "user_id": "user7", "money": "1.0"}


def test_relational_batch_lands_once_however_often_it_is_replayed():
    db = FakeConnection()
    for batch_id in (0, 0, 1, 1, 0):
        move_batch(db, "orders", "staged", "ledger", ["user_id", "money"], "relay", batch_id)
    assert db.moved == ["INSERT INTO orders (user_id, money) SELECT user_id, money FROM staged"] * 2
    db.fail = True
    with pytest.raises(OSError):
        move_batch(db, "orders", "staged", "ledger", ["user_id", "money"], "relay", 2)
    db.fail = False
    assert move_batch(db, "orders", "staged", "ledger", ["user_id", "money"], "relay", 2)
    assert len(db.moved) == 3


def test_bulk_index_fails_on_other_errors(spark, tmp_path):
    df = spark.createDataFrame([(1, "1", "1", "boom", "1.0")], f"msg_id long, {DOCUMENT}")
    with pytest.raises(Exception) as err:
        bulk_index(df, functools.partial(FakeIndex, str(tmp_path)), "i", "msg_id", sleep=lambda s: None).collect()
    assert "status 500" in str(err.value) or IndexFailure.__name__ in str(err.value)


def test_live_geocoder_keeps_order_and_falls_back(spark):
    ok = json.dumps({"status": "1", "regeocode": {"formatted_address": "某市某路1号"}}, ensure_ascii=False)
    replies = {("1.0", "2.0"): (200, 10, ok), ("3.0", "4.0"): (503, 10, "<html/>"),
               ("5.0", "6.0"): (200, 4000, ok), ("7.0", "8.0"): (200, 5, '{"status":"1","regeocode":[]}')}
    # Coordinates and replies are made up for the test.
    rows = [(i, lng, lat) for i, (lng, lat) in enumerate([("1.0", "2.0"), ("3.0", "4.0"), ("5.0", "6.0"),
                                                          ("7.0", "8.0"), ("9.0", "9.0")])]
    df = spark.createDataFrame(rows, "msg_id long, lng string, lat string").coalesce(1)
    out = enrich_with_client(df, functools.partial(FakeGeocoder, replies), max_in_flight=3).collect()
    assert [r.msg_id for r in out] == [0, 1, 2, 3, 4]
    assert [r.status for r in out] == ["ok", "http_error", "timeout", "empty", "timeout"]
    assert out[0].address_found == "某市某路1号" and out[1].address_found == FALLBACK_ADDRESS


def test_column_store_has_each_row_once_after_a_lost_connection(spark, small_dir, tmp_path):
    rows = orders.orders_to_clickhouse(spark, small_dir).withColumn("id", F.monotonically_increasing_id()).persist()
    with pytest.raises(Exception, match="connection lost"):
        block_writer(functools.partial(FakeColumnStore, str(tmp_path), "-7-3of"), "orders", "live", "id", 200)(rows, 7)
    write = block_writer(functools.partial(FakeColumnStore, str(tmp_path)), "orders", "live", "id", 200)
    write(rows.repartition(3), 7)                            # replayed with its rows dealt otherwise
    write(rows, 7)
    write(rows.limit(0), 8)
    stored = [tuple(r) for f in tmp_path.iterdir() for r in json.loads(f.read_text())[2]]
    assert sorted(map(repr, stored)) == sorted(repr(tuple(r)) for r in rows.collect()) and len(list(tmp_path.iterdir())) > 5
