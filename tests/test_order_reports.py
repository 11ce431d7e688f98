"""Laws of the order reports, on the tables and on rows made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.operators.retries import close_copies, retried_ids
from tidemark.plans import order_reports, order_reports_sql
from tidemark.plans.orders import orders
from tidemark.sinks.folder_store import FolderStore, compared, read_store


def test_retries_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    start = datetime(2024, 3, 1)
    rows = [(i, start + timedelta(seconds=rng.choice([0, 7, 10, 19, 20, 400]) + rng.randrange(90)), rng.choice("aab"))
            for i in range(400)] + [(1000, start, None), (1001, start, None)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "id long, ts timestamp, body string")
    for within in (1, 10):
        want = {i for i, t, b in rows if b and any(j < i and b == c and abs(t - u) <= timedelta(seconds=within)
                                                   for j, u, c in rows)}
        assert {r.id for r in retried_ids(df, "id", "ts", "body", within * 1_000_000).collect()} == want


def test_only_records_with_a_close_copy_are_compared(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([-1, 1]) * rng.randrange(900), rng.choice("abcdefgh")) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, _at long, _content string")
    want = {i for i, t, c in rows if any(i != j and c == d and abs(t - u) <= 5 for j, u, d in rows)}
    found = [r.id for r in close_copies(df, 5).collect()]
    assert sorted(found) == sorted(want)
    assert 0 < len(want) < len(rows)


def test_retries_without_a_time(spark):
    at = datetime(2024, 3, 1)
    df = spark.createDataFrame([(1, None, "a"), (2, None, "a"), (3, at, "a"), (4, None, "b"), (5, at, ""), (6, at, "")],
                               "id long, ts timestamp, body string")
    assert {r.id for r in retried_ids(df, "id", "ts", "body", 1_000_000).collect()} == {2, 6}


def test_relay_gives_each_record_one_message(spark, mid_dir):
    relayed = order_reports.order_event_relay(spark, mid_dir)
    members = F.from_json("body", "provinceCode int, cityCode int, userId string, money double, cityName string")
    read = relayed.withColumn("m", F.when(F.col("destination") == "topic", members)).select(
        "msg_id", "destination", F.col("m.provinceCode").alias("province_code"), F.col("m.cityCode").alias("city_code"),
        F.col("m.userId").alias("user_id"), "m.money", F.col("m.cityName").alias("city_name"),
        F.when(F.col("destination") == "queue", F.col("body")).alias("payload"))
    assert assert_same(read, mid_dir, order_reports_sql.RELAYED_MEMBERS_SQL) > 1000


def test_stores_give_back_what_they_were_given(spark, small_dir):
    found = order_reports.sink_round_trip(spark, small_dir)
    o = orders(spark, small_dir)
    assert found.where("not matched").count() == 0
    assert found.where("store = 'index'").count() == 4 * o.count()
    assert found.count() == found.select("store", "row_key", "field").distinct().count()


def order_table(spark, folder, records):
    """A table of order messages made up for the test, from ``msg_id, kafka_ts, payload``."""
    df = spark.createDataFrame(records, "msg_id long, kafka_ts timestamp, payload string")
    df.withColumn("topic", F.lit("orders")).write.parquet(f"{folder}/order_messages.parquet")
    return str(folder)


def test_totals_and_cells_are_grouped_once(spark, tmp_path):
    at = datetime(2024, 3, 1)
    table = order_table(spark, tmp_path, [
        (1, at, '{"provinceCode": 5, "cityCode": 7, "userId": "u", "money": 1.5}'),
        (1, at, '{"provinceCode": 5, "cityCode": 7, "userId": "u", "money": 1.5}'),
        (2, at, '{"provinceCode": 5, "cityCode": 7, "money": 2.5}'),
        (3, at, '{"userId": "u", "money": null}'), (4, at, None), (5, at, "")])
    found = order_reports.sink_round_trip(spark, table)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1                    # the latest write of each stored value
    assert "kafka_ts" not in plan                            # only what a store is given is kept
    rows = found.collect()
    assert all(r.matched for r in rows)
    assert {(r.row_key, r.field, r.stored) for r in rows if r.store != "index"} == {
        ("province_order_cnt", "5", "4"), ("province_order_cnt", "0", "0"), ("u", "5", "1.5"), ("u", "0", "null")}
    assert {(r.row_key, r.stored) for r in rows if r.field == "user_id"} == {("1", "u"), ("2", "null"), ("3", "u")}


def test_lost_foreign_and_repeated_values(spark, small_dir, tmp_path):
    o = orders(spark, small_dir).where("msg_id % 50 = 0").persist()
    contents = order_reports.sink_contents(o)
    folder = str(tmp_path)
    for _ in range(2):                                       # writing twice changes nothing
        order_reports.write_to_stores(contents, lambda: FolderStore(folder))
    given = order_reports.given_values(contents)
    assert compared(read_store(spark, folder), given).where("not matched").count() == 0
    foreign = FolderStore(folder)
    foreign.hset_many("another hash", [("f", "v")])
    foreign.close()
    lost = given.unionByName(spark.createDataFrame([("hash", "lost", "f", None)], given.schema))
    wrong = {(r.row_key, r.stored) for r in compared(read_store(spark, folder), lost).where("not matched").collect()}
    assert wrong == {("another hash", "v"), ("lost", None)}


def test_a_document_is_stored_and_compared_as_one(spark, tmp_path):
    store = FolderStore(str(tmp_path))
    store.bulk("orders", [("1", {"a": "x", "b": None}), ("2", {"a": "old", "b": "y"}), ("3", {"a": "z"})])
    store.bulk("orders", [("2", {"a": "new", "c": "y"})])
    store.close()
    held = read_store(spark, str(tmp_path))
    assert held.count() == 3
    given = spark.createDataFrame([("index", "1", "", (None, {"a": "x", "b": None})), ("index", "2", "", (None, {"a": "new", "b": "y"})),
                                   ("index", "4", "", (None, {"a": "lost"}))], held.schema)
    assert {tuple(r) for r in compared(held, given).collect()} == {
        ("index", "1", "a", "x", True), ("index", "1", "b", None, True), ("index", "2", "a", "new", True),
        ("index", "2", "b", None, False), ("index", "2", "c", "y", False), ("index", "3", "a", "z", False),
        ("index", "4", "a", None, False)}
