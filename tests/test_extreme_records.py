"""Readable records with extreme amounts and times, made up for the test, must not end a job."""

import json

import pytest

from tidemark.plans import lookups, orders, state
from tidemark.sources.tables import table_path

T = "timestamp'2024-03-01 10:00:00'"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, small_dir):
    folder = str(tmp_path_factory.mktemp("extreme"))

    def write(name, extra, payloads):
        rows = [(i, *extra, json.dumps(p)) for i, p in enumerate(payloads)]
        names = ["msg_id", *(["topic"] if extra else []), "payload"]
        (spark.createDataFrame(rows, names).selectExpr("*", f"{T} as kafka_ts", "1 as kafka_partition",
                                                       "msg_id as kafka_offset")
         .write.parquet(table_path(folder, name)))
    money = [1e33, 0.1, 0.2, 1e300, -1e300, 1e308, -1e308, None, -1e33]
    write("order_messages", ("orders",), [{"provinceCode": 1, "cityCode": 2, "userId": "u", "money": m} for m in money])
    write("mall_order_messages", (), [{"userId": "u", "timeStamp": t, "itemId": 1, "moneyCost": 1e33}
                                      for t in (-2 ** 63, -10 ** 14, 10 ** 9, 10 ** 11)])
    write("vehicle_positions", (), [{"user": "c", "timestamp": t, "lng": "1.0", "lat": "1.0", "address": ""}
                                    for t in (-2 ** 63, 10 ** 9, 10 ** 9 + 5, 10 ** 14, 2 ** 63 - 1)])
    spark.read.parquet(table_path(small_dir, "kv_snapshots")).write.parquet(table_path(folder, "kv_snapshots"))
    return folder


def test_money_sums(spark, tables):
    sums = [r.running_money for r in state.rolling_sum(spark, tables).orderBy("msg_id").collect()]
    assert sums[0] == 1e33 and len(sums) == 9
    assert [r.total for r in state.reducing_state_sum(spark, tables).orderBy("msg_id").collect()] == sums
    assert [r.history_sum for r in state.list_state_history(spark, tables).orderBy("msg_id").collect()] == sums
    assert [r.money for r in state.rolling_reduce(spark, tables).orderBy("msg_id").collect()] == sums
    assert orders.province_totals_to_kv(spark, tables).count() == 1
    assert orders.province_hourly_totals(spark, tables).first().order_count == 9
    assert lookups.city_daily_revenue_named(spark, tables).count() == 1
