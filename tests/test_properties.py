"""Laws that hold between jobs, checked on the small tables."""

from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_order_payload
from tidemark.plans import orders, state, words


def test_purged_panes_add_up_to_final_count(spark, small_dir):
    cum = words.emit_early_event_time(spark, small_dir)
    final = cum.groupBy("word", "window_start").agg(F.max("cumulative_count").alias("final"))
    purged = words.emit_and_purge(spark, small_dir).groupBy("word", "window_start").agg(
        F.sum("pane_count").alias("total"))
    joined = final.join(purged, ["word", "window_start"], "full")
    assert joined.filter(F.col("final").isNull() | F.col("total").isNull() | (F.col("final") != F.col("total"))).count() == 0


def test_lateness_outputs_account_for_every_word_once(spark, small_dir):
    counted = words.late_word_window_counts(spark, small_dir).agg(F.sum("row_count")).first()[0] or 0
    late = words.late_word_side_output(spark, small_dir).count()
    assert counted + late == words.word_event_time(spark, small_dir).count()
    report = words.word_lateness_hourly_report(spark, small_dir).agg(
        F.sum(F.col("on_time") + F.col("accepted") + F.col("too_late"))).first()[0]
    assert report == counted + late


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = state.rolling_reduce(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = state.rolling_reduce(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_encoded_orders_parse_back(spark, small_dir):
    enc = orders.encode_json(spark, small_dir)
    back = enc.select("msg_id", parse_order_payload(F.col("json")).alias("p")).select(
        "msg_id", "p.ok", "p.province_code", "p.city_code", "p.user_id", "p.money")
    orig = orders.parse_orders(spark, small_dir).select("msg_id", "province_code", "city_code", "user_id", "money")
    assert back.filter(~F.col("ok")).count() == 0
    assert back.drop("ok").exceptAll(orig).count() == 0 and orig.exceptAll(back.drop("ok")).count() == 0


def test_equivalent_jobs(spark, small_dir):
    assert orders.orders_to_jdbc(spark, small_dir).exceptAll(orders.orders_to_clickhouse(spark, small_dir)).count() == 0
    assert orders.split_select(spark, small_dir).exceptAll(orders.filter_city(spark, small_dir)).count() == 0
    union = orders.order_feeds_union(spark, small_dir).drop("topic")
    connect = orders.order_feeds_connect(spark, small_dir).drop("feed")
    assert union.exceptAll(connect).count() == 0 and connect.exceptAll(union).count() == 0


def test_last_running_total_matches_province_total(spark, small_dir):
    last = state.reducing_state_sum(spark, small_dir).groupBy("province_code").agg(
        F.max_by("total", "msg_id").alias("total"))
    kv = {r.field: r.total_text for r in orders.province_totals_to_kv(spark, small_dir).collect()}
    for r in last.collect():
        assert str(int(round(r.total))) in (kv[str(r.province_code)], kv[str(r.province_code)].lstrip("-")) \
            or abs(float(kv[str(r.province_code)]) - r.total) <= 0.5
