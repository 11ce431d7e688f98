"""Reports and relays over the order topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.formatting import exact_money, joint_money, large_money, money_total
from tidemark.operators import joins
from tidemark.operators.ranking import ranked
from tidemark.operators.retries import retried_ids
from tidemark.operators.running import Running
from tidemark.plans import lookups
from tidemark.plans.orders import (ORDER_COLUMNS, index_document_columns, order_json, order_quarantine, orders,
                                   parse_orders, province_totals, wide_column_cells)
from tidemark.session import scratch_dir
from tidemark.sinks.folder_store import FolderStore, compared, document_value, read_store, text_value
from tidemark.sinks.keyvalue import upsert_hash
from tidemark.sinks.search_index import bulk_index
from tidemark.sinks.wide_column import put_cells
from tidemark.sources.broker import read_topic

SECOND = 1_000_000
HOUR_US = 3600 * SECOND
PROVINCE_HASH = "province_order_cnt"
FEEDS = {"orders_one": "one", "orders_two": "two"}


def orders_without_retries(spark: SparkSession, base_dir: str, within_s: int = 600) -> DataFrame:
    """Orders less those that the producer sent again within ten minutes under a new id.

    A chain of retries keeps its first order. Payloads are compared byte for
    byte. Unreadable records are in ``order_quarantine``.
    """
    records = read_topic(spark, base_dir, "orders", ["msg_id", "topic", "kafka_ts", "payload"])
    again = retried_ids(records, "msg_id", "kafka_ts", "payload", within_s * SECOND)
    return parse_orders(spark, base_dir).join(again, "msg_id", "left_anti").drop("topic")


def daily_buyers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, money, buyers and first-time buyers per day and province.

    Orders are added up per user, day and province before anything else, so a
    busy user is a few rows when their first day is looked up.
    """
    per_user = (orders(spark, base_dir).withColumn("day", F.to_date("kafka_ts"))
                .groupBy("user_id", "day", "province_code")
                .agg(F.count("*").alias("n"), F.sum(exact_money(F.col("money"))).alias("exact"),
                     F.sum(large_money(F.col("money"))).alias("large")))
    # Orders without a user have no first day; each day and province of theirs is a group of its own.
    first = F.min("day").over(Window.partitionBy("user_id", F.when(F.col("user_id").isNull(), F.col("day"))))
    known = F.col("user_id").isNotNull()
    return (per_user.withColumn("first_day", first).groupBy("day", "province_code")
            .agg(F.sum("n").alias("order_count"), joint_money(F.sum("exact"), F.sum("large")).alias("money_total"),
                 F.count_if(known).alias("buyers"), F.count_if(known & (F.col("day") == F.col("first_day"))).alias("new_buyers")))


def tagged_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both secondary feeds as one table, each order with the name of its feed."""
    both = orders(spark, base_dir, list(FEEDS))
    return both.withColumn("feed", F.create_map(*[F.lit(x) for pair in FEEDS.items() for x in pair])[F.col("topic")])


def order_feeds_reconcile(spark: SparkSession, base_dir: str, delay_s: int = 600) -> DataFrame:
    """Orders and money of both secondary feeds per province and hour, side by side.

    An hour closes when both feeds' watermarks have passed it; orders that come
    later are left out. ``streaming.feeds.reconcile_feeds_stream`` is the live form.
    """
    kept = joins.keep_open_windows(tagged_feeds(spark, base_dir), "feed", list(FEEDS.values()), ["msg_id"], "kafka_ts",
                                   HOUR_US, delay_s * SECOND)
    of = lambda feed, column: F.when(F.col("feed") == feed, F.col(column))
    return kept.groupBy("province_code", "window_start").agg(
        *[F.count(of(f, "msg_id")).alias(f"{f}_count") for f in FEEDS.values()],
        *[money_total(of(f, "money")).alias(f"{f}_money") for f in FEEDS.values()])


def relay_messages(named: DataFrame, unreadable: DataFrame) -> DataFrame:
    """``msg_id, destination, body``: orders as JSON for the topic, unreadable payloads for the queue."""
    return (named.select("msg_id", F.lit("topic").alias("destination"), order_json(F.col("city_name").alias("cityName"))
                         .alias("body"))
            .unionByName(unreadable.select("msg_id", F.lit("queue").alias("destination"), F.col("payload").alias("body"))))


def order_event_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per record: orders with the city's name as it was then, and dead letters.

    ``streaming.feeds.relay_orders_stream`` publishes them live.
    """
    named = lookups.with_city_names(spark, base_dir, orders(spark, base_dir))
    return relay_messages(named, order_quarantine(spark, base_dir))


def sink_contents(o: DataFrame) -> dict[str, DataFrame]:
    """What the three stores are given for these orders, by the name of the store."""
    return {"hash": province_totals(o), "wide_column": wide_column_cells(o),
            "index": o.select("msg_id", *index_document_columns())}


def write_to_stores(contents: dict[str, DataFrame], client) -> None:
    """Hand the rows to the writers of the three stores; ``client()`` opens a connection per task."""
    upsert_hash(contents["hash"], client, PROVINCE_HASH, value_col="total_text")
    put_cells(contents["wide_column"], client, "orders")
    bulk_index(contents["index"], client, "orders", "msg_id").write.format("noop").mode("overwrite").save()


def given_values(contents: dict[str, DataFrame]) -> DataFrame:
    """The same rows in the form that ``read_store`` returns."""
    fields = [c for c in contents["index"].columns if c != "msg_id"]
    rows = [
        contents["hash"].select(F.lit("hash"), F.lit(PROVINCE_HASH), "field", text_value(F.col("total_text"))),
        contents["wide_column"].select(F.lit("wide_column"), "row_key", "qualifier", text_value(F.col("value"))),
        contents["index"].select(F.lit("index"), F.col("msg_id").cast("string"), F.lit(""), document_value(fields)),
    ]
    return reduce(DataFrame.union, [r.toDF("store", "row_key", "field", "stored") for r in rows])


def sink_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the orders' totals, cells and documents, read the stores back and compare.

    The stores are log files in the shared checkpoint folder, so nothing needs
    to be served; see ``sinks.folder_store``. Totals and cells are grouped once,
    for the writers and for the comparison.
    """
    folder = scratch_dir(spark, "stores")
    contents = sink_contents(orders(spark, base_dir).select(*ORDER_COLUMNS).checkpoint())
    contents |= {store: contents[store].checkpoint() for store in ("hash", "wide_column")}
    write_to_stores(contents, lambda: FolderStore(folder))
    return compared(read_store(spark, folder), given_values(contents))


def user_spend_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's orders, spend and rank, with what all users up to that rank spent together.

    Equal spenders are ranked by their id. Orders without a user are left out.
    """
    money = F.col("money")
    users = (orders(spark, base_dir).where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count("*").alias("order_count"), F.sum(exact_money(money)).alias("exact"), F.sum(large_money(money)).alias("large"))
             .withColumn("spend", joint_money(F.col("exact"), F.col("large")))
             .withColumns({"_most": -F.col("spend"), "_exactly": -F.coalesce("exact", F.lit(0))}))
    found = ranked(users, ["_most", "_exactly", "user_id"],
                   [Running("_exact", F.col("exact"), "sum"), Running("_large", F.col("large"), "sum")])
    return found.select("user_id", "order_count", "spend", "rank",
                        joint_money(F.col("_exact"), F.col("_large")).alias("spend_so_far"))


def province_hourly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of every province in every hour, in the 24 hours up to it, and in the same hour of the day before.

    All provinces have all hours from the first to the last order, quiet ones
    too. Orders are counted per hour first, so a busy province is as small as any.
    """
    counts = (orders(spark, base_dir).groupBy("province_code", F.date_trunc("hour", "kafka_ts").alias("hour"))
              .agg(F.count("*").alias("n")))
    first, last = (counts.select(f("hour")).scalar() for f in (F.min, F.max))
    hours = counts.select("province_code").distinct().withColumn("hour", F.explode(F.sequence(first, last, F.expr("interval 1 hour"))))
    by_hour = Window.partitionBy("province_code").orderBy("hour")
    return (hours.join(counts, ["province_code", "hour"], "left").withColumn("order_count", F.coalesce("n", F.lit(0)))
            .select("province_code", "hour", "order_count", F.sum("order_count").over(by_hour.rowsBetween(-23, 0)).alias("last_24h"),
                    F.lag("order_count", 24).over(by_hour).alias("day_before")))
