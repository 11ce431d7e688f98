"""Jobs over the order topic: parsing, mapping, routing, placement and sinks.

Every job starts from the parsed orders of a topic (one row per ``msg_id``,
unreadable records quarantined) and is a plain DataFrame plan on top.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import double_text, money_total, money_total_text
from tidemark.operators import records, routing
from tidemark.sources.broker import one_per_id, read_topic

ORDER_COLUMNS = ["msg_id", "province_code", "city_code", "user_id", "money"]
DECLARED_FIELDS = ["province_code", "city_code", "user_id", "money"]


def orders(spark: SparkSession, base_dir: str, topics="orders",
           keep=("msg_id", "topic", "kafka_ts")) -> DataFrame:
    """Readable orders, one per msg_id.

    Copies of a record are whole-row repeats, so parsing before collapsing
    them gives the same rows; the shuffle then carries parsed fields rather
    than payload text, and every consumer of it reuses one parse.
    """
    raw = read_topic(spark, base_dir, topics, ["msg_id", "topic", "kafka_ts", "payload"], dedup=False)
    good, _ = records.parse_orders(raw, keep)
    return one_per_id(good)


def order_quarantine(spark: SparkSession, base_dir: str, topics="orders") -> DataFrame:
    raw = read_topic(spark, base_dir, topics, ["msg_id", "topic", "kafka_ts", "payload"], dedup=False)
    _, bad = records.parse_orders(raw)
    return one_per_id(bad)


def parse_orders(spark: SparkSession, base_dir: str, topic: str = "orders") -> DataFrame:
    """Readable orders of a topic, one per record; see ``order_quarantine``."""
    return orders(spark, base_dir, topic).select(
        "msg_id", "topic", "kafka_ts", "province_code", "city_code", "user_id", "money")


def order_json(*more) -> F.Column:
    """An order as JSON text under the wire field names, with ``more`` members behind; nulls omitted."""
    return F.to_json(F.struct(
        F.col("province_code").alias("provinceCode"), F.col("city_code").alias("cityCode"),
        F.col("user_id").alias("userId"), F.col("money").alias("money"), *more))


def encode_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order back to JSON text."""
    return orders(spark, base_dir).select("msg_id", order_json().alias("json"))


def map_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its money doubled."""
    o = orders(spark, base_dir).select(*ORDER_COLUMNS)
    return routing.map_columns(o, {"money": F.col("money") * 2})


def flat_map_even_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero or one row per order: the order when money is an even whole number."""
    o = orders(spark, base_dir).select(*ORDER_COLUMNS)
    even = (F.col("money") == F.floor("money")) & (F.pmod(F.col("money"), F.lit(2.0)) == 0)
    return routing.flat_map(o, [(even, {c: F.col(c) for c in ORDER_COLUMNS})])


def filter_city(spark: SparkSession, base_dir: str, city: int = 11000) -> DataFrame:
    """Orders of one city."""
    o = orders(spark, base_dir).select(*ORDER_COLUMNS)
    return routing.filter_rows(o, F.col("city_code") == F.lit(city))


def project_positions(spark: SparkSession, base_dir: str, positions=(2, 3)) -> DataFrame:
    """Order fields picked by zero-based position: user id and money."""
    return routing.project_positions(orders(spark, base_dir), DECLARED_FIELDS, positions)


def city_route(city: int = 11000, other: str = "other"):
    return F.when(F.col("city_code") == F.lit(city), F.array(F.lit(str(city)))).otherwise(
        F.array(F.lit(other)))


def split_tag(spark: SparkSession, base_dir: str, city: int = 11000, other: str = "other") -> DataFrame:
    """Each order with the list of routes its city takes."""
    o = orders(spark, base_dir).select("msg_id", "city_code")
    return routing.split_tag(o, city_route(city, other))


def split_select(spark: SparkSession, base_dir: str, route: str = "11000") -> DataFrame:
    """Orders whose routes include ``route``."""
    tagged = routing.split_tag(orders(spark, base_dir).select(*ORDER_COLUMNS), city_route())
    return routing.split_select(tagged, route).select(*ORDER_COLUMNS)


class Doubler:
    """A per-task resource: opened before a task's first row, closed after."""

    def __init__(self) -> None:
        self.factor = None

    def __enter__(self) -> "Doubler":
        self.factor = 2.0
        return self

    def __exit__(self, *exc) -> None:
        self.factor = None


def _double_batch(resource: Doubler, batch: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"msg_id": batch["msg_id"], "doubled": batch["money"] * resource.factor})


def map_with_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money doubled by a resource opened once per task."""
    o = orders(spark, base_dir).select("msg_id", "money")
    return routing.map_with_resource(o, Doubler, _double_batch, "msg_id long, doubled double")


def order_feeds_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two secondary feeds merged, duplicates kept."""
    one = orders(spark, base_dir, "orders_one")
    two = orders(spark, base_dir, "orders_two")
    cols = ["msg_id", "topic", "province_code", "city_code", "user_id", "money"]
    return routing.union_all(one.select(*cols), two.select(*cols))


def order_feeds_connect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two feeds, each mapped by its own function to one tagged output type."""
    def feed_mapper(name):
        return lambda df: df.select("msg_id", F.lit(name).alias("feed"), *DECLARED_FIELDS)
    return routing.connect_map(orders(spark, base_dir, "orders_one"), feed_mapper("one"),
                               orders(spark, base_dir, "orders_two"), feed_mapper("two"))


# ---------------------------------------------------------------- placement

def partition_by_key(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    return routing.partition_by_key(orders(spark, base_dir).select(*ORDER_COLUMNS), "province_code", n)


def partition_random(spark: SparkSession, base_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    return routing.partition_random(orders(spark, base_dir).select(*ORDER_COLUMNS), n, "msg_id", seed)


def partition_round_robin(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    return routing.partition_round_robin(orders(spark, base_dir).select(*ORDER_COLUMNS), n)


def partition_rescale(spark: SparkSession, base_dir: str, m: int = 2) -> DataFrame:
    return routing.partition_rescale(orders(spark, base_dir).select(*ORDER_COLUMNS), m)


def partition_custom(spark: SparkSession, base_dir: str, city: int = 11000) -> DataFrame:
    target = F.when(F.col("city_code") == F.lit(city), 1).otherwise(0)
    return routing.partition_custom(orders(spark, base_dir).select(*ORDER_COLUMNS), 2, target)


# ---------------------------------------------------------------- sink contents

def table_rows(o: DataFrame) -> DataFrame:
    """Rows a relational or column-store sink appends: one per order."""
    return o.select("user_id", "province_code", "city_code", "money")


def orders_to_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the relational table holds after the whole input."""
    return table_rows(orders(spark, base_dir))


def orders_to_clickhouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the column-store table holds after the whole input."""
    return table_rows(orders(spark, base_dir))


def index_document_columns() -> list:
    """The four order fields as document text; a null reads ``null``."""
    return [
        F.col("province_code").cast("string").alias("province_code"),
        F.col("city_code").cast("string").alias("city_code"),
        F.coalesce(F.col("user_id"), F.lit("null")).alias("user_id"),
        double_text(F.col("money"), "null").alias("money")]


def index_documents(o: DataFrame) -> DataFrame:
    """Search documents: the four order fields, all as text."""
    return o.select(*index_document_columns())


def orders_to_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents indexed after the whole input, with a healthy index."""
    return index_documents(orders(spark, base_dir))


def wide_column_cells(o: DataFrame) -> DataFrame:
    """Cells after all puts: the newest write (greatest msg_id) wins per cell."""
    puts = o.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("row_key"),
        F.col("province_code").cast("string").alias("qualifier"),
        "msg_id", double_text(F.col("money"), "null").alias("value"))
    return puts.groupBy("row_key", "qualifier").agg(
        F.max_by("value", "msg_id").alias("value")).select(
        "row_key", F.lit("province").alias("family"), "qualifier", "value")


def orders_to_wide_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide_column_cells(orders(spark, base_dir))


def province_totals(o: DataFrame) -> DataFrame:
    """Each province's final running total, as whole-number text."""
    return o.groupBy("province_code").agg(money_total_text(F.col("money")).alias("total_text")).select(
        F.col("province_code").cast("string").alias("field"), "total_text")


def province_totals_to_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hash ``province_order_cnt`` after the whole input."""
    return province_totals(orders(spark, base_dir))


def kafka_topic_read(spark: SparkSession, base_dir: str, topic: str = "orders") -> DataFrame:
    """Every record of a topic from the earliest offset, with its log position."""
    return read_topic(spark, base_dir, topic).select(
        "msg_id", "kafka_partition", "kafka_offset", "kafka_ts", F.col("payload").alias("value"))


def orders_topic_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of the target topic after copying every record unchanged."""
    return read_topic(spark, base_dir, "orders", ["msg_id", "topic", "payload"]).select(
        F.col("payload").alias("value"))


def orders_to_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue messages after publishing every non-null payload."""
    return read_topic(spark, base_dir, "orders", ["msg_id", "topic", "payload"]).filter(
        F.col("payload").isNotNull()).select(F.col("payload").alias("body"))


def province_hourly_totals(spark: SparkSession, base_dir: str, delay_s: int = 600) -> DataFrame:
    """Order count and exact money per province and hour of producer time.

    Arrival order is msg_id; an order is dropped once the watermark (greatest
    earlier producer time minus the delay) has closed its hour window.
    """
    from tidemark.operators import windows
    hour = 3600 * 1_000_000
    o = orders(spark, base_dir).select("msg_id", "kafka_ts", "province_code", "money")
    assigned = windows.tumbling(o, "kafka_ts", hour, end=None)
    kept = windows.drop_closed(assigned, ["msg_id"], None, "kafka_ts",
                               delay_s * 1_000_000, hour)
    return kept.groupBy("province_code", "window_start").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_total(F.col("money")).alias("money_total"))
