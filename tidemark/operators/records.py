"""Turn raw broker records into typed rows and a quarantine.

The parse runs once as a struct column; the good rows and the quarantine are
two filters over it, so both outputs come from the same single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parsing

ORDER_FIELDS = ["province_code", "city_code", "user_id", "money"]


def with_parsed(df: DataFrame, parser, source_col: str, name: str = "_p", raw=None) -> DataFrame:
    """Add the parser's struct as ``name``.

    ``raw`` is the costly first step (such as a split); it is put in
    its own column first and handed to the parser, so Spark evaluates it
    once per row rather than once per field that uses it.
    """
    src = F.col(source_col)
    if raw is not None:
        df = hold(df, raw(src), "_raw")
        return hold(df, parser(src, F.col("_raw")), name).drop("_raw")
    return hold(df, parser(src), name)


def with_json(df: DataFrame, parser, source_col: str, schema: str, name: str = "_p") -> DataFrame:
    """``with_parsed`` for a JSON parser: both the parse and the check of its end are held."""
    src = F.col(source_col)
    df = hold(hold(df, parsing.json_fields(src, schema), "_raw"), parsing.json_object(src, F.col("_raw")), "_members")
    return hold(df.drop("_raw"), parser(src, F.col("_members")), name).drop("_members")


def hold(df: DataFrame, expr, name: str) -> DataFrame:
    """Add ``expr`` as a column that later steps read instead of recomputing.

    A one-element explode is a generator node: the optimizer cannot merge
    the projections on either side of it, so an expression used by several
    fields and filters is still evaluated once per row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def split_parsed(df: DataFrame, keep: list[str], fields: list[str],
                 quarantine_cols: list[str], name: str = "_p") -> tuple[DataFrame, DataFrame]:
    good = df.filter(F.col(f"{name}.ok")).select(*keep, *[F.col(f"{name}.{f}").alias(f) for f in fields])
    bad = df.filter(~F.col(f"{name}.ok")).select(*quarantine_cols)
    return good, bad


def parse_orders(records: DataFrame,
                 keep: tuple[str, ...] = ("msg_id", "topic", "kafka_ts")) -> tuple[DataFrame, DataFrame]:
    """Order records to (orders, quarantine).

    Orders carry ``keep`` plus province_code, city_code, user_id and money.
    The quarantine holds the records that cannot be read, with msg_id and
    payload.
    """
    parsed = with_json(records, parsing.parse_order_payload, "payload", parsing.ORDER_JSON)
    return split_parsed(parsed, list(keep), ORDER_FIELDS, ["msg_id", "payload"])


def parse_words(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word lines to (words, quarantine); words carry word, ts_ms and ts."""
    parsed = with_parsed(lines, parsing.parse_word_line, "line")
    return split_parsed(parsed, ["line_id", "arrived_at"], ["word", "ts_ms", "ts"],
                        ["line_id", "line"])


def parse_sensors(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sensor lines to (readings, quarantine); readings carry device, temp, ts."""
    parsed = with_parsed(lines, parsing.parse_sensor_line, "line", raw=lambda c: F.split(c, "_"))
    return split_parsed(parsed, ["line_id", "arrived_at"], ["device", "temp", "ts"],
                        ["line_id", "line"])


def parse_mall_orders(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = with_json(records, parsing.parse_mall_payload, "payload", parsing.MALL_JSON)
    return split_parsed(parsed, ["msg_id", "kafka_ts"],
                        ["user_id", "time_stamp", "item_id", "money_cost"], ["msg_id", "payload"])


def parse_positions(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = with_json(records, parsing.parse_position_payload, "payload", parsing.POSITION_JSON)
    return split_parsed(parsed, ["msg_id", "kafka_ts"], ["user", "ts", "lng", "lat", "address"],
                        ["msg_id", "payload"])
