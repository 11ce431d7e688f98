"""Per-key running state over the order stream, one output row per order.

Orders arrive in msg_id order. Each job is a running aggregate per key,
computed with ``running`` (chunks of msg_id), so a key that holds a tenth of
all orders is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import MONEY_DECIMAL, exact_money, joint_money, large_money
from tidemark.operators.fold import ordered_fold
from tidemark.operators.running import Running, id_chunk, running, running_passes
from tidemark.plans.orders import orders

ORDER = ["msg_id"]


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders(spark, base_dir).select("msg_id", "province_code", "city_code", "user_id", "money")


def _money_sums(money: F.Column) -> list[Running]:
    """Running sums whose ``_running_money`` is the money so far."""
    return [Running("_sum", exact_money(money), "sum"), Running("_large", large_money(money), "sum")]


def _running_money() -> F.Column:
    return joint_money(F.col("_sum"), F.col("_large"))


def rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running money per city, other fields from the city's first order."""
    o = _orders(spark, base_dir)
    out = running(o, ["city_code"], ORDER, id_chunk("msg_id"), [
        *_money_sums(F.col("money")),
        Running("first_user_id", F.col("user_id"), "first"),
        Running("first_province_code", F.col("province_code"), "first"),
    ])
    return out.select("msg_id", "city_code", _running_money().alias("running_money"),
                      "first_user_id", "first_province_code")


def value_state_sum(spark: SparkSession, base_dir: str, threshold: int = 1) -> DataFrame:
    """Per user, a running order count in one cell, emitted while >= threshold."""
    o = _orders(spark, base_dir).filter(F.col("user_id").isNotNull())
    out = running(o, ["user_id"], ORDER, id_chunk("msg_id"), [Running("state_value", F.lit(1), "count")])
    return out.filter(F.col("state_value") >= threshold).select("msg_id", "user_id", "state_value")


def list_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the size and money sum of the order history so far."""
    o = _orders(spark, base_dir).filter(F.col("user_id").isNotNull())
    out = running(o, ["user_id"], ORDER, id_chunk("msg_id"), [
        Running("history_size", F.lit(1), "count"),
        *_money_sums(F.col("money"))])
    return out.select("msg_id", "user_id", "history_size", _running_money().alias("history_sum"))


def map_state_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, how often the user has touched the order's city so far."""
    o = _orders(spark, base_dir).filter(F.col("user_id").isNotNull())
    out = running(o, ["user_id", "city_code"], ORDER, id_chunk("msg_id"),
                  [Running("entry_count", F.lit(1), "count")], many_keys=True)
    return out.select("msg_id", "user_id", "city_code", "entry_count")


def reducing_state_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province, the running money total folded with addition."""
    o = _orders(spark, base_dir)
    out = running(o, ["province_code"], ORDER, id_chunk("msg_id"),
                  _money_sums(F.col("money")))
    return out.select("msg_id", "province_code", _running_money().alias("total"))


def sum_or_blank(state: tuple | None, order) -> tuple:
    """The default reducer of ``rolling_reduce``, order by order."""
    if state is None:
        return order.province_code, order.city_code, order.user_id, order.money
    if state[1] != order.city_code:
        return 0, 0, None, None
    return state[0], state[1], None, (state[3] or 0.0) + (order.money or 0.0)


def reduced_orders(spark: SparkSession, base_dir: str, reducer=sum_or_blank) -> DataFrame:
    """Per province, the state after every order, folded by the caller's ``reducer(state, order)``.

    A state is ``(province_code, city_code, user_id, money)``, null before the
    first order. Any reducer works, so a province's orders pass through one
    task, in order and in constant memory.
    """
    o = _orders(spark, base_dir).withColumn("key_province", F.col("province_code"))
    folded = ordered_fold(o, ["key_province"], ORDER, None, reducer,
                          "struct<province_code:int,city_code:int,user_id:string,money:double>", every_row=True)
    return folded.select("msg_id", "key_province", "result.*")


def rolling_reduce(spark: SparkSession, base_dir: str, reducer=None) -> DataFrame:
    """Per province, fold orders: sum money while the city matches, else blank.

    With a ``reducer`` of the caller's this is ``reduced_orders``. The default
    fold is rewritten into running aggregates, which split busy provinces.

    The state starts as the province's first order (city c1). A later order
    of the same city adds its money (nulls as 0) and clears the user; any
    other city turns the state into the blank record (0, 0, null, null),
    whose city 0 only orders of city 0 match again. So from the first
    mismatch m on, the state's city is 0, and blanking happens at m and at
    every later order with a non-zero city. The money of a city-0 state is
    the running money total S minus S at the last blanking order, which is
    the later of m and the last non-zero-city order. Two chunked running
    passes over msg_id: (position, c1, S), then (mismatches so far, position
    and S at m, position and S at the last non-zero-city order).
    """
    if reducer is not None:
        return reduced_orders(spark, base_dir, reducer)
    o = _orders(spark, base_dir)
    exact0 = F.coalesce(exact_money(F.col("money")), F.lit(0).cast(MONEY_DECIMAL))
    large0 = F.coalesce(large_money(F.col("money")), F.lit(0.0))
    mismatch = F.col("city_code") != F.col("_c1")
    nonzero = F.col("city_code") != 0
    so_far = F.struct("_e", "_l")
    out = running_passes(o, ["province_code"], ORDER, id_chunk("msg_id"), [
        ([Running("_pos", F.lit(1), "count"),
          Running("_c1", F.col("city_code"), "first"),
          Running("_e", exact0, "sum"), Running("_l", large0, "sum")], True),
        ([Running("_mis", mismatch.cast("int"), "sum"),
          Running("_pm", F.when(mismatch, F.col("_pos")), "first_nonnull"),
          Running("_sm", F.when(mismatch, so_far), "first_nonnull"),
          Running("_pnz", F.when(nonzero, F.col("_pos")), "last"),
          Running("_snz", F.when(nonzero, so_far), "last")], True),
    ])
    phase2 = F.col("_mis") > 0
    blank = phase2 & (nonzero | (F.col("_pos") == F.col("_pm")))
    last_blank_s = F.when(F.col("_pnz") >= F.col("_pm"), F.col("_snz")).otherwise(F.col("_sm"))
    first_row = F.col("_pos") == 1
    money = (F.when(first_row, F.col("money"))
             .when(~phase2, joint_money(F.col("_e"), F.col("_l")))
             .when(blank, F.lit(None))
             .otherwise(joint_money(F.col("_e") - last_blank_s["_e"], F.col("_l") - last_blank_s["_l"])))
    return out.select(
        "msg_id", F.col("province_code").alias("key_province"),
        F.when(phase2, F.lit(0)).otherwise(F.col("province_code")).alias("province_code"),
        F.when(phase2, F.lit(0)).otherwise(F.col("city_code")).alias("city_code"),
        F.when(first_row, F.col("user_id")).alias("user_id"),
        money.alias("money"))
