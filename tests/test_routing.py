"""Placement of rows by the repartitioning jobs."""

from pyspark.sql import functions as F
from tidemark.plans import orders


def test_partition_by_key_colocates_provinces(spark, small_dir):
    df = orders.partition_by_key(spark, small_dir, 8)
    per_key = df.groupBy("province_code").agg(F.countDistinct("partition_id").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    assert df.count() == orders.parse_orders(spark, small_dir).count()


def test_random_placement_is_reproducible(spark, small_dir):
    a = {r.msg_id: r.partition_id for r in orders.partition_random(spark, small_dir, 8).collect()}
    b = {r.msg_id: r.partition_id for r in orders.partition_random(spark, small_dir, 8).collect()}
    assert a == b and set(a.values()) <= set(range(8)) and len(set(a.values())) == 8


def test_round_robin_is_even(spark, small_dir):
    df = orders.partition_round_robin(spark, small_dir, 8)
    sizes = [r["count"] for r in df.groupBy("partition_id").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= df.rdd.getNumPartitions() * 8


def test_custom_placement(spark, small_dir):
    df = orders.partition_custom(spark, small_dir, 11000)
    assert df.filter((F.col("city_code") == 11000) != (F.col("partition_id") == 1)).count() == 0


def test_rescale_shrinks_without_exchange(spark, small_dir):
    df = orders.partition_rescale(spark, small_dir, 2)
    assert df.rdd.getNumPartitions() <= 2
    assert df.count() == orders.parse_orders(spark, small_dir).count()


def test_rescale_leaves_earlier_steps_to_all_tasks(spark, small_dir):
    """Grouping and sorting in the merged tasks would take the memory of all partitions in them."""
    plan = orders.partition_rescale(spark, small_dir, 2)._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce 2" in plan and "Aggregate" not in plan and "Sort" not in plan and "Exchange" not in plan


def bytes_of_last_exchange(df):
    """What the tasks behind the last exchange of an already collected plan read."""
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        elif node.nodeName().endswith("QueryStage"):
            node = node.plan()
        else:
            node = node.children().head()
    return node.metrics().apply("shuffleBytesWritten").value()
