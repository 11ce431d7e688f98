"""Delivery semantics: de-duplicating redeliveries and routing failed writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GENERATED_ID_PREFIX = "generated-"


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The first delivery, by (received_at, delivery_id), of each correlation id.

    Deliveries without a correlation id cannot be matched; each is kept and
    given an id derived from its delivery id.
    """
    order = F.struct("received_at", "delivery_id")
    with_id = deliveries.filter(F.col("correlation_id").isNotNull())
    firsts = with_id.groupBy("correlation_id").agg(F.min_by(
        F.struct("delivery_id", "received_at", "body"), order).alias("_d")).select(
        F.col("_d.delivery_id").alias("delivery_id"), F.col("_d.received_at").alias("received_at"),
        "correlation_id", F.col("_d.body").alias("body"))
    anonymous = deliveries.filter(F.col("correlation_id").isNull()).select(
        "delivery_id", "received_at",
        F.concat(F.lit(GENERATED_ID_PREFIX), F.col("delivery_id").cast("string")).alias("correlation_id"),
        "body")
    return firsts.unionByName(anonymous)


# Search-index write outcomes and what to do about them.
ACTION_DONE = "done"
ACTION_RETRY = "retry"
ACTION_REQUEUE = "requeue"
ACTION_DEAD_LETTER = "dead_letter"
ACTION_FAIL = "fail"

# HTTP status and parts of the error type of a write that may be sent again, and of one that never fits.
REJECTED_STATUS, REJECTED_ERRORS = 429, ("rejected_execution",)
MALFORMED_STATUS, MALFORMED_ERRORS = 400, ("parsing", "mapper")


def failure_actions(responses: DataFrame, max_retries: int = 8) -> DataFrame:
    """Decide per write response: done, retry, re-queue, dead-letter or fail.

    ``responses`` carries ``http_status``, ``error_type`` and ``attempt``
    (1-based). A rejected write (status 429 or an ``*rejected_execution*``
    error) is retried, 1 s apart, up to ``max_retries`` times and then put
    back on the queue; a malformed document (status 400 or a parsing error)
    goes to the dead letters; any other failure fails the job.
    """
    status = F.col("http_status")
    err = F.coalesce(F.lower(F.col("error_type")), F.lit(""))
    rejected = (status == REJECTED_STATUS) | err.rlike("|".join(REJECTED_ERRORS))
    malformed = (status == MALFORMED_STATUS) | err.rlike("|".join(MALFORMED_ERRORS))
    action = (F.when((status >= 200) & (status < 300), ACTION_DONE)
              .when(rejected & (F.col("attempt") <= max_retries), ACTION_RETRY)
              .when(rejected, ACTION_REQUEUE)
              .when(malformed, ACTION_DEAD_LETTER)
              .otherwise(ACTION_FAIL))
    return responses.withColumn("action", action).withColumn(
        "retry_after_s", F.when(F.col("action") == ACTION_RETRY, F.lit(1.0)))
