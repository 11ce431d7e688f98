"""Reverse-geocoding enrichment with a per-row fallback.

Two forms share one reading of replies (``interpreted``):

* ``enrich_from_replies`` joins positions to recorded service replies, the
  scalable form for replaying or back-filling;
* ``enrich_with_client`` calls a live service from ``mapInPandas``, keeping
  a bounded number of requests in flight per task and the input order.
"""

from __future__ import annotations

import concurrent.futures as cf
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.parsing import REPLY_JSON, geocoder_reply_fields
from tidemark.operators.records import with_json

# Text returned when no address can be had ("not found").
FALLBACK_ADDRESS = "没找到"
TIMEOUT_MS = 3000


def interpreted(replies: DataFrame) -> DataFrame:
    """Replace ``http_status, latency_ms, body`` by the ``address`` and ``status`` a client would see.

    Checked in the order a client sees them: no latency or one above the
    timeout, a non-200 status, a body that is not a JSON object or whose
    status is not ``1``, and a missing or empty formatted address. The
    fallback address stands unless the status is ``ok``. Each body is parsed
    once.
    """
    parsed = with_json(replies, geocoder_reply_fields, "body", REPLY_JSON, "_f")
    status = (F.when(F.col("latency_ms").isNull() | (F.col("latency_ms") > TIMEOUT_MS), "timeout")
              .when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_error")
              .when(F.col("_f.status").isNull() | (F.col("_f.status") != "1"), "service_error")
              .when(F.col("_f.formatted_address").isNull(), "empty")
              .otherwise("ok"))
    kept = [c for c in replies.columns if c not in ("http_status", "latency_ms", "body")]
    return parsed.select(*kept, status.alias("status"), F.col("_f.formatted_address").alias("_found")).select(
        *kept, F.when(F.col("status") == "ok", F.col("_found")).otherwise(FALLBACK_ADDRESS).alias("address_found"),
        "status")


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per request text (lng, lat): the one with the greatest reply_id."""
    return replies.groupBy("lng", "lat").agg(F.max_by(
        F.struct("http_status", "latency_ms", "body"), "reply_id").alias("_reply")).select("lng", "lat", "_reply.*")


def enrich_from_replies(positions: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``address_found`` and ``status`` to positions from recorded replies; none recorded is a timeout."""
    joined = positions.join(interpreted(latest_replies(replies)), on=["lng", "lat"], how="left")
    return joined.select(*positions.columns, F.coalesce("address_found", F.lit(FALLBACK_ADDRESS)).alias("address_found"),
                         F.coalesce("status", F.lit("timeout")).alias("status"))


def enrich_with_client(df: DataFrame, client_factory: Callable[[], object], max_in_flight: int = 100) -> DataFrame:
    """Call ``client.reverse_geocode(lng, lat)`` for every row, in order.

    The client is created once per task (its connection pool and timeouts
    are its own settings) and returns (http_status, latency_ms, body) or
    raises. At most ``max_in_flight`` requests run at once; results are
    emitted in input order. Any exception gives the fallback with status
    ``timeout``; other replies are read as recorded ones are.
    """
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        try:
            with cf.ThreadPoolExecutor(max_workers=max_in_flight) as pool:
                for batch in batches:
                    def call(lng, lat):
                        try:
                            return client.reverse_geocode(lng, lat)
                        except Exception:
                            return None, None, None
                    futures = [pool.submit(call, lng, lat) for lng, lat in zip(batch["lng"], batch["lat"])]
                    replies = [fut.result() or (None, None, None) for fut in futures]
                    for i, name in enumerate(("http_status", "latency_ms", "body")):
                        batch[name] = pd.Series([r[i] for r in replies], index=batch.index, dtype=object)
                    yield batch
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    from tidemark.session import ship_package
    ship_package(df.sparkSession)
    replied = StructType([*df.schema.fields, StructField("http_status", IntegerType()),
                          StructField("latency_ms", LongType()), StructField("body", StringType())])
    return interpreted(df.mapInPandas(per_task, replied))
