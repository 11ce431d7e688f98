"""Stream sources that poll external stores through Spark's Python data source API.

Clients are named by an importable ``module:callable`` option, so the source
can be created on any executor; no client library is imported here.

* ``kv_poll``: each micro-batch is one poll of a whole hash, at most one per
  ``interval_s`` of wall clock, also after a restart; empty polls emit
  nothing; after a failed poll the next one reconnects.
* ``queue``: each micro-batch reads the messages delivered since the last
  one, by position; they are acknowledged only in ``commit``, i.e. after the
  batch's output and the checkpoint are durable, so a crash re-reads them.
"""

from __future__ import annotations

import importlib
import time
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


def load_callable(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class _Poll(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class KVPollReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options
        self.interval_s = float(options.get("interval_s", "20"))
        self._client = None

    def _connect(self):
        if self._client is None:
            self._client = load_callable(self.options["client"])(**{
                k[len("client."):]: v for k, v in self.options.items() if k.startswith("client.")})
        return self._client

    def initialOffset(self) -> dict:
        return {"poll": self._interval() - 1}

    def latestOffset(self) -> dict:
        return {"poll": self._interval()}

    def _interval(self) -> int:
        return int(time.time() // self.interval_s)

    def partitions(self, start: dict, end: dict):
        return [_Poll(start["poll"], end["poll"])]

    def read(self, partition: _Poll):
        try:
            snapshot = self._connect().hgetall(self.options["hash"])
        except Exception:
            self._client = None
            return
        if not snapshot:
            return
        polled_at = datetime.now(timezone.utc)
        for field, value in snapshot.items():
            yield (partition.end, polled_at, field, value)


class KVPollSource(DataSource):
    """``spark.readStream.format("kv_poll").option("client", "pkg.mod:factory").option("hash", name)``."""

    @classmethod
    def name(cls) -> str:
        return "kv_poll"

    def schema(self) -> str:
        return "snapshot_id long, polled_at timestamp, field string, value string"

    def streamReader(self, schema):
        return KVPollReader(self.options)


class QueueReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options
        self._client = None

    def _connect(self):
        if self._client is None:
            self._client = load_callable(self.options["client"])(**{
                k[len("client."):]: v for k, v in self.options.items() if k.startswith("client.")})
        return self._client

    def initialOffset(self) -> dict:
        return {"delivered": 0}

    def latestOffset(self) -> dict:
        return {"delivered": int(self._connect().available(self.options["queue"]))}

    def partitions(self, start: dict, end: dict):
        return [_Poll(start["delivered"], end["delivered"])]

    def read(self, partition: _Poll):
        client = self._connect()
        for msg in client.peek(self.options["queue"], partition.start, partition.end - partition.start):
            yield (msg["delivery_id"], msg["received_at"], msg.get("correlation_id"),
                   bool(msg.get("redelivered", False)), msg["body"])

    def commit(self, end: dict) -> None:
        self._connect().ack(self.options["queue"], end["delivered"])


class QueueSource(DataSource):
    """``spark.readStream.format("queue").option("client", ...).option("queue", name)``; one consumer."""

    @classmethod
    def name(cls) -> str:
        return "queue"

    def schema(self) -> str:
        return "delivery_id long, received_at timestamp, correlation_id string, redelivered boolean, body string"

    def streamReader(self, schema):
        return QueueReader(self.options)


def register(spark) -> None:
    """Make ``format("kv_poll")`` and ``format("queue")`` available to the session."""
    from tidemark.session import ship_package
    ship_package(spark)
    spark.dataSource.register(KVPollSource)
    spark.dataSource.register(QueueSource)
