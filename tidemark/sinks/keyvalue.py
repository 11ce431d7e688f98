"""Upserts into a key-value hash (field -> value), idempotent under replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def upsert_hash(df: DataFrame, client_factory: Callable[[], object], hash_name: str,
                field_col: str = "field", value_col: str = "value", pipeline_size: int = 500) -> None:
    """``HSET hash field value`` for every row, from the executors.

    Writes are pipelined in groups of ``pipeline_size``. Setting a field to
    its latest value twice leaves the same hash, so a retried task is safe.
    """
    def per_partition(rows):
        client = client_factory()
        try:
            pending = []
            for row in rows:
                pending.append((row[field_col], row[value_col]))
                if len(pending) >= pipeline_size:
                    client.hset_many(hash_name, pending)
                    pending = []
            if pending:
                client.hset_many(hash_name, pending)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select(field_col, value_col).foreachPartition(per_partition)
