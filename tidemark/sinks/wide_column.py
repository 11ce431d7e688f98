"""Puts into a wide-column table: (row key, family, qualifier) -> value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def put_cells(df: DataFrame, client_factory: Callable[[], object], table: str, batch_size: int = 500) -> None:
    """Write every cell row (row_key, family, qualifier, value).

    Callers reduce to the newest write per cell first (see
    ``wide_column_cells``), so the puts are idempotent and order-free.
    """
    def per_partition(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r["row_key"], r["family"], r["qualifier"], r["value"]))
                if len(batch) >= batch_size:
                    client.put_many(table, batch)
                    batch = []
            if batch:
                client.put_many(table, batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select("row_key", "family", "qualifier", "value").foreachPartition(per_partition)
